"""Group near-copies of texts by the weighted Jaccard similarity of their shingles.

BagMinHash gives each text a signature whose components agree between two
texts with probability equal to the weighted Jaccard similarity of their
multisets of five-word shingles. Every shingle has a Poisson process over
its weight axis, kept per dyadic interval of weights, so a shingle that
occurs three times shares its points with one that occurs twice. A point
belongs to one random component, and a component keeps its earliest point.
Points come in order of time and stop at a horizon, so a text costs about
as many steps as it has shingles and components.

Signatures are cut into bands, and texts that agree in a whole band share a
bucket. Its members are compared with one of them, and links are joined to
components. Members apart from their bucket's largest component meet another
of its members, as long as that joins most of them. The rest are compared in
cells of bounded size by odd sketches: a text's sketch holds the parity of its
shingles in each of 1024 slots, and two texts differ in at least as many
shingles as slots. Each text first meets its least different partner of
another component, then all that the sketches can't rule out. A link always
rests on the exact overlap of the two multisets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.common import column, stored
from workforce.llm.shingles import chunks, mixed, shingle_counts, word_hashes
from workforce.operators.groups import components

BANDS, ROWS = 32, 6  # a pair at similarity 0.8 misses every band once in 16,000 times
SIMILARITY = 0.8
SKETCH = 16  # numbers of 64 slots
CELL = 4096  # texts that one task compares with each other
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int,
               size: int = BANDS * ROWS) -> np.ndarray:
    """The BagMinHash signature of each text, from its distinct shingles and their counts."""
    weight = np.bincount(text, count, texts)
    intervals = np.ceil(np.log2(count)).astype(int) + 1 if len(count) else count
    of = np.repeat(np.arange(len(text)), intervals)
    level = np.arange(len(of)) - np.repeat(np.cumsum(intervals) - intervals, intervals)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    length = np.maximum(low, 1.0)
    seed = mixed(shingle[of] + (level.astype(np.uint64) + np.uint64(1)) * _STEP)
    earliest = np.full(texts * size, np.inf)
    points = np.log(size) + 5  # points expected for each component before the horizon
    todo = weight > 0
    while todo.any():
        now = todo[text[of]]
        state, time, own = seed[now], np.zeros(now.sum()), text[of][now]
        rate, start, extent, upto = size * length[now], low[now], length[now], count[of][now]
        horizon = points / weight[own]
        while len(state):
            state = state + _STEP
            drawn = mixed(state)
            time = time - np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / rate
            near = time <= horizon
            if not near.all():
                state, time, own, rate, start, extent, upto, horizon, drawn = (
                    x[near] for x in (state, time, own, rate, start, extent, upto, horizon, drawn))
            place = mixed(drawn ^ _STEP)
            component = ((place >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
            inside = start + extent * ((place & np.uint64(0xFFFFFFFF)) * 2.0 ** -32) < upto
            np.minimum.at(earliest, (own * size + component.astype(int))[inside], time[inside])
        todo &= np.isinf(earliest.reshape(texts, size)).any(axis=1)
        points *= 2
    return earliest.reshape(texts, size)


def band_values(signature: np.ndarray) -> np.ndarray:
    bits = signature.view(np.uint64).reshape(len(signature), BANDS, ROWS)
    value = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, bits.shape[:2])
    for r in range(ROWS):
        value = mixed(value * _STEP + bits[:, :, r])
    return value.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text: a digest of its word sequence, its shingle count and its band values."""
    for batch in batches:
        for first, data, offsets in chunks(batch.column("text")):
            words, bounds = word_hashes(data, offsets)
            text, shingle, count = shingle_counts(data, offsets)
            n = len(offsets) - 1
            total = np.bincount(text, count, n).astype(np.int64)
            bands = band_values(signatures(text, shingle, count, n))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)),
                                             pa.array(bands.ravel()))
            digests = [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).hexdigest()
                       for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, n), batch.column("text_hash").slice(first, n),
                 pa.array(digests), pa.array(total), lists],
                ["doc_id", "text_hash", "digest", "shingles", "bands"])


def odd_sketches(text: np.ndarray, elements: np.ndarray, texts: int) -> np.ndarray:
    """Whether each slot holds an odd number of a text's elements, as ``SKETCH`` numbers a text."""
    sketch = np.zeros(texts * SKETCH, np.uint64)
    place = text * SKETCH + (elements >> np.uint64(6)).astype(np.int64) % SKETCH
    np.bitwise_xor.at(sketch, place, np.uint64(1) << (elements & np.uint64(63)))
    return sketch.view(np.int64).reshape(texts, SKETCH)


def _multisets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as a set, and its sketch: the k-th occurrence of a shingle is an element of its own."""
    for batch in batches:
        for first, data, offsets in chunks(batch.column("text")):
            text, shingle, count = shingle_counts(data, offsets)
            n = len(offsets) - 1
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            elements = mixed(np.repeat(shingle, count) + nth.astype(np.uint64) * _STEP)
            ends = np.concatenate(([0], np.cumsum(np.bincount(text, count, n)))).astype(np.int32)
            sketch = odd_sketches(np.repeat(text, count), elements, n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(first, n),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(elements.view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, n * SKETCH + 1, SKETCH, dtype=np.int32)),
                                          pa.array(sketch.ravel()))],
                ["node", "elements", "sketch"])


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select(column("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(column("text")).alias("text_hash"), column("text").alias("text"))


def _same_document(a: DataFrame, b: DataFrame):
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    return (members.join(labels, "node", "left")
            .withColumn("label", F.coalesce("label", "node")))


def _candidates(similarity: float, nearest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds a cell's pairs of different components that their sketches allow to be similar.

    One text of each pair is marked ``apart``. With ``nearest``, each of
    these has only its least different partner. Pairs are handed on block by
    block, so a cell never holds all of them.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(batches)
        node, label, size = (cell.column(c).to_numpy() for c in ("node", "label", "shingles"))
        sketch = cell.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH)
        apart = np.flatnonzero(cell.column("apart").to_numpy())
        for rows in np.array_split(apart, len(apart) * len(node) // 1_000_000 + 1):
            if not len(rows):
                continue
            different = np.zeros((len(rows), len(node)), np.uint16)
            for s in range(SKETCH):
                different += np.bitwise_count(sketch[rows, s][:, None] ^ sketch[:, s])
            sizes = size[rows][:, None]
            share = np.maximum(different, np.abs(sizes - size)) / (sizes + size)
            share[label[rows][:, None] == label] = np.inf
            able = share <= (1 - similarity) / (1 + similarity) + 1e-9
            if nearest:
                able &= np.arange(len(node)) == share.argmin(axis=1)[:, None]
            x, y = np.nonzero(able)
            a, b = node[rows[x]], node[y]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
    return pairs


def _cells(here: DataFrame, sizes: DataFrame) -> DataFrame:
    """Members of each bucket dealt to cells, so that each pair with a member ``apart`` meets in one.

    A bucket of up to ``CELL`` members is one cell. A larger one is cut into
    blocks, those apart first, and each block of these meets every block.
    """
    blocks = lambda n: F.ceil(n / F.lit(CELL))
    small = F.col("total") <= CELL
    sizes = sizes.select("bucket", F.when(small, 1).otherwise(blocks(F.col("others"))).alias("first"),
                         F.when(small, 0).otherwise(blocks(F.col("total") - F.col("others"))).alias("rest"))
    turn = F.xxhash64("node")
    block = (F.when(F.col("apart") | (F.col("rest") == 0), F.pmod(turn, "first"))
             .otherwise(F.col("first") + F.pmod(turn, F.greatest("rest", F.lit(1)))))
    meets = F.when(F.col("apart"), F.col("first") + F.col("rest")).otherwise(F.col("first"))
    return (here.join(sizes, "bucket").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), meets - 1)))
            .select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    "node", "label", "shingles", "sketch",
                    (F.col("apart") & (F.col("block") == F.least("block", "other"))).alias("apart")))


def _link_similar(nodes: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Labels of all nodes that are linked to another one."""
    entries = nodes.where("shingles > 0").select("node", "shingles", F.explode("bands").alias("bucket"))
    shared = (entries.groupBy("bucket")
              .agg(F.min(F.struct("node", "shingles")).alias("pivot"), F.max("node").alias("last"))
              .where("last > pivot.node").drop("last"))
    met = stored(entries.join(shared, "bucket"), "bucket-members")
    wanted = met.select("node").distinct().join(nodes.select("node", "doc_id", "text_hash"), "node")
    texts = _identified(docs)
    found = texts.join(wanted, _same_document(texts, wanted)).select("node", "text")
    elements = stored(found.mapInArrow(_multisets, "node long, elements array<long>, sketch array<long>")
                      .groupBy("node").agg(F.first("elements").alias("elements"), F.first("sketch").alias("sketch")),
                      "shingle-multisets")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (``a``, ``b``) whose multisets are similar enough."""
        left = elements.select(F.col("node").alias("a"), F.col("elements").alias("x"))
        right = elements.select(F.col("node").alias("b"), F.col("elements").alias("y"))
        common = F.size(F.array_intersect("x", "y"))
        return (pairs.distinct().join(left, "a").join(right, "b")
                .where(common >= F.lit(similarity) * (F.size("x") + F.size("y") - common)).select("a", "b"))

    def with_pivot(members: DataFrame) -> DataFrame:
        """Each member with its ``pivot``, if their sizes allow them to be similar."""
        able = (F.least("shingles", "pivot.shingles") >= F.lit(similarity) * F.greatest("shingles", "pivot.shingles") - 1e-6)
        return (members.where(able & (F.col("node") != F.col("pivot.node")))
                .select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")))

    def joined(labels: DataFrame, pairs: DataFrame) -> DataFrame:
        """The labels after joining the components that similar pairs link."""
        links = stored(linked(pairs), "links")
        ends = (_labelled(links.select(F.col("a").alias("node"), "b"), labels)
                .select(F.col("b").alias("node"), F.col("label").alias("a")))
        merged = components(_labelled(ends, labels).select("a", F.col("label").alias("b")))
        merged = stored(merged.select(F.col("node").alias("old"), F.col("label").alias("new")), "merged-labels")
        single = merged.join(labels, merged["old"] == labels["node"], "left_anti").select("old", "new")
        return stored(labels.join(merged, labels["label"] == merged["old"], "left")
                      .select("node", F.coalesce("new", "label").alias("label"))
                      .union(single), "labels")

    labels = stored(components(linked(with_pivot(met))), "labels")
    members, before, nearest = met.select("bucket", "node", "shingles"), None, None
    while True:
        here = _labelled(members, labels)
        sizes = here.groupBy("bucket", "label").agg(F.count("*").alias("n"))
        several = (sizes.groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("total"))
                   .where("total > main.n")
                   .select("bucket", F.col("main.label").alias("main"), "total", (F.col("total") - F.col("main.n")).alias("others")))
        several = stored(several, "open-buckets")
        here = stored(here.join(several.select("bucket", "main"), "bucket")
                      .withColumn("apart", F.col("label") != F.col("main")).drop("main"), "bucket-members")
        members = here.select("bucket", "node", "shingles")
        apart = here.where("apart").count()
        if not apart:
            return labels
        if nearest is None and (before is None or 2 * apart < before):
            one = F.struct(F.xxhash64("node", F.lit(apart)), "node", "shingles")
            chosen = here.where("not apart").groupBy("bucket").agg(F.min(one).alias("pivot"))
            labels, before = joined(labels, with_pivot(here.where("apart").join(chosen, "bucket"))), apart
            continue
        nearest = nearest is None
        cells = _cells(here.join(elements.select("node", "sketch"), "node"), several)
        labels = joined(labels, cells.groupBy("bucket", "i", "j").applyInArrow(
            _candidates(similarity, nearest), "a long, b long"))
        if not nearest:
            return labels


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every document's ``doc_id`` and ``text_hash`` with its ``class_id`` and ``kept``.

    Two texts are linked if their multisets of five-word shingles overlap by
    ``similarity`` or more of their union; linked texts, directly or through
    others, form a class, and ``class_id`` is its least ``doc_id``. Texts
    with the same words in the same order are one text; so are all without
    words, null among them. A shorter text is one shingle. ``kept`` marks
    one document of each class; rows repeated in full are marked alike. An
    empty table gives an empty result.
    """
    signed = stored(_identified(docs).mapInArrow(
        _signed, "doc_id long, text_hash long, digest string, shingles long, bands array<long>"), "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    nodes = stored(signed.groupBy("digest").agg(first, F.first("shingles").alias("shingles"),
                                                F.first("bands").alias("bands"))
                   .select("digest", "first.doc_id", "first.text_hash", "shingles", "bands",
                           F.monotonically_increasing_id().alias("node")), "distinct-texts")
    placed = _labelled(nodes.select("node", "digest", "doc_id", "text_hash"), _link_similar(nodes, docs, similarity))
    placed = stored(placed, "text-classes")
    stays = placed.groupBy("label").agg(first).select(
        "label", F.col("first.doc_id").alias("class_id"), F.col("first.text_hash").alias("keep_hash"))
    classes = placed.select("digest", "label").join(stays, "label").drop("label")
    kept = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_hash") == F.col("keep_hash"))
    return (signed.select("doc_id", "text_hash", "digest").join(classes, "digest")
            .select("doc_id", "text_hash", "class_id", kept.alias("kept")))


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, with all its columns."""
    dropped = stored(near_copies(docs, similarity).where("not kept").select(
        F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")).distinct(), "near-copies")
    same = (column("doc_id").cast("long").eqNullSafe(F.col("dropped_id"))
            & (F.xxhash64(column("text")) == F.col("dropped_hash")))
    return docs.join(dropped, same, "left_anti")
