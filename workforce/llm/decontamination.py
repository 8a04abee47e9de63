"""Find where texts of a test set occur in training documents, by a positional index.

The index is stored in segments of a few thousand documents. A segment has
each of its words with all positions at which it stands, so one index serves
any number of test sets. A search takes the test texts as windows of
consecutive words, in blocks of bounded size, and asks every segment for
them: the positions of a window's rarest word there are intersected with
those of its other words, each shifted by its place in the window. Segments
are alike in size, however common a word or a passage is.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from workforce.llm.common import column, stored

SEGMENT_BYTES = 4 << 20
BLOCK_WINDOWS = 1 << 17
# Empty positions between two documents; a proximity match reaches no further.
GAP = 32
# Words are runs of digits, lower-case letters a to z and all characters beyond ASCII.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
# The words stand with a space between them, ends and positions as 32-bit numbers.
INDEX = "doc_id array<long>, n_words array<int>, words binary, ends binary, positions binary"
# A row group holds a segment or two, so readers and writers never hold a whole file.
ROW_GROUPS = {"parquet.block.size": SEGMENT_BYTES, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


def words(text: Column) -> Column:
    """The words of a text in lower case, as the index has them."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def first_positions(sizes: np.ndarray) -> np.ndarray:
    """Where each document of a segment begins, from the numbers of their words."""
    return np.append(0, (sizes + GAP).cumsum()[:-1])


def _segment(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
    sizes = np.array([len(t) for t in texts])
    found = pa.array(chain.from_iterable(texts), pa.binary()).dictionary_encode()
    word, distinct = found.indices.to_numpy(), found.dictionary
    positions = np.arange(len(word)) + np.repeat(first_positions(sizes) - np.append(0, sizes.cumsum()[:-1]), sizes)
    ends = np.bincount(word, minlength=len(distinct)).cumsum()
    columns = [pa.array([ids], pa.list_(pa.int64())), pa.array([sizes.astype("i4")], pa.list_(pa.int32())),
               pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), distinct), b" "),
               pa.array([ends.astype("<i4").tobytes()]),
               pa.array([positions[np.argsort(word, kind="stable")].astype("<i4").tobytes()])]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "words", "ends", "positions"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(*batch.columns):
            text = (text.as_py() or "").encode()
            ids.append(doc_id.as_py())
            texts.append(text.translate(WORD_BYTES).split())
            held += len(text)
            if held >= SEGMENT_BYTES:
                yield _segment(ids, texts)
                ids, texts, held = [], [], 0
    if ids:
        yield _segment(ids, texts)


def index_documents(docs: DataFrame) -> DataFrame:
    """The positional index of whole texts; a null text has no words."""
    texts = docs.select(column("doc_id").cast("long").alias("doc_id"), column("text").alias("text"))
    return stored(texts.mapInArrow(_segments, INDEX).withColumn("segment", F.monotonically_increasing_id()), "word-index", **ROW_GROUPS)


def windows(items: DataFrame, length: int) -> DataFrame:
    """``item_id`` and ``window``: each run of ``length`` words, or all words of a shorter text."""
    found = items.select(column("item_id").cast("long").alias("item_id"), words(column("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return found.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("window")).distinct()


def phrase_starts(postings: list[np.ndarray]) -> np.ndarray:
    """Positions at which words with these postings follow one another."""
    places = sorted(range(len(postings)), key=lambda i: len(postings[i]))
    starts = postings[places[0]] - places[0]
    for i in places[1:]:
        if not len(starts):
            break
        at = np.searchsorted(postings[i], starts + i)
        starts = starts[postings[i][np.minimum(at, len(postings[i]) - 1)] == starts + i]
    return starts


def near_positions(postings: list[np.ndarray], reach: int) -> np.ndarray:
    """Positions of the rarest word that have every other word at most ``reach`` words away, in any order."""
    rarest, *others = sorted(postings, key=len)
    for found in others:
        if not len(rarest):
            break
        at = np.searchsorted(found, rarest - reach)
        rarest = rarest[(at < len(found)) & (found[np.minimum(at, len(found) - 1)] <= rarest + reach)]
    return rarest


def _search(segment: dict[str, np.ndarray], local: np.ndarray, block: tuple[pa.Array, list, np.ndarray, np.ndarray], reach: int):
    """Per document with a match: its place in the segment, positions hit, items found and items nearly found.

    ``local`` has the segment's number of each searched word, -1 if it lacks the word.
    """
    _, ids, window, ends = block
    starts = np.append(0, ends[:-1])
    whole = np.minimum.reduceat(local[window], starts) >= 0  # windows whose words all occur
    first, to = segment["first"], segment["ends"]
    hit = np.zeros(first[-1] + segment["n_words"][-1] + 1, bool)
    exact, near = [], []
    for w in np.flatnonzero(whole):
        postings = [segment["positions"][to[i - 1] if i else 0:to[i]] for i in local[window[starts[w]:ends[w]]]]
        found = phrase_starts(postings)
        for pairs, at in ((exact, found), (near, near_positions(postings, reach))):
            pairs += [(d, ids[w]) for d in np.unique(np.searchsorted(first, at, "right") - 1).tolist()]
        for i in range(len(postings)):
            hit[found + i] = True
    at = np.flatnonzero(hit)
    owner = np.searchsorted(first, at, "right") - 1
    rows = {d: ([], set(), set()) for d in sorted({d for d, _ in near} | {*owner.tolist()})}
    for d, position in zip(owner.tolist(), (at - first[owner]).tolist()):
        rows[d][0].append(position)
    for k, pairs in ((1, exact), (2, near)):
        for d, item in pairs:
            if item is not None:
                rows[d][k].add(item)
    return [(d, hits, sorted(items), sorted(close)) for d, (hits, items, close) in rows.items()]


def search(index: DataFrame, items: DataFrame, length: int = 10, reach: int = 20) -> DataFrame:
    """Each indexed document with the words and items that its text shares with ``items``.

    Columns: ``doc_id``, ``n_words``, ``hits`` (the places, from 0, of words in
    an exact match of a window of ``length`` words), ``items`` (ids of items
    with an exact match) and ``near_items`` (those with a window whose words
    all stand within ``reach`` words of its rarest one, in any order).
    Repeated documents have a row each; repeated items count once; items
    without an id leave hits but no id. Empty tables are fine on either side.
    """
    if reach >= GAP:
        raise ValueError(f"a proximity match can't reach over {GAP - 1} words")
    searched = stored(windows(items, length), "windows")
    blocks = -(-searched.count() // BLOCK_WINDOWS)
    schema = "segment long, document int, hits array<int>, items array<long>, near_items array<long>"
    found = [index.sparkSession.createDataFrame([], schema)]
    for k in range(blocks):
        found.append(_search_block(index, searched.where(F.pmod(F.xxhash64("item_id", "window"), F.lit(blocks)) == k), reach, schema))
    lists = ["hits", "items", "near_items"]
    merged = functools.reduce(DataFrame.union, found).groupBy("segment", "document").agg(
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in lists])
    documents = index.select("segment", F.posexplode(F.arrays_zip("doc_id", "n_words")).alias("document", "of"))
    none = {"hits": "array<int>", "items": "array<long>", "near_items": "array<long>"}
    return documents.join(merged, ["segment", "document"], "left").select(
        "of.doc_id", "of.n_words", *[F.coalesce(c, F.array().cast(t)).alias(c) for c, t in none.items()])


def _search_block(index: DataFrame, block: DataFrame, reach: int, schema: str) -> DataFrame:
    rows = block.toArrow()  # about BLOCK_WINDOWS rows
    flat = rows["window"].combine_chunks().flatten().dictionary_encode()
    sent = index.sparkSession.sparkContext.broadcast((
        flat.dictionary, rows["item_id"].to_pylist(), flat.indices.to_numpy(),
        np.cumsum([len(w) for w in rows["window"].to_pylist()])))

    def searched(segments: Iterator[Row]) -> Iterator[tuple]:
        for row in segments:
            if row.words and sent.value[1]:
                known = pc.split_pattern(pa.array([row.words], pa.string()), " ").values
                sizes = np.array(row.n_words)
                segment = {"first": first_positions(sizes), "n_words": sizes,
                           "ends": np.frombuffer(row.ends, "<i4"), "positions": np.frombuffer(row.positions, "<i4")}
                local = pc.fill_null(pc.index_in(sent.value[0], value_set=known), -1).to_numpy()
                for found in _search(segment, local, sent.value, reach):
                    yield row.segment, *found

    # Rows reach Python in batches of a few megabytes; Arrow would send all segments of a task at once.
    rows = index.select("segment", "n_words", "words", "ends", "positions").rdd.mapPartitions(searched)
    return index.sparkSession.createDataFrame(rows, schema)
