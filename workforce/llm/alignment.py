"""Align two tokenizers over a corpus: which of their tokens stand for the same text.

Two tokenisations of one text are cut where a token of each ends at the same
byte. Tokens of one piece between two cuts are linked, and a link's count is
the number of documents that have it.

Counts of the most frequent links, up to a fixed number, are sent to all
tasks; the others are joined. A link that most documents have thus never
gathers in one task, and no link is left out.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.common import column, stored
from workforce.llm.packing import byte_vocabulary, load_encoding

SENT_LINKS = 1 << 19
# A single space between two words.
BETWEEN_WORDS = re.compile(r" (?=\S)(?<=\S )")
# Words that a task remembers, besides as many older ones, and the longest of them in characters.
KEPT_WORDS = 1 << 16
KEPT_LENGTH = 40
# Groups with more links are linked by distinct ids instead of one by one.
LARGE_GROUP = 10_000
TOTALS = ["n_a", "n_b", "n_groups", "n_links"]


def shared_cuts(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes at which tokens of both sides end, with 0, and how many tokens of each side lie before them."""
    a_at = dict(zip(a_lengths.cumsum().tolist(), range(1, len(a_lengths) + 1)))
    b_at = dict(zip(b_lengths.cumsum().tolist(), range(1, len(b_lengths) + 1)))
    ends = sorted(a_at.keys() & b_at.keys())
    return np.array([0, *ends]), np.array([0, *map(a_at.get, ends)]), np.array([0, *map(b_at.get, ends)])


class Alignment(NamedTuple):
    """Ids of both sides of a text with their shared cuts."""

    a: np.ndarray
    b: np.ndarray
    ends: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray

    def links(self, in_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All links in some of the groups, in the order of the first side, and how many each of its ids has."""
        a_sizes, b_sizes = np.diff(self.a_cuts), np.diff(self.b_cuts)
        partners = np.repeat(np.where(in_groups, b_sizes, 0), a_sizes)
        place = np.arange(partners.sum()) - np.repeat(partners.cumsum() - partners, partners)
        others = self.b[np.repeat(np.repeat(self.b_cuts[:-1], a_sizes), partners) + place]
        return np.repeat(self.a, partners) << 32 | others, partners

    def linked_often(self, groups: np.ndarray) -> dict[int, int]:
        """Links in some of the groups with how often each occurs, from the distinct ids of each group."""
        often: Counter = Counter()
        for g in np.flatnonzero(groups):
            b_times = Counter(self.b[self.b_cuts[g]:self.b_cuts[g + 1]].tolist())
            for x, n in Counter(self.a[self.a_cuts[g]:self.a_cuts[g + 1]].tolist()).items():
                often.update({x << 32 | y: n * m for y, m in b_times.items()})
        return often


class Aligned(NamedTuple):
    """Part of a text: numbers of tokens and groups, links as bytes, those of large groups with their times, groups as text."""

    n_a: int
    n_b: int
    n_groups: int
    links: bytes
    often: dict[int, int] | None
    groups: str


def counted(links: Iterable[bytes], often: Iterable[dict[int, int] | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct links of a text's parts and how often each occurs."""
    found, times = np.unique(np.frombuffer(b"".join(links), "i8"), return_counts=True)
    if more := [o for o in often if o]:
        total = sum(map(Counter, more), Counter(dict(zip(found.tolist(), times.tolist()))))
        found, times = (np.array(c, "i8") for c in zip(*sorted(total.items())))
    return found, times


class Aligner:
    """Aligns texts by a byte-level BPE vocabulary and a SentencePiece model, each given as its file's content.

    Neither merges across a single space between two words, so texts are
    aligned word by word, and words already seen are remembered.
    """

    def __init__(self, vocabulary: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a_encode = load_encoding(vocabulary, special_as_text=True)
        tokens = {i: t for t, i in byte_vocabulary(vocabulary).items()}
        self.a_token = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        pieces = SentencePieceProcessor(model_proto=model)
        self.b_encode = pieces.encode
        self.b_token = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, pieces.id_to_piece(i)) for i in range(pieces.vocab_size()))]
        self.a_length, self.b_length = (np.array(list(map(len, t))) for t in (self.a_token, self.b_token))
        # Each id as text, followed by a comma or, at the end of its side of a group, by another mark.
        self.a_text, self.b_text = (np.array([f"{i}{end}" for end in ends for i in range(len(t))], object)
                                    for t, ends in ((self.a_token, ",|"), (self.b_token, ",;")))
        self.known: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    def align(self, text: str) -> Alignment | None:
        """None if the tokens don't spell the text with a space before it."""
        a, b, spelt = self.a_encode(" " + text), self.b_encode(text), (" " + text).encode()
        if any(b"".join([token[i] for i in ids]) != spelt for token, ids in ((self.a_token, a), (self.b_token, b))):
            return None
        a, b = np.array(a), np.array(b)
        return Alignment(a, b, *shared_cuts(self.a_length[a], self.b_length[b]))

    def group_marks(self, found: Alignment) -> list[str]:
        """Groups as text, such as ``1,2|3;4|5,6;``, one id and mark after the other."""
        a, b, _, a_cuts, b_cuts = found
        a_last, b_last = np.zeros(len(a), int), np.zeros(len(b), int)
        a_last[a_cuts[1:] - 1] = len(self.a_token)
        b_last[b_cuts[1:] - 1] = len(self.b_token)
        merged = np.empty(len(a) + len(b), object)
        merged[np.arange(len(a)) + np.repeat(b_cuts[:-1], np.diff(a_cuts))] = self.a_text[a + a_last]
        merged[np.arange(len(b)) + np.repeat(a_cuts[1:], np.diff(b_cuts))] = self.b_text[b + b_last]
        return merged.tolist()

    def alone(self, text: str) -> Aligned | None:
        found = self.align(text)
        if found is None:
            return None
        large = np.diff(found.a_cuts) * np.diff(found.b_cuts) > LARGE_GROUP
        return Aligned(len(found.a), len(found.b), len(found.ends) - 1, found.links(~large)[0].tobytes(),
                       found.linked_often(large), "".join(self.group_marks(found)))

    def learn(self, words: list[str]) -> None:
        """Remember words, aligned in one go; those not spelt exactly are found by halving."""
        found = self.align(" ".join(words)) if words else None
        if found is None:
            if len(words) > 1:
                self.learn(words[:len(words) // 2])
                self.learn(words[len(words) // 2:])
            elif words:
                self.known[words[0]] = ()
            return
        lengths = np.array([len(w.encode()) + 1 for w in words])
        cuts = np.searchsorted(found.ends, np.append(0, lengths.cumsum()))
        links, partners = found.links(np.ones(len(found.ends) - 1, bool))
        a, b, marks = found.a_cuts[cuts], found.b_cuts[cuts], self.group_marks(found)
        at = 8 * np.append(0, partners.cumsum())[a]
        links = links.tobytes()
        a, b, cuts, at = (c.tolist() for c in (a, b, cuts, at))
        for i, word in enumerate(words):
            j = i + 1
            self.known[word] = (a[j] - a[i], b[j] - b[i], cuts[j] - cuts[i], links[at[i]:at[j]], None,
                                "".join(marks[a[i] + b[i]:a[j] + b[j]]))

    def documents(self, texts: list[str | None]) -> Iterator[list[tuple]]:
        """Per text its words' parts, in the order of ``Aligned``; none if the text has no tokens."""
        split = [BETWEEN_WORDS.split(t) if t else [] for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.older, self.known = self.known, {}
        # Spaces at the ends of a text would merge with those between the words that are learnt.
        new = {w for words in split for w in words[1:-1]}.difference(self.known)
        self.known.update({w: self.older[w] for w in new if w in self.older})
        self.learn([w for w in new if w not in self.older and len(w) <= KEPT_LENGTH])
        for words in split:
            found = list(map(self.known.get, words))
            if None in found:
                found = [self.alone(w) if f is None else f for w, f in zip(words, found)]
            yield found if all(found) else []


def document_links(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, with_groups: bool = False) -> DataFrame:
    """The distinct ``links`` of each document and their ``times``, as arrays of equal length.

    A link is the id of the first tokenizer times 2**32 plus that of the
    second. Further columns: ``uid``, ``doc_id``, the numbers of tokens,
    groups and links (each time counted), ``groups_sha256``, and the
    ``groups`` as text if asked for, as in ``1,2|3;4|5,6``. A text that is
    null, empty or not spelt exactly by both tokenizers has none.
    """
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_tokenizer, "rb") as b:
        tokenizers = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, " \
             "links array<long>, times array<long>" + (", groups string" if with_groups else "")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*tokenizers.value)
        none = np.array([], "i8")
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows, links = [], []
                for words in aligner.documents(part.column(1).to_pylist()):
                    if not words:
                        rows.append((0, 0, 0, 0, "", ""))
                        links.append((none, none))
                        continue
                    n_a, n_b, n_groups, pairs, often, texts = zip(*words)
                    groups = "".join(texts)[:-1]
                    links.append(counted(pairs, often))
                    rows.append((sum(n_a), sum(n_b), sum(n_groups), int(links[-1][1].sum()),
                                 hashlib.sha256(groups.encode()).hexdigest(), groups if with_groups else ""))
                ends = pa.array(np.cumsum([0, *(len(x) for x, _ in links)]), pa.int32())
                *totals, digests, groups = zip(*rows)
                columns = [part.column(0), *(pa.array(c, pa.int64()) for c in totals), pa.array(digests),
                           *(pa.ListArray.from_arrays(ends, np.concatenate(c)) for c in zip(*links))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(groups)] * with_groups, [
                    "doc_id", *TOTALS, "groups_sha256", "links", "times", "groups"][:len(columns) + with_groups])

    texts = docs.select(column("doc_id").cast("long").alias("doc_id"), column("text").alias("text"))
    return stored(texts.mapInArrow(linked, schema).withColumn("uid", F.monotonically_increasing_id()), "document-links")


def link_counts(links: DataFrame) -> DataFrame:
    """Each ``link`` with the ``documents`` that have it, and whether no link of its first token has more, as ``best``."""
    counts = stored(links.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("documents")),
                    "link-counts")
    a = F.shiftright("link", 32)
    highest = counts.groupBy(a.alias("a")).agg(F.max("documents").alias("highest"))
    return stored(counts.withColumn("a", a).join(highest, "a").select(
        "link", "documents", (F.col("documents") == F.col("highest")).alias("best")), "link-counts")


def least_sent(counts: DataFrame, most: int) -> int:
    """The least power of two that at most ``most`` links reach in documents."""
    sizes = counts.groupBy(F.floor(F.log2("documents")).cast("int").alias("power")).count().collect()  # 63 rows at most
    power, links = 64, 0
    for p, n in sorted(((r["power"], r["count"]) for r in sizes), reverse=True):
        if links + n > most:
            break
        power, links = p, links + n
    return 2 ** min(power, 62) if links else 1 << 62


def align_corpus(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, sent_links: int = SENT_LINKS) -> DataFrame:
    """Each document's alignment and how well the corpus supports it.

    ``n_best`` counts its links that no other link of the same first token
    beats in documents, ``count_sum`` sums the documents of all its links.
    Other columns are those of ``document_links``. Repeated rows count
    each. An empty table gives an empty result.
    """
    links = document_links(docs, byte_tokenizer, piece_tokenizer)
    counts = link_counts(links)
    least = least_sent(counts, sent_links)
    sent = counts.where(F.col("documents") >= least).orderBy("link").toArrow()  # sent_links rows at most
    table = docs.sparkSession.sparkContext.broadcast(
        tuple(sent[c].to_numpy().astype("i8") for c in ("link", "documents", "best")))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, documents, best = (np.append(c, -1) for c in table.value)
        for batch in batches:
            lists, times = batch.column("links"), batch.column("times").flatten().to_numpy()
            values, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            owner = np.repeat(np.arange(len(sizes)), sizes)
            at = np.searchsorted(link[:-1], values)
            known = link[at] == values
            sums = [np.zeros(len(sizes), "i8") for _ in range(2)]
            for total, weight in zip(sums, (best, documents)):
                np.add.at(total, owner[known], weight[at[known]] * times[known])
            ends = pa.array(np.cumsum([0, *np.bincount(owner[~known], minlength=len(sizes))]), pa.int32())
            rest = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([values[~known], times[~known]], ["link", "times"]))
            yield pa.RecordBatch.from_arrays([batch.column("uid"), *map(pa.array, sums), rest],
                                             ["uid", "n_best", "count_sum", "rest"])

    known = stored(links.select("uid", "links", "times").mapInArrow(
        scored, "uid long, n_best long, count_sum long, rest array<struct<link: long, times: long>>"), "scored-links")
    rare = (known.select("uid", F.inline("rest")).join(counts.where(F.col("documents") < least), "link")
            .select("uid", (F.col("best").cast("long") * F.col("times")).alias("n_best"),
                    (F.col("documents") * F.col("times")).alias("count_sum")))
    sums = known.drop("rest").union(rare).groupBy("uid").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return links.select("uid", "doc_id", *TOTALS, "groups_sha256").join(sums, "uid").select(
        "doc_id", *TOTALS, "n_best", "count_sum", "groups_sha256")
