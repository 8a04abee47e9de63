"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents are cut into pieces no longer than a sequence, and the pieces are
bins' items. Tasks pack partitions of the pieces by best-fit decreasing. A
lower bound from dual feasible functions certifies a partition whose bin
count can't be improved. Partitions above their bound give the documents of
their unfilled bins to an exchange; certified ones give only their emptiest
bin. The exchange is dealt anew and packed again, until the count meets the
bound for the whole table, one partition has seen all that was left over,
or a set number of exchanges is reached.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.common import column, stored

PARTITION_PIECES = 8192
PIECE = "uid long, doc_id long, piece int, start long, length long, ids_crc32 long"

# How a byte-level vocabulary writes bytes: printable ones as they are, the rest from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The pattern that splits text before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White-space characters in a row that the fast encoder is not given.
LONG_SPACE = 10_000


def byte_vocabulary(vocabulary: str) -> dict[bytes, int]:
    """The bytes of each token and its id, special tokens left out, of a vocabulary given as the text of its JSON file."""
    spec = json.loads(vocabulary)
    byte_of = {chr(b): b for b in PRINTABLE}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in set(PRINTABLE))}
    special = special_tokens(vocabulary)
    return {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}


def special_tokens(vocabulary: str) -> set[str]:
    return {t["content"] for t in json.loads(vocabulary)["added_tokens"]}


def load_encoding(vocabulary: str, special_as_text: bool = False) -> Callable[[str], list[int]]:
    """A function from text to ids for a byte-level BPE vocabulary given as the text of its JSON file.

    The ids are those of the ``tokenizers`` library. A special token written
    in a text has its own id, unless it is to be read as plain text. Most
    texts get their ids from ``tiktoken``, several times faster. It knows no
    special tokens here and fails on very long runs of white space, so texts
    with either don't.
    """
    import tiktoken

    special = set() if special_as_text else special_tokens(vocabulary)
    fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=byte_vocabulary(vocabulary), special_tokens={})
    long_space = re.compile(rf"\s{{{LONG_SPACE}}}")

    @functools.cache
    def whole():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.encode_special_tokens = special_as_text
        return tokenizer

    def encode(text: str) -> list[int]:
        if any(token in text for token in special) or (len(text) >= LONG_SPACE and long_space.search(text)):
            return whole().encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def cut(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """The pieces of each document: its ids, then ``end_id``, cut from the end into full pieces.

    Only the first piece of a longer document may be shorter than
    ``capacity``. ``uid`` numbers the pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = PIECE.replace("uid long, ", "") + (", ids array<int>" if with_ids else "")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(vocabulary.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = np.array(encode(text.as_py() or "") + [end_id], "<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        row = (doc_id, k, a, b - a, zlib.crc32(ids[a:b]))
                        rows.append(row + (ids[a:b].astype("i4"),) if with_ids else row)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                values = list(zip(*rows)) or [[]] * (5 + with_ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(values, types)], names[:len(values)])

    texts = docs.select(column("doc_id").cast("long").alias("doc_id"), column("text").alias("text"))
    return stored(texts.mapInArrow(pieces, schema)
                  .withColumn("uid", F.monotonically_increasing_id()), "pieces")


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for ``counts[n]`` items of each length n.

    Dual feasible functions map lengths so that no filled bin exceeds one.
    One family, for each threshold t, counts items over ``capacity - t`` as
    whole bins, leaves the middle as it is and ignores items under t;
    another rounds multiples of a k-th of the bin.
    """
    lengths = np.arange(capacity + 1)
    best = -(-int(counts @ lengths) // capacity)
    many, volume = np.cumsum(counts), np.cumsum(counts * lengths)
    t = np.arange(1, capacity // 2 + 1)
    large = many[-1] - many[capacity - t]
    middle = volume[capacity - t] - volume[t - 1]
    best = max(best, int((large - (-middle // capacity)).max(initial=0)))
    for k in range(2, 21):
        scaled = (k + 1) * lengths
        worth = np.where(scaled % capacity == 0, k * lengths, scaled // capacity * capacity)
        best = max(best, -(-int(counts @ worth) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's bin and offset, and each bin's free room."""
    bins, offsets = np.zeros(len(lengths), int), np.zeros(len(lengths), int)
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = open_rooms >> n
        if fitting:
            free = n + (fitting & -fitting).bit_length() - 1
            b = by_room[free].pop()
            if not by_room[free]:
                open_rooms ^= 1 << free
        else:
            free, b = capacity, len(room)
            room.append(capacity)
        bins[i], offsets[i], room[b] = b, capacity - free, free - n
        if room[b]:
            by_room[room[b]].append(b)
            open_rooms |= 1 << room[b]
    return bins, offsets, np.array(room, int)


def _pack_partitions(pieces: DataFrame, partitions: int, capacity: int, turn: int) -> DataFrame:
    """One packing of each partition: ``sequence_id``, ``offset`` and whether the bin is given away."""
    def packed(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy().astype(int)
        bins, offsets, room = best_fit_decreasing(lengths, capacity)
        given = room > 0
        if len(room) == least_bins(np.bincount(lengths, minlength=capacity + 1), capacity):
            given &= np.arange(len(room)) == room.argmax()
        first = np.full(len(room), np.iinfo(np.int64).max)
        uid = table.column("uid").to_numpy()
        np.minimum.at(first, bins, uid)
        out = table.drop_columns(["part"])
        return (out.append_column("sequence_id", pa.array(first[bins]))
                .append_column("offset", pa.array(offsets.astype("i8"))).append_column("given", pa.array(given[bins])))

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("uid", F.lit(turn)), F.lit(partitions)))
    return stored(dealt.groupBy("part").applyInArrow(
        packed, PIECE + ", sequence_id long, offset long, given boolean"), "packed-pieces")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
         partition_pieces: int = PARTITION_PIECES, exchanges: int = 4,
         with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Columns: ``doc_id``, ``piece``, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, and the
    piece's ``ids`` if asked for. A null or empty text is a document of
    ``end_id`` alone. Repeated rows are packed each. An empty table gives
    an empty result.
    """
    pieces = cut(docs, tokenizer_file, capacity, end_id, with_ids)
    slim = pieces.drop("ids").select("uid", "doc_id", "piece", "start", "length", "ids_crc32")
    columns = [*slim.columns, "sequence_id", "offset"]
    done = [slim.where(F.col("length") == capacity)
            .withColumns({"sequence_id": F.col("uid"), "offset": F.lit(0).cast("long")})]
    loose = slim.where(F.col("length") < capacity)
    counts = np.zeros(capacity + 1, int)
    for length, n in loose.groupBy("length").count().collect():  # one row per length at most
        counts[length] = n
    bound, settled, turn, left = least_bins(counts, capacity), 0, 0, int(counts.sum())
    while left:
        partitions = -(-left // partition_pieces)
        packed = _pack_partitions(loose, partitions, capacity, turn)
        found = packed.where(F.col("offset") == 0).agg(
            F.count("*").alias("bins"), F.count_if("given").alias("given")).first()
        if partitions == 1 or turn == exchanges or settled + found["bins"] <= bound or not found["given"]:
            done.append(packed.select(columns))
            break
        done.append(packed.where("not given").select(columns))
        settled += found["bins"] - found["given"]
        loose, turn = packed.where("given").drop("sequence_id", "offset", "given"), turn + 1
        left = loose.count()
    placed = functools.reduce(DataFrame.unionByName, done)
    if with_ids:
        placed = placed.join(pieces.select("uid", "ids"), "uid")
    return placed.drop("uid")
