"""Find texts that are equal but for white space, by Grace hashing.

Documents are dealt to buckets by a hash of their text without white space,
and each bucket is resolved in a hash table that compares complete texts.
Spark's shuffle files are the spill files. Before any text moves, the sizes
of the buckets are summed from hashes alone; while one bucket with several
texts is larger than a table may be, all buckets are divided again by more
of the hash. A task then reads its buckets one after the other and holds
one table at a time.

Copies never gather: each batch of a task gives away one row per text, with
the number of its copies, so a text that makes up a third of the corpus
arrives as a few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.common import SPACES, column, stored, whole_row

TABLE_BYTES = 64 << 20
DIVIDE_BY = 8


def _better(a: tuple, b: tuple) -> bool:
    """Whether a (length, id) stays before b: the longer text, then the smaller id, null last."""
    if a[0] != b[0]:
        return a[0] > b[0]
    return b[1] is None if a[1] is None or b[1] is None else a[1] < b[1]


def _contents(texts: pa.Array) -> list[bytes]:
    """Each text in UTF-8 without white space; null counts as empty."""
    return [(t or b"").translate(None, SPACES.encode()) for t in texts.cast(pa.binary()).to_pylist()]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = _contents(batch.column("text"))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "text_sha256": [hashlib.sha256(c).hexdigest() for c in contents],
            "length": pc.fill_null(pc.utf8_length(batch.column("text")), 0).cast(pa.int64()),
            "bytes": pa.array(map(len, contents), pa.int64())})


class _Table:
    """Rows that stay, one for each text; a dict probes by hash and compares whole texts."""

    def __init__(self) -> None:
        self.place: dict[bytes, int] = {}
        self.rank: list[tuple] = []
        self.copies: list[int] = []
        self.chunks: list[pa.RecordBatch] = []
        self.at: list[int] = []
        self.held = 0

    def add(self, batch: pa.RecordBatch) -> None:
        new_rows: list[int] = []
        columns = (batch.column(c).to_pylist() for c in ("length", "id", "copies"))
        contents = _contents(batch.column("row").field("text"))
        for i, (key, length, ident, copies) in enumerate(zip(contents, *columns)):
            k = self.place.get(key)
            if k is None:
                self.place[key] = len(self.rank)
                self.rank.append((length, ident))
                self.copies.append(copies)
                self.at.append(self.held + len(new_rows))
                new_rows.append(i)
                continue
            self.copies[k] += copies
            if _better((length, ident), self.rank[k]):
                self.rank[k] = (length, ident)
                self.at[k] = self.held + len(new_rows)
                new_rows.append(i)
        if new_rows:
            self.chunks.append(batch.take(pa.array(new_rows)))
            self.held += len(new_rows)

    def rows(self) -> Iterator[pa.RecordBatch]:
        if self.rank:
            kept = pa.Table.from_batches(self.chunks).take(pa.array(self.at))
            place = kept.schema.get_field_index("copies")
            kept = kept.set_column(place, kept.schema.field(place), pa.array(self.copies, pa.int64()))
            yield from kept.combine_chunks().to_batches(max_chunksize=2000)


def _once_per_batch(buckets: int):
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = _Table()
            table.add(batch)
            for rows in table.rows():
                digests = [hashlib.sha256(c).hexdigest() for c in _contents(rows.column("row").field("text"))]
                yield (rows.append_column("text_sha256", pa.array(digests, pa.string()))
                       .append_column("bucket", pa.array([_bucket(d, buckets) for d in digests], pa.int64())))
    return dealt


def _bucket(digest: str, buckets: int) -> int:
    return int(digest[:15], 16) % buckets


def _once_per_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by bucket; a table lives as long as its bucket."""
    table, bucket = _Table(), None
    for batch in batches:
        ids = batch.column("bucket").to_numpy()
        cuts = [0, *((ids[1:] != ids[:-1]).nonzero()[0] + 1).tolist(), len(ids)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if ids[start] != bucket:
                yield from table.rows()
                table, bucket = _Table(), ids[start]
            table.add(batch.slice(start, end - start))
    yield from table.rows()


def _bucket_count(digests: DataFrame, table_bytes: int) -> int:
    """Buckets needed until each holds one text or fits a table."""
    texts = digests.groupBy("text_sha256").agg(F.max("bytes").alias("bytes"))
    number = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    total = digests.agg(F.sum("bytes")).first()[0] or 0
    buckets = max(1, -(-2 * total // table_bytes))
    while not (texts.groupBy(F.pmod(number, F.lit(buckets))).agg(F.sum("bytes").alias("b"), F.count("*").alias("n"))
               .where((F.col("b") > table_bytes) & (F.col("n") > 1)).isEmpty()):
        buckets *= DIVIDE_BY
    return buckets


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``bytes`` of the text without white space, and its full ``length``."""
    slim = docs.select(column("doc_id").cast("long").alias("doc_id"), column("text").alias("text"))
    return stored(slim.mapInArrow(_digests, "doc_id long, text_sha256 string, length long, bytes long"), "text-digests")


def distinct_texts(docs: DataFrame, digests: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One document per text as ``row``, with ``copies``, the rows of that text, and ``text_sha256``.

    Texts are equal if they are so without white space; null counts as
    empty. The row with the longest original text stays, then the one with
    the smallest ``doc_id`` (null last); of rows equal in both any one. An
    empty table gives an empty result. ``digests`` are those of ``docs``.
    """
    records = docs.select(whole_row(docs).alias("row"),
                          F.coalesce(F.length(column("text")), F.lit(0)).cast("long").alias("length"),
                          column("doc_id").cast("long").alias("id"), F.lit(1).cast("long").alias("copies"))
    dealt = records.withColumns({"text_sha256": F.lit(""), "bucket": F.lit(0).cast("long")}).schema
    once = (records.mapInArrow(_once_per_batch(_bucket_count(digests, table_bytes)), dealt)
            .repartition("bucket").sortWithinPartitions("bucket"))
    return once.mapInArrow(_once_per_bucket, dealt).select("row", "copies", "text_sha256", "length")


def exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every document's ``doc_id`` with the copy that stays for it.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space. Of rows repeated in
    full exactly one is kept.
    """
    digests = text_digests(docs)
    slim = docs.select(column("doc_id").alias("doc_id"), column("text").alias("text"))
    groups = distinct_texts(slim, digests, table_bytes).select(
        "text_sha256", F.col("row.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("length").alias("keep_length"))
    members = digests.groupBy("doc_id", "text_sha256", "length").agg(F.count("*").alias("rows"))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("keep_length"))
    return (members.join(groups, "text_sha256")
            .select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("nth"))
            .select("doc_id", "keep_id", "group_size", (stays & (F.col("nth") == 1)).alias("kept"), "text_sha256"))


def without_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The documents that stay, with all their columns."""
    return stored(distinct_texts(docs, text_digests(docs), table_bytes).select("row.*"), "distinct-documents")
