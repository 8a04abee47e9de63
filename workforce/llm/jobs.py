"""Jobs of (spark, data_dir) that run a corpus operator over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm import (alignment, decontamination, exact_dedup, licence_scan, mixing, near_dedup, packing, page_text,
                           quality_model, quality_rules, sharding)
from workforce.llm.common import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix by source weights takes each document, in words."""
    taken = mixing.mix(read_table(spark, data_dir, "documents"))
    return taken.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as token pieces packed into sequences of 2048."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file())


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt to 24 shards whose counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.shard(docs, 24, ["doc_id", "text_crc32", "size"])
    return dealt.select("row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the class of near-copies it belongs to."""
    return near_dedup.near_copies(read_table(spark, data_dir, "documents")).drop("text_hash")


def score_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for each document; a third of the ids is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    scores = quality_model.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                                         F.coalesce(~held_out, F.lit(False)))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the copy that stays for it."""
    return exact_dedup.exact_copies(read_table(spark, data_dir, "documents"))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents, by family."""
    return licence_scan.licence_notices(read_table(spark, data_dir, "documents"))


def judge_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and whether it passes the quality rules."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents"))
    return judged.select("row.doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document, with corpus-wide support."""
    return alignment.align_corpus(read_table(spark, data_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document also stands in benchmark items, and in which."""
    index = decontamination.index_documents(read_table(spark, data_dir, "documents"))
    found = decontamination.search(index, read_table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
