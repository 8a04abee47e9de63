"""Mix sources to target weights by repeating or thinning their documents.

The words of each source are summed, the whole word count is shared among
the sources by weight, and a source's rate is its target over its size. A
document is taken floor(rate) times, plus one more copy by a hash-seeded
draw with the rate's fraction as its probability.

A few long documents could carry a small source far from its target, so the
draws are cut where the words drawn so far make up the fraction, not at the
fraction itself. The two agree as a source grows, and each source ends
within about one document of its target.

Only sums per source and draw bucket are shuffled, so a source holding most
of the corpus costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.common import column, stored, whole_row, words
from workforce.operators.sequence import global_positions

DRAW_BUCKETS = 4096


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    text = column("text")
    draw = F.pmod(F.xxhash64(F.lit(seed), column("doc_id"), text), F.lit(DRAW_BUCKETS))
    return docs.select(whole_row(docs).alias("row"), column("source").alias("source"),
                       F.size(words(text)).cast("long").alias("size"), draw.alias("draw"))


def weights_in_order(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn."""
    keyed = sources.withColumn("missing", F.col("source").isNull())
    placed = global_positions(keyed, ["missing", "source"], start=0)
    turn = F.pmod(F.col("_pos"), F.lit(len(weights))).cast("int")
    return placed.select("source", "size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"))


def share_by_weight(sources: DataFrame, most: float) -> DataFrame:
    """Add ``target``: all sizes shared by ``weight``, none above ``most`` times its size.

    What a source at its limit can't take is shared again among the others.
    Each pass is one sum over the sources; it ends when no further source
    reaches its limit.
    """
    limit = F.col("size") * F.lit(float(most))
    at_limit, level = F.lit(False), None
    full = -1
    while True:
        sums = sources.agg(
            F.sum("size").alias("total"), F.sum(F.when(at_limit, limit)).alias("spent"),
            F.sum(F.when(~at_limit, F.col("weight"))).alias("open"),
            F.count(F.when(at_limit, 1)).alias("full")).first()
        if sums["full"] == full or not sums["open"]:
            break
        full = sums["full"]
        level = (sums["total"] - (sums["spent"] or 0.0)) / sums["open"]
        at_limit = limit < F.col("weight") * F.lit(level)
    share = F.when(at_limit, limit).otherwise(F.col("weight") * F.lit(level or 0.0))
    return sources.withColumn("target", share.cast("double"))


def source_rates(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0,
                 seed: int = 17) -> DataFrame:
    """One row per source: ``source_size``, ``target``, whole copies and the draw to stop at."""
    drawn = stored(_sized(docs, seed).groupBy("source", "draw").agg(F.sum("size").alias("size")),
                   "source-draws")
    sizes = stored(weights_in_order(drawn.groupBy("source").agg(F.sum("size").alias("size")), weights),
                   "source-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = (share_by_weight(sizes, most)
             .select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target")
             .withColumn("whole", F.floor(rate + F.lit(1e-9)))
             .withColumn("wanted", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))
    upto = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    edges = (drawn.withColumn("below", F.sum("size").over(upto)).select("source", "draw", "below")
             .unionByName(sizes.select("source", F.lit(-1).cast("long").alias("draw"),
                                       F.lit(0).cast("long").alias("below"))))
    return (edges.join(rates, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of").agg(
                F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                F.first("whole").alias("whole"),
                F.min(F.struct(F.abs(F.col("below") - F.col("wanted")), "draw"))["draw"].alias("last_draw")))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0,
        seed: int = 17) -> DataFrame:
    """Every document with how often the mix takes it.

    Columns: ``row`` (the document), ``size`` in words, ``source_size``,
    ``target`` and ``copies``. A null source is a source of its own; null
    and empty texts have size 0; rows repeated in full are drawn alike. An
    empty table gives an empty result. The same rows and seed always give
    the same mix.
    """
    rates = stored(source_rates(docs, weights, most, seed), "source-rates")
    taken: Column = F.col("whole") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return (_sized(docs, seed).join(rates, F.col("source").eqNullSafe(F.col("of")))
            .select("row", "size", "source_size", "target", taken.cast("long").alias("copies")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0,
                    seed: int = 17) -> DataFrame:
    """The mixed corpus itself: each document as often as it is taken."""
    taken = mix(docs, weights, most, seed).where("copies > 0")
    return (taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
            .select("row.*"))
