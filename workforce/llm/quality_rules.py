"""Keep documents that pass a cascade of quality rules.

Word, symbol and repetition counts of every text come first, and a document
with hardly any words or with much repeated text is out at once. The rest
meet the rules one by one and stop at the first that rejects them. The
order is chosen from the data: each rule runs alone over a sample of the
documents, and rules that reject most per second of work go first. The
order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.common import SPACES, column, let, stored, whole_row, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _covered(found: Column) -> Column:
    """Words that the repeated windows cover, from the windows' sorted first words."""
    gaps = F.zip_with(found, F.slice(found, 2, F.size(found)),
                      lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    return F.aggregate(gaps, F.lit(0), lambda n, gap: n + gap)


def _repeat_words(tokens: Column) -> Column:
    """Words inside windows of five words that occur more than once in the text."""
    def windows(hashes: Column) -> Column:
        each = F.transform(hashes, lambda h, i: F.xxhash64(
            h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return F.slice(each, 1, F.size(hashes) - (WINDOW - 1))

    def repeated(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = let(placed, lambda p: F.flatten(F.zip_with(
            p, F.slice(p, 2, F.size(p)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
            .otherwise(F.array().cast("array<int>")))))
        return let(F.array_sort(F.array_distinct(twins)), _covered)

    counted = let(let(F.transform(tokens, lambda w: F.xxhash64(w)), windows), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(repeated(h)))
    return F.when(F.size(tokens) > WINDOW, counted).otherwise(F.lit(0))


def _duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    full = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    return let(full, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def text_counts(text: Column) -> Column:
    """The counts of a text as a struct of longs; a null text counts as empty."""
    return let(F.coalesce(text, F.lit("")), lambda t: let(words(t), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(t, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        _duplicate_lines(t).cast("long").alias("n_dup_lines"),
        _repeat_words(w).cast("long").alias("n_repeat_words"))))


def fails_base(n_words: Column, n_repeat_words: Column, least_words: int = 10,
               most_repeated_percent: int = 20) -> Column:
    return (n_words < least_words) | (100 * n_repeat_words > most_repeated_percent * n_words)


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document, from its ``text`` and the counts."""
    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    n_words, text = F.col("n_words"), F.coalesce(F.col("text"), F.lit(""))
    upper = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return [
        Rule("symbols", F.col("n_symbols") > 0.3 * n_words),
        Rule("word length", (F.col("word_chars") < 2 * n_words) | (F.col("word_chars") > 25 * n_words)),
        Rule("repeated lines", F.col("n_dup_lines") > 0.5 * F.size(F.split(text, "\n"))),
        Rule("capitals", upper > 0.5 * letters),
        Rule("few letters", letters < 0.5 * F.col("word_chars")),
        Rule("exclamations", F.length(F.regexp_replace(text, "[^!]+", "")) > 0.5 * n_words),
    ]


def by_rejection_per_cost(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules, those first that reject most of the sample per second."""
    def run(rejects: Column) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        return rejected, time.perf_counter() - began

    idle = min(run(F.lit(False))[1] for _ in range(2))
    worth = {}
    for rule in rules:
        rejected, seconds = run(rule.rejects)
        worth[rule.name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def judge(docs: DataFrame, rules: list[Rule] | None = None, sample_fraction: float | None = None, seed: int = 5,
          sample_rows: int = 5000) -> DataFrame:
    """Each document as ``row`` with its counts, ``base_failed`` and ``kept``.

    A null text counts as empty and so has too few words. ``kept`` is false
    for documents that fail the base or any rule. The sample of about
    ``sample_rows`` documents, or of ``sample_fraction`` if given, only sets
    the order of the rules; every document is judged. Repeated rows are judged
    each; an empty table gives an empty result.
    """
    rules = default_rules() if rules is None else rules

    def counted(rows: DataFrame) -> DataFrame:
        found = rows.select(whole_row(docs).alias("row"), column("text").alias("text"),
                            text_counts(column("text")).alias("counts"))
        return found.select("row", "text", "counts.*")

    if sample_fraction is None:
        sample_fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(counted(docs.sample(sample_fraction, seed)).drop("row"), "rule-sample")
    verdict = F.lit(False)
    for rule in reversed(by_rejection_per_cost(sample, rules)):
        verdict = F.when(F.coalesce(rule.rejects, F.lit(False)), F.lit(True)).otherwise(verdict)
    base = fails_base(F.col("n_words"), F.col("n_repeat_words"))
    return (counted(docs).withColumn("base_failed", base)
            .withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(~verdict))
            .drop("text"))
