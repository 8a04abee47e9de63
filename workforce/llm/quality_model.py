"""Score text quality with a classifier learned from positive and unlabelled texts.

Trusted good texts and unlabelled web texts are enough to train on: with
the share of good texts among all (the class prior), the risk on bad texts
follows from the risks on the other two. That estimate is kept from going
below zero, which stops the model from fitting the unlabelled texts too
closely. Only the prior uses labels of bad texts, as a share.

The model is a small neural network over measures of each whole text: its
character classes, word lengths and repetitions. Measures and scores are
made for every document where it lies; only a bounded sample of measures
reaches the Spark driver, to fit the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.common import column, stored
from workforce.llm.shingles import chunks, shingle_counts, word_hashes

SAMPLE_ROWS = 20_000
HIDDEN = 16
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digits": b"0123456789",
           "marks": b".,;:'-()", "calls": b"!?", "symbols": b"#*$%&<>@^~=+_{}[]\\/", "bars": b"|", "lines": b"\n",
           "spaces": b" \t", "beyond": bytes(range(128, 256))}


def _shares(keys: np.ndarray, texts: int, size: np.ndarray) -> np.ndarray:
    """Distinct values over all values of each text."""
    first = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
    return np.bincount((keys[first] >> np.uint64(48)).astype(int), minlength=texts) / np.maximum(size, 1)


def text_measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of measures for each text of a chunk; a text without words has zeros."""
    texts, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    found = []
    for members in CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        upto = np.concatenate(([0], np.cumsum(table[data])))
        found.append(np.diff(upto[offsets]) / size)
    words, bounds = word_hashes(data, offsets)
    n = np.diff(bounds)
    text = np.repeat(np.arange(texts), n)
    distinct = _shares(np.sort((text.astype(np.uint64) << np.uint64(48)) | (words >> np.uint64(16))), texts, n)
    again = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    owner, _, count = shingle_counts(data, offsets)
    shingles = np.bincount(owner, count, texts)
    found += [np.log1p(n), distinct, np.bincount(text[1:][again], minlength=texts) / np.maximum(n, 1),
              np.bincount(owner, minlength=texts) / np.maximum(shingles, 1), np.log1p(size / np.maximum(n, 1))]
    return np.where(n[:, None] > 0, np.stack(found, axis=1), 0.0)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in chunks(batch.column("text")):
            rows = text_measures(data, offsets)
            ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(rows)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))], ["doc_id", "measures"])


class Scorer:
    """Standardised measures, one hidden layer, one logit."""

    def __init__(self, inputs: np.ndarray, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.mean, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
        self.weights = [rng.normal(0, 0.3, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]

    def layers(self, measures: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.clip((measures - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return x, hidden, hidden @ self.weights[2] + self.weights[3][0]

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.layers(measures)[2], -30, 30)))

    def gradient(self, measures: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """The weights' gradient for the slope of the risk in each logit."""
        x, hidden, _ = self.layers(measures)
        inner = slope[:, None] * self.weights[2] * (1 - hidden ** 2)
        return [x.T @ inner, inner.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.02) -> Scorer:
    """Minimise the non-negative unbiased risk of the sigmoid loss by Adam.

    The risk is ``prior`` times the loss of positives as good, plus the loss
    of the unlabelled as bad less ``prior`` times that of positives as bad.
    While the second part is below zero, the step undoes it instead.
    """
    model = Scorer(unlabelled)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
    for step in range(1, steps + 1):
        p, u = model.score(positive), model.score(unlabelled)
        as_good = -prior * p * (1 - p) / len(positive)
        as_bad = prior * p * (1 - p) / len(positive)
        free = u * (1 - u) / len(unlabelled)
        if u.mean() - prior * p.mean() >= 0:
            parts = (model.gradient(positive, as_good - as_bad), model.gradient(unlabelled, free))
        else:
            parts = (model.gradient(positive, as_bad), model.gradient(unlabelled, -free))
        for k, (a, b) in enumerate(zip(*parts)):
            g = a + b + 1e-5 * model.weights[k]
            m, v = 0.9 * moments[k][0] + 0.1 * g, 0.999 * moments[k][1] + 0.001 * g * g
            moments[k] = m, v
            model.weights[k] = model.weights[k] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-9)
    return model


def _sample(rows: DataFrame, most: int) -> np.ndarray:
    """At most about ``most`` rows' measures, chosen by a hash of the id, so reruns agree."""
    share = min(1.0, most / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < int(share * 1_000_000))
    return np.array([r[0] for r in chosen.orderBy("doc_id").select("measures").collect()], float)


def score_quality(docs: DataFrame, labels: DataFrame, may_learn, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Every document's ``doc_id`` and ``score`` from 0 to 1, higher for likelier good texts.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). ``may_learn``
    says by ``doc_id`` which rows may be learned from. The fit uses at most
    about ``sample_rows`` positives and as many unlabelled rows. Null and
    empty texts are scored as texts without words. Without any positive
    label every score is 0.5; an empty table gives an empty result.
    """
    measured = stored(docs.select(column("doc_id").cast("long").alias("doc_id"), column("text").alias("text"))
                      .mapInArrow(_measured, "doc_id long, measures array<double>"), "text-measures")
    learnable = measured.where(may_learn)
    known = labels.where(may_learn).where(column("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = stored(learnable.join(known, "doc_id"), "labelled-measures")
    good, total = labelled.agg(F.coalesce(F.sum(F.col("quality").cast("long")), F.lit(0)), F.count("*")).first()
    if not good:
        return measured.select("doc_id", F.lit(0.5).alias("score"))
    prior = min((good + 1) / (total + 2), 0.98)
    model = fit(_sample(labelled.where("quality = 1"), sample_rows), _sample(learnable, sample_rows), prior)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("measures").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(rows))], ["doc_id", "score"])

    return measured.mapInArrow(scored, "doc_id long, score double")
