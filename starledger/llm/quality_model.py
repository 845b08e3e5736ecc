"""A text quality classifier: a linear support vector machine over naive Bayes features.

The indicator of each n-gram is scaled by the logarithm of how much more often it occurs in good texts
than in bad ones. A linear model with hinge loss is then fitted by dual coordinate descent. N-grams are
runs of one or two words, and runs of one to three shapes. The shape of a word of up to three letters is the
word; that of a longer one is its case and about how long it is, so that texts of rare words share features too.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.labelled import MOST_ROWS, fitting_rows, held_out, logistic_fit
from starledger.llm.tables import read_table, small_blocks

BUCKETS = 1 << 18
THRESHOLD = 0.7
LEAST_TEXTS = 5
TOKENS = re.compile(r"\w+|[^\w\s]|\n")
DIGITS = re.compile(r"\d")


class Marks(dict):
    """The two marks of each token, worked out on first use: 32 bits for its shape, then 32 for the word itself."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        shape = "A" if len(token) > 1 and token.isupper() else "a" if token.islower() else "Aa" if token.istitle() else "0" if token.isdigit() else "x"
        name = token if len(token) <= 3 or not token.isalpha() else f"{shape}{min(len(token), 16) // 4}"
        mark = self[token] = crc32(DIGITS.sub("0", name).encode("utf-8", "replace")) | crc32(token.lower().encode("utf-8", "replace"), 1) << 32
        return mark


def ngrams(text: str, marks: Marks, buckets: int = BUCKETS) -> np.ndarray:
    """The distinct buckets of a text's runs of one to three shapes, and of one or two words."""
    tokens = np.array([marks[t] for t in TOKENS.findall(text)], dtype=np.uint64)
    found = []
    for mark, longest in ((tokens & np.uint64(0xFFFFFFFF), 3), (tokens >> np.uint64(32), 2)):
        found.append(mark)
        for n, odd in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F))[: longest - 1]:
            if len(tokens) > n:
                found.append((found[-1][:-1] * np.uint64(odd)) ^ (mark[n:] + np.uint64(n)))
    mixed = np.concatenate(found) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((mixed >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, buckets: int) -> np.ndarray:
    """How much commoner each n-gram is in good texts; 0 for those in fewer than ``LEAST_TEXTS`` texts, which prove nothing.

    A row holds the distinct n-grams of a text."""
    counts = np.zeros((2, buckets), int)
    for row, label in zip(rows, labels, strict=True):
        counts[label][row] += 1
    good, bad = ((counts[k] + 1.0) / (counts[k] + 1.0).sum() for k in (1, 0))
    return np.where(counts[0] + counts[1] < LEAST_TEXTS, 0.0, np.log(good) - np.log(bad))


def dual_coordinate_descent(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: np.ndarray, passes: int, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of min |w|^2 / 2 + sum cost * hinge, one dual variable at a time."""
    weights, bias, order = np.zeros(len(scale)), 0.0, np.random.default_rng(seed)
    sizes = [max(np.linalg.norm(scale[r]), 1e-9) for r in rows]
    alpha = np.zeros(len(rows))
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            values = scale[rows[i]] / sizes[i]  # worked out anew each time, as those of all rows take much memory
            slope = signs[i] * (weights[rows[i]] @ values + bias) - 1.0
            new = min(max(alpha[i] - slope / (values @ values + 1.0), 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[rows[i]] += step * values
                bias += step
                alpha[i] = new
    return weights, bias


class QualityModel:
    """Scores texts from 0 to 1; higher means that a good label is likelier."""

    def __init__(self, scale: np.ndarray, weights: np.ndarray, bias: float, slope: float = 1.0, shift: float = 0.0):
        self.scale, self.weights = scale.astype(np.float32), (scale * weights).astype(np.float32)
        self.bias, self.slope, self.shift = bias, slope, shift

    def margin(self, row: np.ndarray) -> float:
        size = float(np.sqrt(np.square(self.scale[row], dtype=np.float64).sum()))
        return float(self.weights[row].sum(dtype=np.float64)) / max(size, 1e-9) + self.bias

    def score(self, row: np.ndarray) -> float:
        return float(1.0 / (1.0 + np.exp(-np.clip(self.slope * self.margin(row) + self.shift, -30, 30))))


def fit_rows(sample: list[tuple[bytes, int]], buckets: int, passes: int) -> QualityModel:
    """The model of texts given as their n-grams' bytes and label, whatever their order."""
    sample.sort()
    rows, known = [np.frombuffer(grams, np.int32) for grams, _ in sample], np.array([y for _, y in sample])
    if len(set(known)) < 2:
        return QualityModel(np.zeros(buckets), np.zeros(buckets), 0.0)
    unseen = np.random.default_rng(3).random(len(rows)) < 0.2
    if len(set(known[unseen])) < 2 or len(set(known[~unseen])) < 2:
        unseen[:] = False
    seen = [r for r, u in zip(rows, unseen, strict=True) if not u]
    scale = log_count_ratios(seen, known[~unseen], buckets)
    share = np.bincount(known[~unseen], minlength=2) / len(seen)
    weights, bias = dual_coordinate_descent(seen, 2.0 * known[~unseen] - 1, scale, 0.5 / share[known[~unseen]], passes)
    model = QualityModel(scale, weights, bias)
    judged = unseen if unseen.any() else ~unseen
    margins = np.array([model.margin(r) for r, u in zip(rows, judged, strict=True) if u])
    model.slope, model.shift = map(float, logistic_fit(margins[:, None], known[judged]))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = MOST_ROWS, buckets: int = BUCKETS, passes: int = 8) -> QualityModel:
    """Fits on a sample of at most about ``most_rows`` labelled rows.

    All tasks work out n-grams; one task, whose input the sample bounds, fits the weights. Only the model
    reaches the driver. Margins become probabilities on a fifth of the sample that the weights have not seen.
    Without rows of both classes every text scores 0.5.
    """

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = Marks()
        for batch in small_blocks(batches, "text"):
            rows = [ngrams(text, marks, buckets).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("label")], ["grams", "label"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit_rows(sample, buckets, passes))], pa.binary())], ["model"])

    rows = fitting_rows(docs, labels, label, most_rows).mapInArrow(featured, "grams binary, label int")
    found = rows.repartition(1).mapInArrow(fitted, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else fit_rows([], buckets, passes)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the ``score`` of each whole text; an empty or null text is scored as one without n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two numbers for each bucket

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        marks, own = Marks(), shared.value
        for texts in batches:
            yield pd.Series([own.score(ngrams(text or "", marks, len(own.scale))) for text in texts], dtype=float)

    return docs.withColumn("score", score("text"))


def score_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    scores = score_quality(docs, fit_quality(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
