"""Labelled documents for fitting: a bounded sample, and the fold that is held out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.tables import id_and_text

MOST_ROWS = 12_000


def held_out(doc_id: str = "doc_id") -> Column:
    """One fold of four by a checksum of the id; its labels are never used for fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fitting_rows(docs: DataFrame, labels: DataFrame, label: str, most_rows: int = MOST_ROWS) -> DataFrame:
    """``text, label``: a uniform sample of at most about ``most_rows`` labelled documents outside the held-out fold.

    Rows with a null id or label take no part. Only the drawn ids meet the texts.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(~held_out() & F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    share = min(1.0, most_rows / max(known.count(), 1))
    drawn = known.filter(F.abs(F.xxhash64("doc_id", F.lit(label))) % 1_000_000 < share * 1_000_000)
    # At most about most_rows ids, whatever the size of the tables.
    return id_and_text(docs).join(F.broadcast(drawn), "doc_id").select("text", "label")


def logistic_fit(features: np.ndarray, labels: np.ndarray, steps: int = 50, penalty: float = 0.01) -> np.ndarray:
    """A weight for each feature, then the shift, of a logistic model with a light penalty, by Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        weights -= np.clip(np.linalg.solve(curve, x.T @ (p - labels) + penalty * weights), -5, 5)
    return weights
