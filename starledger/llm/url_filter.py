"""Judges web addresses by rules, and those that no rule fits by a model learned from labelled addresses.

The model is a logistic regression. Its features are runs of three to five characters of the host and of
the path, hashed into buckets, so that it recognises parts of names it has never seen as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.tables import read_table

BUCKETS = 1 << 18
MOST_URLS = 10_000
SIZES = (3, 4, 5)
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Host, start of the path, verdict.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host in lower case (A to Z alone) and the path; both are empty if the address is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """``rule, verdict`` of the longest rule that fits ``host`` (or a domain above it) and how ``path`` starts; else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def character_runs(hosts: list[str], paths: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every character run, and the number of the address that it stands in."""
    # The host and the path start and end with a mark of their own, so that runs know their place.
    parts = [mark + x.encode() + mark for pair in zip(hosts, paths, strict=True) for mark, x in zip((b"\x02", b"\x03"), pair, strict=True)]
    letters = np.frombuffer(b"".join(parts), dtype=np.uint8)
    part = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    found, owners = [], []
    for size in SIZES:
        last = max(0, len(letters) - size + 1)
        total = np.full(last, size, dtype=np.uint64)
        for k in range(size):
            total = (total ^ letters[k : k + last]) * ODD
            total ^= total >> np.uint64(29)
        whole = part[:last] == part[size - 1 : size - 1 + last]
        found.append((total[whole] % np.uint64(buckets)).astype(np.int64))
        owners.append(part[:last][whole] // 2)
    return np.concatenate(found), np.concatenate(owners)


class UrlModel:
    """Scores addresses from 0 to 1; higher means that blocking is likelier."""

    def __init__(self, weights: np.ndarray, shift: float = 0.0):
        self.weights, self.shift = weights, shift

    def score(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        runs, owner = character_runs(hosts, paths, len(self.weights))
        n = np.bincount(owner, minlength=len(hosts))
        margin = np.bincount(owner, self.weights[runs], minlength=len(hosts)) / np.sqrt(np.maximum(n, 1)) + self.shift
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_urls(labelled: DataFrame, most_urls: int = MOST_URLS, buckets: int = BUCKETS, steps: int = 200, penalty: float = 1e-5) -> UrlModel:
    """A model of ``host, path, blocked``, fitted on at most ``most_urls`` distinct addresses, drawn by hash.

    Rows with a null take no part; without labelled rows every address scores 0.5.
    """
    usable = labelled.select("host", "path", F.col("blocked").cast("int").alias("blocked")).dropna().distinct()
    sample = usable.orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(most_urls).toPandas()
    if sample.empty:
        return UrlModel(np.zeros(buckets))
    hosts, paths, known = sample["host"].tolist(), sample["path"].tolist(), sample["blocked"].to_numpy(dtype=float)
    runs, owner = character_runs(hosts, paths, buckets)
    value = 1 / np.sqrt(np.bincount(owner, minlength=len(hosts)))[owner]
    # Accelerated gradient descent; addresses have about unit length, which bounds the curvature.
    model, ahead, shift, ahead_shift = np.zeros(buckets), np.zeros(buckets), 0.0, 0.0
    for step in range(steps):
        margin = np.bincount(owner, ahead[runs] * value, minlength=len(hosts)) + ahead_shift
        wrong = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - known) / len(known)
        following = ahead - 2 * (np.bincount(runs, wrong[owner] * value, minlength=buckets) + penalty * ahead)
        following_shift = ahead_shift - 2 * wrong.sum()
        pace = step / (step + 3)
        ahead, ahead_shift = following + pace * (following - model), following_shift + pace * (following_shift - shift)
        model, shift = following, following_shift
    return UrlModel(model, float(shift))


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """``pages`` with the ``score`` of each ``host`` and ``path``."""
    shared = pages.sparkSession.sparkContext.broadcast(model)  # one number for each bucket

    @F.arrow_udf("double")
    def score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(hosts.to_pylist(), paths.to_pylist()), pa.float64())

    return pages.withColumn("score", score("host", "path"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, most_urls: int = MOST_URLS) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    ``rules`` is a short list of a host, how its paths start, and ``block`` or ``allow``; a rule holds for
    subdomains too, and the longest fitting one decides. The addresses that rules decide teach the model,
    which blocks others with a score above 0.5. Null addresses have an empty host and path and are
    scored as such; repeated rows are judged each; an empty table gives no rows.
    """
    host, path = host_and_path("url")
    parted = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fitting", fitting_rule(rules))
    labelled = parted.filter("fitting is not null").select("host", "path", (F.col("fitting.verdict") == "block").alias("blocked"))
    scored = score_urls(parted, fit_urls(labelled, most_urls))
    learned = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "fitting.rule", F.coalesce("fitting.verdict", learned).alias("verdict"), "score")


def judge_urls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's address, and the rule that decided it, if any."""
    return judge_urls(read_table(spark, source_dir, "pages"))
