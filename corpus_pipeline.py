"""Prepares a corpus for training: filters, removes copies and repeated passages, and packs the rest.

``run`` applies the stages in order to the table ``documents`` of a folder. Each stage's result is
written to the shared folder and read again by the next, so that a lost executor repeats little work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import packing, parity_join, quality_model, repeated_text, toxicity
from starledger.llm.tables import read_table, written


def bundled(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and all other columns in one, so that no stage's own columns replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("all"), *others).alias("others"))


def unbundled(found: DataFrame, columns: list[str]) -> DataFrame:
    return found.select(*[F.col(c if c in ("doc_id", "text") else f"others.`{c}`").alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose text the quality classifier accepts. Empty and null texts are scored like others,
    repeated rows share their fate, and an empty table stays empty."""
    model = quality_model.fit_quality(docs, read_table(spark, source_dir, "labels"))
    scored = quality_model.score_quality(bundled(docs), model)
    return unbundled(scored.filter(F.col("score") >= quality_model.THRESHOLD), docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose text isn't toxic. Empty and null texts stay; repeated rows share their fate."""
    model = toxicity.fit_toxicity(docs, read_table(spark, source_dir, "labels"))
    scored = toxicity.score_toxicity(bundled(docs), model)
    return unbundled(scored.filter(F.col("score") < toxicity.THRESHOLD), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Of rows with the same id and text, one stays. Texts without words and rows without an id are no copies.
    """
    repeated = docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id")
    if not repeated.isEmpty():
        docs = docs.join(repeated, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    copies = parity_join.near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents without the later copies of long passages; a null text becomes an empty one."""
    cleaned = repeated_text.remove_repeated(bundled(docs)).withColumn("text", F.col("text").cast("string"))
    found = unbundled(cleaned, docs.columns)
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences: the pieces of documents with their ids and places. An empty text is a single end mark."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, source_dir), name)
    return STAGES[-1][1](spark, docs, source_dir)
