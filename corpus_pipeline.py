"""From raw documents to a weighted training corpus, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that it leaves,
with the columns of `documents`; the last one adds `rate` and `copies`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm import decontamination, near_duplicates, secret_scan, toxicity
from daypanel.llm.queries import fit_toxicity, with_mix_rates
from daypanel.llm.tables import saved


def _same_text(docs: DataFrame, doc_id: Column, text_key: Column) -> Column:
    return docs["doc_id"].eqNullSafe(doc_id) & (F.xxhash64(docs["text"]) == text_key)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    found = toxicity.severity(spark, fit_toxicity(spark, tables_dir), F.col("text"))
    return docs.where(~found["toxic"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates.find_groups(docs.select("doc_id", "text"))
    kept = groups.where("kept").select(F.col("doc_id").alias("kept_id"), "text_key").distinct()
    return docs.join(kept, _same_text(docs, kept["kept_id"], kept["text_key"]), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    leaks = decontamination.find_leaks(keyed, ["doc_id", "text_key"], benchmark)
    leaks = leaks.select(F.col("doc_id").alias("leak_id"), "text_key").distinct()
    return docs.join(leaks, _same_text(docs, leaks["leak_id"], leaks["text_key"]), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    spans = f"spans_{uuid.uuid4().hex}"  # no name that the documents have
    found = docs.withColumn(spans, secret_scan.find_spans(F.col("text")))
    return found.withColumn("text", secret_scan.redact(F.col("text"), F.col(spans))).drop(spans)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the rate and the whole copies that mix languages to their targets."""
    return with_mix_rates(spark, docs, tables_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("language mix", mix_languages),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table after all stages; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir))
    return docs
