"""Runnable jobs of the text operators over a folder of Parquet tables.

Each takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm import (
    decontamination,
    language_id,
    license_scan,
    mixing,
    near_duplicates,
    secret_scan,
    sentence_pieces,
    tokenizer_quality,
    toxicity,
    url_rules,
)
from daypanel.llm.main_text import PageModel, main_text
from daypanel.llm.page_layouts import labelled_pages
from daypanel.llm.tables import sampled
from daypanel.llm.url_rules import UrlRule

SITE_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    host, path = url_rules.split_url(F.col("url"))
    return (
        _table(spark, tables_dir, "pages")
        .select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("found", url_rules.judge(spark, SITE_RULES, F.col("host"), F.col("path")))
        .select("page_id", "host", "path", "found.rule", "found.verdict")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, tokeniser fertility and the keep verdict of every document."""
    return (
        _table(spark, tables_dir, "documents")
        .select("doc_id", tokenizer_quality.quality(F.col("text")).alias("found"))
        .select("doc_id", "found.*")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"] < 3)
    return (
        _table(spark, tables_dir, "documents")
        .select("doc_id", secret_scan.find_spans(F.col("text")).alias("found"))
        .select(
            "doc_id",
            *(count(i).alias(f"n_{kind}") for i, kind in enumerate(secret_scan.KINDS)),
            F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
            secret_scan.span_text(F.col("found")).alias("spans"),
        )
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per document and item."""
    return decontamination.find_leaks(
        _table(spark, tables_dir, "documents").select("doc_id", "text"),
        ["doc_id"],
        _table(spark, tables_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.fit(docs.where(~F.coalesce(held_out, F.lit(False))))
    return docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        language_id.language(spark, model, F.col("text")).alias("found"),
    ).select("doc_id", "held_out", "found.*")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, without menus, notices, adverts and comments."""
    model = PageModel().fit(labelled_pages())
    return (
        _table(spark, tables_dir, "pages")
        .select("page_id", "url", main_text(spark, model, F.col("html")).alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by shingles of four words."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.find_groups(docs, width=4)


def fit_toxicity(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model learned from the labelled documents."""
    labels = toxicity.sample_labels(_table(spark, tables_dir, "labels"))
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.fit(docs.join(F.broadcast(labels), "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity and the toxic verdict of every document."""
    found = toxicity.severity(spark, fit_toxicity(spark, tables_dir), F.col("text"))
    docs = _table(spark, tables_dir, "documents")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or contains."""
    found = license_scan.scan(F.col("text"))
    return _table(spark, tables_dir, "documents").select("doc_id", found.alias("licences"))


LANGUAGE_TARGETS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def with_mix_rates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """`docs` with the rate that mixes languages to their target weights, and with whole copies.

    Languages are learned from about 20,000 documents that are labelled as good.
    """
    good = _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct()
    labels = F.broadcast(sampled(good, "doc_id", 20_000))
    known = _table(spark, tables_dir, "documents").select("doc_id", "text", F.col("lang").alias("domain"))
    mix = mixing.fit(docs, known.join(labels, "doc_id", "left_semi"), LANGUAGE_TARGETS)
    rate = mixing.rate(mix, mixing.chances(mix, mixing.levels(F.col("text"))))
    spread = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    return docs.withColumn("rate", rate).withColumn(
        "copies", (F.floor("rate") + (spread < F.col("rate") % 1).cast("int")).cast("long")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens, rate and copies of every document in a mix of languages with target weights."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_mix_rates(spark, docs, tables_dir).select(
        "doc_id", mixing.n_tokens(F.col("text")).alias("n_tokens"), "rate", "copies"
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return (
        _table(spark, tables_dir, "documents")
        .select("doc_id", sentence_pieces.encode(spark, model, F.col("text")).alias("found"))
        .select("doc_id", "found.*", sentence_pieces.decode(spark, model, F.col("found.ids")).alias("decoded"))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
            "agrees",
        )
    )
