"""The operators applied to the whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (decontaminate, embedding_dup, html_text, inner_product, language, near_dup, packing, periodic, pii, secrets,
                        substring_dup, warc)
from encore.llm.spans import of_kinds, spans_text
from encore.llm.tables import read
from encore.plans.workspace import fresh_dir


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents as pieces of at most 2048 tokens, packed into as few sequences as possible."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read(spark, table_dir, "documents"), path)


def benchmark_contamination(spark: SparkSession, table_dir: str) -> DataFrame:
    """Benchmark windows of ten words found in each document."""
    return decontaminate.contamination(read(spark, table_dir, "documents"), read(spark, table_dir, "benchmark"))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    return language.identify(read(spark, table_dir, "documents"))


def secret_findings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts, places and a digest of the credentials in each document."""
    found = secrets.find_secrets(read(spark, table_dir, "documents"))
    spans = F.col("secret_spans")
    return found.select(
        "doc_id", *(F.size(of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS),
        F.sha2(spans_text(of_kinds(spans, *secrets.KINDS)), 256).alias("base_sha256"), spans_text(spans).alias("spans"))


def near_duplicate_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document with the smallest id among its exact and near copies."""
    return near_dup.duplicate_classes(read(spark, table_dir, "documents"))


def personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in each document."""
    found = pii.find_personal_data(read(spark, table_dir, "documents"))
    spans = F.col("pii_spans")
    return found.select(
        "doc_id", *(F.size(of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(spans_text(of_kinds(spans, *pii.KINDS)), 256).alias("base_sha256"), spans_text(spans).alias("spans"))


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main text of each page."""
    return html_text.extract_text(read(spark, table_dir, "pages"))


def capture_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """All pages written to archives, and the ordered history of their captures."""
    folder = fresh_dir(spark, "archives")
    warc.write_archives(read(spark, table_dir, "pages"), folder)
    return warc.capture_history(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive")


def near_duplicate_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each embedding with its links to others of its label, and the component they form."""
    return embedding_dup.linked_vectors(read(spark, table_dir, "embeddings"))


def repeated_passages_removed(spark: SparkSession, table_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one holds."""
    return substring_dup.remove_repeated(read(spark, table_dir, "documents")).drop("kept")


def largest_inner_products(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten vectors of greatest inner product for every embedding whose id is divisible by 100."""
    vectors = read(spark, table_dir, "embeddings")
    return inner_product.largest_products(vectors.where("vec_id % 100 = 0"), vectors)


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Per document its periodic runs, counted and digested, the most repeated one, and a digest of the collapsed text."""
    found = periodic.find_runs(docs.select("doc_id", "text")).withColumn("most", periodic.most_repeated(F.col("runs")))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", *(run[name].cast("string") for name in (
        "start", "length", "period"))), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
