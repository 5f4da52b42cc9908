"""The corpus operators applied to whole tables.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds
``documents.parquet``, ``pages.parquet``, ``benchmark.parquet`` and
``embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (
    benchmark_tiling, histogram_shards, language_kernel, pivot_clusters, repeated_bytes, repetition, secret_scan, shingle_join,
    site_style, source_mix, token_files,
)
from tributary.session import run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def repetition_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each document repeats itself, and whether it is worth keeping."""
    return repetition.repetition_report(_table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document, by known shape and by character entropy."""
    return secret_scan.find_secrets(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document.

    A quarter of the documents, chosen by a checksum of the key, is held out:
    the model never learns from them, so their labels can measure it.
    """
    docs = _table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    model = language_kernel.fit_language_model(docs.where(~held_out))
    return language_kernel.predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_files(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Writes all documents as token ids and returns what the files hold.

    The tokenizer file is taken from the folder that TOKENIZER_DIR names.
    """
    path = run_dir(spark, "token-files")
    docs = _table(spark, base_dir, "documents") if docs is None else docs
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a training mix takes from each document, by source targets."""
    return source_mix.mix_report(_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with its parts in another order."""
    return benchmark_tiling.find_benchmark_passages(
        _table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of each web page, without what its site repeats around it."""
    return site_style.extract_main_text(_table(spark, base_dir, "pages"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return shingle_join.similar_texts(_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that came earlier."""
    return repeated_bytes.remove_repeated_bytes(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of each embedding, to balance a training mix over topics."""
    return pivot_clusters.cluster_vectors(_table(spark, base_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", pivot_clusters.centroid_digest().alias("centroid_sha256"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of each document and its slot there, for shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    return histogram_shards.shard_by_bytes(_table(spark, base_dir, "documents")).select(
        "doc_id", histogram_shards.row_bytes(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
