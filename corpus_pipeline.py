"""From raw documents to token files for training, in five stages.

``STAGES`` lists them by name; each function takes ``(spark, docs, base_dir)``
and returns a DataFrame, which ``run`` writes to the shared folder and reads
back as the ``docs`` of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import benchmark_tiling, queries, repetition, shingle_join, source_mix
from tributary.session import materialize

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Hands texts to Python 4 MB at a time, not 10,000 rows of any length, unless the session says otherwise."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(4 << 20))


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with enough words that do not keep repeating themselves."""
    bound_batches(spark)
    return repetition.keep_unrepetitive(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    bound_batches(spark)
    return shingle_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    bound_batches(spark)
    return benchmark_tiling.drop_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    bound_batches(spark)
    return source_mix.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token files of the mix, and where each document lies in them."""
    bound_batches(spark)
    return queries.document_token_files(spark, base_dir, docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one does."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base_dir), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
