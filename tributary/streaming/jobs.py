"""Structured Streaming jobs over sample versions landing as Parquet files.

Every job reads a landing folder with the file source (files are taken in
arrival order), keeps its progress in a checkpoint folder next to its
output, and runs until the available files are processed
(``availableNow``).  Stopping and starting again resumes from the last
committed micro-batch: the file sink and the checkpoint make appends
exactly-once, and the upsert is idempotent, so a replayed batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import presets
from tributary.functions.rules import label_expression
from tributary.session import run_dir
from tributary.sources import sinks
from tributary.sources.buckets import BucketedTable
from tributary.sources.tables import first_versions, merge_versions

LABEL = presets.LABEL_COLUMN
LATE_LOAD_DAYS = 30
MONTHLY_KEY = ["month", "water_body_type", LABEL]


def sample_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the sample versions in ``landing_dir``."""
    if not sinks.path_exists(spark, landing_dir):
        raise FileNotFoundError(f"landing folder not found: {landing_dir}")
    schema = spark.read.parquet(landing_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def labelled_versions(stream: DataFrame) -> DataFrame:
    """(sample_id, batch_id, loaded_at, water_quality) once per loaded version.

    The keys of all versions seen stay in the state store, because a file may
    arrive any time after newer ones; keep them on disk with the RocksDB store.
    """
    return stream.dropDuplicates([presets.SAMPLE_KEY, "batch_id"]).select(
        presets.SAMPLE_KEY, "batch_id", "loaded_at", label_expression().alias(LABEL))


def label_samples_stream(spark: SparkSession, landing_dir: str, output_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends every loaded version with its class to a table; returns the table."""
    out = output_dir or run_dir(spark, "labelled_versions")
    stream = labelled_versions(sample_stream(spark, landing_dir, max_files_per_trigger))
    _run(stream.writeStream.format("parquet").outputMode("append").option("path", f"{out}/table"),
         f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/table")


UPSERT_COLUMNS = [presets.SAMPLE_KEY, "batch_id", "loaded_at", "station_code"]


def stream_upsert_current_samples(spark: SparkSession, landing_dir: str, table_dir: str | None = None,
                                  max_files_per_trigger: int | None = None, n_buckets: int = 64) -> DataFrame:
    """Keeps a table with the current, labelled version of every sample.

    Each micro-batch is merged into the table keyed by sample_id; a stored
    version is replaced only by a newer one (greater loaded_at, then
    batch_id), so late old versions and replays change nothing.
    """
    out = table_dir or run_dir(spark, "current_labelled_samples")
    table = BucketedTable(spark, f"{out}/table", [presets.SAMPLE_KEY], n_buckets)
    stream = sample_stream(spark, landing_dir, max_files_per_trigger).select(
        *UPSERT_COLUMNS, label_expression().alias(LABEL))
    _run(stream.writeStream.foreachBatch(lambda batch, _: merge_versions(table, batch)), f"{out}/_checkpoint")
    return table.read().select(*UPSERT_COLUMNS, LABEL)


def monthly_counts(versions: DataFrame, delay_days: int = LATE_LOAD_DAYS) -> DataFrame:
    """Counts per (month, water_body_type, class), each sample counted through
    its first version if that was loaded within ``delay_days`` of sampling.

    ``is_final`` is true once load times have passed the month's end by
    ``delay_days``: no later version can change the month then.
    """
    delay = F.expr(f"INTERVAL {delay_days} DAYS")
    newest = versions.agg(F.max("loaded_at")).first()[0]
    counted = first_versions(versions).where(F.col("loaded_at") <= F.col("sampled_at") + delay).select(
        F.trunc("sampled_at", "month").alias("month"), "water_body_type", LABEL)
    counts = counted.groupBy(*MONTHLY_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    month_end = F.add_months("month", 1).cast("timestamp_ntz")
    return counts.withColumn("is_final", F.lit(newest).cast("timestamp_ntz") >= month_end + delay)


def stream_monthly_class_counts(spark: SparkSession, landing_dir: str, output_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly class counts per water body type, each sample counted once.

    A sample counts through its first version, and only when that version
    was loaded at most 30 days after sampling.  Labelled versions are appended
    to a narrow table exactly once; every run then counts that table anew and
    writes a snapshot of all months, open ones included, with ``is_final``
    telling them apart.  So late files, a stop or a run without new files
    neither lose nor double counts.
    """
    out = output_dir or run_dir(spark, "monthly_class_counts")
    stream = sample_stream(spark, landing_dir, max_files_per_trigger).select(
        presets.SAMPLE_KEY, "batch_id", "loaded_at", "sampled_at", "water_body_type", label_expression().alias(LABEL))
    _run(stream.writeStream.format("parquet").outputMode("append").option("path", f"{out}/versions"),
         f"{out}/_checkpoint")
    counts = monthly_counts(spark.read.parquet(f"{out}/versions"))
    return spark.read.parquet(sinks.write_snapshot(spark, f"{out}/counts", counts)).select(*MONTHLY_KEY, "n_rows")
