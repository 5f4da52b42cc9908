"""Reading the monitoring tables.

Tables are Parquet files or folders named ``<table>.parquet`` under a base
folder.  Readers select only the columns a job needs, so the scan reads
nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tributary import presets
from tributary.sources.buckets import BucketedTable


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table, raising FileNotFoundError when it is missing."""
    path = table_path(base_dir, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input table not found: {path}") from exc
        raise
    return df.select(*columns) if columns else df


def current_versions(samples: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of every sample.

    Per sample_id, the row with the greatest loaded_at, then the greatest
    batch_id.  One shuffle on sample_id; Spark keeps only the best row per
    key on the map side before it (a partial window group limit), so repeats
    and old versions are dropped before they cross the network.
    """
    keep = list(columns) if columns else list(samples.columns)
    needed = list(dict.fromkeys([presets.SAMPLE_KEY, *presets.VERSION_ORDER, *keep]))
    order = [F.col(c).desc() for c in presets.VERSION_ORDER]
    w = Window.partitionBy(presets.SAMPLE_KEY).orderBy(*order)
    return (
        samples.select(*needed)
        .withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .select(*list(dict.fromkeys([presets.SAMPLE_KEY, *keep])))
    )


def merge_versions(table: BucketedTable, incoming: DataFrame) -> None:
    """Merges sample versions into a table of current ones, kept by sample_id."""
    table.merge(incoming, lambda stored: current_versions(incoming if stored is None else stored.unionByName(incoming)))


def first_versions(samples: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The first loaded version of every sample (least loaded_at, then batch_id)."""
    keep = list(columns) if columns else list(samples.columns)
    needed = list(dict.fromkeys([presets.SAMPLE_KEY, *presets.VERSION_ORDER, *keep]))
    order = [F.col(c).asc() for c in presets.VERSION_ORDER]
    w = Window.partitionBy(presets.SAMPLE_KEY).orderBy(*order)
    return (
        samples.select(*needed)
        .withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .select(*list(dict.fromkeys([presets.SAMPLE_KEY, *keep])))
    )


def current_samples(spark: SparkSession, base_dir: str, columns: Sequence[str]) -> DataFrame:
    """Current versions of water_samples, reading only ``columns``."""
    raw = read_table(spark, base_dir, "water_samples")
    return current_versions(raw, columns)


CLEANED_SCHEMA = (
    "sample_id bigint, water_body_type string, state_name string, temp_min double, temp_max double, "
    "ph_min double, ph_max double, do_min double, water_quality int"
)


def read_cleaned(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads a cleaned, labelled table back (Parquet, or headed CSV with the
    cleaned schema, so nothing is inferred): the newest snapshot in ``path``,
    or the files themselves where there are no snapshots.  Raises
    FileNotFoundError when it is missing."""
    from tributary.sources import sinks

    if not sinks.path_exists(spark, path):
        raise FileNotFoundError(f"cleaned table not found: {path}")
    path = sinks.latest_snapshot(spark, path) or path
    if fmt == "csv":
        return spark.read.schema(CLEANED_SCHEMA).options(**sinks.CSV_OPTIONS).option("multiLine", "true").csv(path)
    return spark.read.format(fmt).load(path)
