"""Writing tables: plain overwrites, partition overwrites and snapshots.

Tables that a run replaces are folders of numbered snapshots, ``snapshot=<n>``.  A write
makes the next snapshot in full and Spark's commit marker
(``_SUCCESS``) makes it visible; readers take the newest committed snapshot.
A write that dies part-way leaves an uncommitted folder that readers skip, so
a re-run produces the same table.  Older snapshots stay for those still
reading them; remove them when no reader is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

#: For writing and reading: text comes back exactly, with its blanks, quotes and line
#: breaks, and an empty text differs from a null (``\\N``).
CSV_OPTIONS = {
    "header": "true", "nullValue": "\\N", "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    fs, jpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder; only for folders that the caller made in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Writes ``df`` to ``path``, replacing any earlier table there."""
    _save(df.write.mode("overwrite"), path, partition_by, fmt)


def _save(writer: DataFrameWriter, path: str, partition_by: Sequence[str], fmt: str) -> None:
    writer = writer.format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replaces only the partitions present in ``df``; others stay as they are."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def _snapshots(spark: SparkSession, table: str) -> list[tuple[int, bool]]:
    if not path_exists(spark, table):
        return []
    fs, jpath = _fs(spark, table)
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot="):
            try:
                n = int(name.split("=", 1)[1])
            except ValueError:
                continue
            committed = bool(fs.exists(status.getPath().suffix("/_SUCCESS")))
            out.append((n, committed))
    return sorted(out)


def latest_snapshot(spark: SparkSession, table: str) -> str | None:
    """Path of the newest committed snapshot, or None for a new table."""
    return next(reversed(committed_snapshots(spark, table)), None)


def committed_snapshots(spark: SparkSession, table: str) -> list[str]:
    """Paths of all committed snapshots, oldest first."""
    return [f"{table}/snapshot={n}" for n, ok in _snapshots(spark, table) if ok]


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    path = latest_snapshot(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot in {table}")
    return spark.read.parquet(path)


def write_snapshot(spark: SparkSession, table: str, df: DataFrame, partition_by: Sequence[str] = (),
                   fmt: str = "parquet") -> str:
    """Writes ``df`` as the next snapshot of ``table`` and returns the snapshot's path."""
    taken = [n for n, _ in _snapshots(spark, table)]
    target = f"{table}/snapshot={(max(taken) + 1) if taken else 0}"
    _save(df.write.mode("errorifexists"), target, partition_by, fmt)
    return target
