"""Tables kept in buckets of a key, for merging a little into a lot.

Every merge has a folder, ``merge=<n>``, with the buckets it wrote, and a list of where
each bucket of the table now lies.  Buckets that no merged key falls in stay where
they are.  The list is written last and makes the merge visible, so a merge that dies
part-way changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.sources.sinks import child_folders, path_exists, remove_folder

BUCKET = "_bucket"


class BucketedTable:
    """The table in the folder ``path``, with its rows in ``n_buckets`` buckets by ``key``.

    A merge rewrites whole buckets: take enough of them for one to hold a few hundred
    megabytes.  A table that exists keeps the number it was made with.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], n_buckets: int = 64):
        self.spark, self.path, self.key, self.n_buckets = spark, path, list(key), n_buckets
        self._made: set[str] = set()

    def _newest(self) -> dict | None:
        """The newest merge's list: the number of buckets, the columns, and each bucket's folder."""
        for n in sorted(self._merges(), reverse=True):
            folder = f"{self.path}/merge={n}/list"
            if path_exists(self.spark, f"{folder}/_SUCCESS"):
                return json.loads(self.spark.read.text(folder).first()[0])
        return None

    def _merges(self) -> list[int]:
        names = [name.partition("=") for name in child_folders(self.spark, self.path)]
        return [int(n) for kind, _, n in names if kind == "merge" and n.isdigit()]

    def _rows(self, spark: SparkSession, state: dict, buckets: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(state["columns"])
        if not buckets:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*(f"{self.path}/{state['buckets'][b]}" for b in buckets))

    def read(self) -> DataFrame:
        """All rows, as of the newest merge; FileNotFoundError before the first one."""
        state = self._newest()
        if state is None:
            raise FileNotFoundError(f"no merged table in {self.path}")
        return self._rows(self.spark, state, list(state["buckets"]))

    def merge(self, keys: DataFrame, combine: Callable[[DataFrame | None], DataFrame]) -> None:
        """Replaces the buckets that ``keys`` fall in by ``combine(their rows)``.

        ``combine`` gets None for a new table.  The rows it returns lie in the same
        buckets: those it was given, and others whose key is in ``keys``.
        """
        state = self._newest() or {"n_buckets": self.n_buckets, "columns": None, "buckets": {}}
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(state["n_buckets"])).cast("int")
        touched = {str(r[0]) for r in keys.select(bucket).distinct().collect()}  # at most n_buckets
        if not touched and state["columns"]:
            return
        stored = self._rows(keys.sparkSession, state, sorted(touched & set(state["buckets"]))) if state["columns"] else None
        merged = combine(stored)

        folder = f"merge={max(self._merges(), default=-1) + 1}"
        # Rebalancing splits a large bucket over several tasks and gives small ones to one task.
        (merged.withColumn(BUCKET, bucket).hint("rebalance", F.col(BUCKET))
         .write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}/rows"))
        written = {name.partition("=")[2]: f"{folder}/rows/{name}"
                   for name in child_folders(self.spark, f"{self.path}/{folder}/rows") if name.startswith(BUCKET)}
        if not set(written) <= touched:
            raise ValueError("combine returned rows with keys that are not in keys")
        untouched = {b: where for b, where in state["buckets"].items() if b not in touched}
        new = {"n_buckets": state["n_buckets"], "columns": merged.schema.jsonValue(), "buckets": untouched | written}
        self.spark.createDataFrame([(json.dumps(new),)], "value string").coalesce(1).write.text(f"{self.path}/{folder}/list")
        self._remove_superseded(set(state["buckets"].values()), set(written.values()))

    def _remove_superseded(self, before: set[str], written: set[str]) -> None:
        """Removes buckets that this object wrote and that neither of the last two merges lists."""
        for where in self._made - before:
            remove_folder(self.spark, f"{self.path}/{where}")
        self._made = self._made & before | written
