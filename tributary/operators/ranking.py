"""Global ranks without funnelling rows through one task.

A window with no partition key sorts every row in a single task.  Instead
the rows are range-partitioned by a distributed sort, each partition counts
its rows, and a rank is the partition's offset plus the row's position in
it.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds ``name`` = 1, 2, ... in ``order``, which must be a total order.

    The sorted rows are written once to the shared folder so the partition
    counts and the row positions come from the same materialised sort.
    """
    sorted_rows = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id()),
        "ranked",
    )
    # One count per partition reaches the driver; the offsets become a literal map.
    counts = sorted(
        (r["_part"], r["_n"])
        for r in sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, running = [], 0
    for part, n in counts:
        offsets += [F.lit(part), F.lit(running)]
        running += n
    offset = F.element_at(F.create_map(*offsets), F.col("_part")) if offsets else F.lit(0)
    in_part = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (
        sorted_rows.withColumn(name, (offset + in_part + 1).cast("int"))
        .drop("_part", "_row_id")
    )


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds a 1-based rank within each group of ``keys`` (a partitioned window)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
