"""Spells of one water quality class in each station's samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary import presets
from tributary.operators import running

LABEL = presets.LABEL_COLUMN


def class_spells(labelled: DataFrame, code: int = 0, slice_of: str = "month") -> DataFrame:
    """Longest runs of neighbouring samples of class ``code``, one row each.

    ``labelled`` has station_code, sample_id, sampled_at and the class; samples
    are ordered by time, then sample_id.  The samples of other classes before a sample
    number its spell, and the first of them after a spell ends it.  They are
    counted per ``slice_of`` (a ``date_trunc`` unit) of a station's history and
    carried on to later slices, so a busy station spreads over tasks.
    """
    rows = labelled.select(
        "station_code", F.struct("sampled_at", "sample_id").alias("place"), F.date_trunc(slice_of, "sampled_at").alias("slice"),
        F.when(F.col(LABEL) == code, 0).otherwise(1).alias("other"))
    numbered = running.running_sums(rows, ["station_code"], "place", "slice", ["other"])
    inside = F.when(F.col("other") == 0, F.col("place"))
    spells = numbered.groupBy("station_code", (F.col("other_upto") - F.col("other")).alias("spell")).agg(
        F.min(inside).alias("first"), F.max(inside).alias("last"), F.count(inside).alias("n_samples"),
        F.min(F.when(F.col("other") == 1, F.col("place"))).alias("end"))
    return spells.where("n_samples > 0").select(
        "station_code", F.col("first.sample_id").alias("first_sample_id"), F.col("first.sampled_at").alias("started_at"),
        F.col("last.sampled_at").alias("last_unsafe_at"), "n_samples", F.col("end.sampled_at").alias("recovered_at"))
