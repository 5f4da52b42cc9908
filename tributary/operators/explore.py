"""The numbers behind the exploratory charts, as tables.

Inputs are labelled sample rows with ``water_quality`` and the readings as
doubles (see :func:`tributary.operators.cleaning.clean_samples`).  Every
result is an aggregate; where a second pass needs per-class statistics they
are joined back from a table with one row per class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary import presets
from tributary.functions.binning import equal_width_bin
from tributary.operators import running
from tributary.operators.ranking import global_rank
from tributary.session import materialize

LABEL = presets.LABEL_COLUMN


def class_distribution(labelled: DataFrame) -> DataFrame:
    """Rows per class in the order A, C, Other; absent classes count 0."""
    spark = labelled.sparkSession
    classes = spark.createDataFrame(
        [(code, presets.CLASS_NAMES[code], pos) for pos, code in enumerate(presets.CLASS_ORDER, start=1)],
        f"{LABEL} int, class_name string, position int",
    )
    counts = labelled.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        classes.join(F.broadcast(counts), LABEL, "left")
        .select(LABEL, "class_name", "position", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
    )


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def box_stats(labelled: DataFrame, value: str = "temp_max") -> DataFrame:
    """Quartiles (linear interpolation), whiskers at 1.5 IQR and outlier count per class.

    The quartiles are exact, and no class's values are gathered in one task.
    """
    vals = materialize(labelled.select(LABEL, F.col(value).alias("v")).where(F.col("v").isNotNull()), "box-values")
    quart = running.exact_quantiles(
        vals.select(LABEL, F.col("v").cast("double").alias("value")), [LABEL], [0.25, 0.5, 0.75],
        running.value_cuts(vals, ["v"]), F.lit("v"),
    ).withColumnRenamed("quantiles", "q").select(
        LABEL, "n_values",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        LABEL,
        (F.col("q1") - F.lit(1.5) * iqr).alias("lo_fence"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("hi_fence"),
    )
    # One row per class: a bounded broadcast.
    whiskers = vals.join(F.broadcast(fences), LABEL).groupBy(LABEL).agg(
        F.min(F.when(F.col("v") >= F.col("lo_fence"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("hi_fence"), F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < F.col("lo_fence")) | (F.col("v") > F.col("hi_fence"))).alias("n_outliers"),
    )
    return quart.join(whiskers, LABEL).select(
        F.col(LABEL).cast("int"), F.col("n_values").cast("long"), "q1", "median", "q3",
        "whisker_low", "whisker_high", F.col("n_outliers").cast("long"),
    )


def approx_box_stats(labelled: DataFrame, value: str = "temp_max", accuracy: int = 10000) -> DataFrame:
    """Quartiles per class from a mergeable sketch: rank error about 1/accuracy.

    Memory per class is bounded by ``accuracy`` whatever the input size.
    """
    vals = labelled.select(LABEL, F.col(value).alias("v")).where(F.col("v").isNotNull())
    return vals.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select(
        F.col(LABEL).cast("int"), F.col("n_values").cast("long"),
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    )


def _class_counts(labelled: DataFrame, key: str) -> DataFrame:
    return labelled.groupBy(key).agg(
        F.count_if(F.col(LABEL) == 2).alias("n_a"),
        F.count_if(F.col(LABEL) == 1).alias("n_c"),
        F.count_if(F.col(LABEL) == 0).alias("n_other"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def decoded_class_counts(labelled: DataFrame, key: str) -> DataFrame:
    """Class counts per category, a null category decoded to the first value.

    The first value is the least non-null value in code-point order (the
    binary string order of Spark).  Counting happens per raw value first;
    the decoding then runs on that small table.
    """
    by_value = _class_counts(labelled, key)
    first = by_value.agg(F.min(key)).scalar()
    return (
        by_value.withColumn(key, F.coalesce(F.col(key), first))
        .groupBy(key)
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("n_a", "n_c", "n_other", "n_rows")])
    )


def class_crosstab(labelled: DataFrame, key: str = "water_body_type") -> DataFrame:
    """Contingency table of a category against class, zero cells filled."""
    return decoded_class_counts(labelled, key).select(key, "n_a", "n_c", "n_other", "n_rows")


def class_shares(counts: DataFrame, key: str) -> DataFrame:
    """Class shares per group, ranked by size then key, from class counts."""
    n = F.col("n_rows").cast("double")
    shares = counts.select(
        key,
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_a") / n).alias("share_a"),
        (F.col("n_c") / n).alias("share_c"),
        (F.col("n_other") / n).alias("share_other"),
    )
    return global_rank(shares, [F.col("n_rows").desc(), F.col(key).asc()])


def class_share_by_category(labelled: DataFrame, key: str) -> DataFrame:
    """Shares of A, C and Other within each decoded category, largest first."""
    return class_shares(decoded_class_counts(labelled, key), key)


def class_share_by_key(labelled: DataFrame, key: str) -> DataFrame:
    """Shares of A, C and Other within each value of a non-null key."""
    return class_shares(_class_counts(labelled, key), key)


def group_sizes(labelled: DataFrame, keys: Sequence[str] = presets.CATEGORICAL_FEATURES) -> DataFrame:
    """Rows per decoded category value of each column, ranked within the column."""
    parts = []
    for key in keys:
        counts = decoded_class_counts(labelled, key).select(F.col(key).alias("group_value"), "n_rows")
        ranked = global_rank(counts, [F.col("n_rows").desc(), F.col("group_value").asc()])
        parts.append(ranked.select(F.lit(key).alias("group_column"), "group_value", "n_rows", "rank"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def correlation_matrix(samples: DataFrame, features: Sequence[str] = presets.KEY_READINGS) -> DataFrame:
    """Pearson correlation of every ordered pair, each on its complete rows.

    One aggregate computes every pair; a pair with fewer than two rows, zero
    variance or an infinite value gets null.
    """
    feats = list(features)
    aggs = []
    pairs = [(a, b) for i, a in enumerate(feats) for b in feats[i:]]
    for a, b in pairs:
        x, y = F.col(a), F.col(b)
        both = x.isNotNull() & y.isNotNull()
        inf = (F.abs(x) == F.lit(float("inf"))) | (F.abs(y) == F.lit(float("inf")))
        aggs += [
            F.count_if(both).alias(f"{a}__{b}__n"),
            F.count_if(both & inf).alias(f"{a}__{b}__inf"),
            F.regr_sxy(y, x).alias(f"{a}__{b}__sxy"),
            F.regr_sxx(y, x).alias(f"{a}__{b}__sxx"),
            F.regr_syy(y, x).alias(f"{a}__{b}__syy"),
        ]
    wide = samples.agg(*aggs)
    rows = []
    for a in feats:
        for b in feats:
            p, q = (a, b) if feats.index(a) <= feats.index(b) else (b, a)
            n = F.col(f"{p}__{q}__n")
            sxy, sxx, syy = F.col(f"{p}__{q}__sxy"), F.col(f"{p}__{q}__sxx"), F.col(f"{p}__{q}__syy")
            corr = F.when(
                (n >= 2) & (F.col(f"{p}__{q}__inf") == 0) & (sxx > 0) & (syy > 0),
                sxy / F.sqrt(sxx * syy),
            )
            rows.append(F.struct(
                F.lit(a).alias("feature_x"), F.lit(b).alias("feature_y"),
                n.cast("long").alias("n_pairs"), corr.alias("corr"),
            ))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _feature_ranges(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    aggs = []
    for f in features:
        fin = F.when(_finite(F.col(f)), F.col(f))
        aggs += [F.min(fin).alias(f"{f}__lo"), F.max(fin).alias(f"{f}__hi")]
    return samples.agg(*aggs)


def pair_density(labelled: DataFrame, features: Sequence[str] = presets.KEY_READINGS, n_bins: int = 20) -> DataFrame:
    """Per-class counts on an ``n_bins`` x ``n_bins`` grid for every feature pair.

    Each feature's range is its finite minimum and maximum over all rows;
    bins are equal, left-closed, the last one holding the maximum.
    """
    feats = list(features)
    # One row of minima and maxima; its numbers become literals.
    r = _feature_ranges(labelled, feats).first()
    with_ranges = labelled.select(
        "*",
        *[F.lit(r[f"{f}__lo"]).cast("double").alias(f"{f}__lo") for f in feats],
        *[F.lit(r[f"{f}__hi"]).cast("double").alias(f"{f}__hi") for f in feats],
    )
    binned = with_ranges.select(
        LABEL,
        *[F.when(_finite(F.col(f)), equal_width_bin(F.col(f), F.col(f"{f}__lo"), F.col(f"{f}__hi"), n_bins))
          .alias(f"{f}__bin") for f in feats],
    )
    cells = F.explode(F.array(*[
        F.struct(
            F.lit(a).alias("feature_x"), F.lit(b).alias("feature_y"),
            F.col(f"{a}__bin").alias("bin_x"), F.col(f"{b}__bin").alias("bin_y"),
        )
        for i, a in enumerate(feats) for b in feats[i + 1:]
    ]))
    return (
        binned.select(LABEL, cells.alias("c"))
        .select("c.feature_x", "c.feature_y", LABEL, "c.bin_x", "c.bin_y")
        .where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
        .groupBy("feature_x", "feature_y", LABEL, "bin_x", "bin_y")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def class_density(labelled: DataFrame, features: Sequence[str] = presets.KEY_READINGS, n_points: int = 200) -> DataFrame:
    """Gaussian kernel density per class and feature on an ``n_points`` grid.

    Bandwidth is Scott's rule, ``s * m ** (-1/5)``; the grid runs three
    bandwidths past the data; each curve is scaled by the class's share of
    the feature's finite values.  Equal values are counted first, so the
    kernel sum runs over distinct values, and the grid comes from a table
    with one row per class and feature.
    """
    long = labelled.select(
        LABEL,
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("p"),
    ).select(LABEL, "p.feature", "p.x").where(_finite(F.col("x")))
    distinct = long.groupBy(LABEL, "feature", "x").agg(F.count(F.lit(1)).alias("k"))
    stats = long.groupBy(LABEL, "feature").agg(
        F.count(F.lit(1)).alias("m"),
        F.stddev_samp("x").alias("s"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )
    totals = long.groupBy("feature").agg(F.count(F.lit(1)).alias("big_m"))
    params = (
        stats.join(F.broadcast(totals), "feature")
        .where((F.col("m") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("m").cast("double"), F.lit(-0.2)))
        .withColumn("start", F.col("lo") - F.lit(3.0) * F.col("h"))
        .withColumn("step", ((F.col("hi") + F.lit(3.0) * F.col("h")) - F.col("start")) / F.lit(float(n_points - 1)))
    )
    # params has one row per class and feature: a bounded broadcast.
    valued = distinct.join(F.broadcast(params), [LABEL, "feature"]).select(LABEL, "feature", "x", "k", "start", "step", "h")

    def add_curves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One curve per class and feature: the kernels of all values in the task, added up."""
        curves: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for group, rows in batch.groupby([LABEL, "feature"]):
                start, step, h = rows[["start", "step", "h"]].iloc[0]
                u = (start + step * np.arange(n_points) - rows["x"].to_numpy()[:, None]) / h
                curves[group] = curves.get(group, 0.0) + rows["k"].to_numpy() @ np.exp(-u * u / 2)
        yield pd.DataFrame([(*group, curve) for group, curve in curves.items()], columns=[LABEL, "feature", "curve"])

    curves = valued.mapInPandas(add_curves, f"{LABEL} int, feature string, curve array<double>")
    summed = (curves.select(LABEL, "feature", F.posexplode("curve").alias("point", "part"))
              .groupBy(LABEL, "feature", "point").agg(F.sum("part").alias("kernel_sum")))
    norm = F.lit(1.0 / math.sqrt(2.0 * math.pi)) / (F.col("big_m") * F.col("h"))
    return summed.join(F.broadcast(params), [LABEL, "feature"]).select(
        F.col(LABEL).cast("int"), "feature", "point", (F.col("start") + F.col("step") * F.col("point").cast("double")).alias("x"),
        (norm * F.col("kernel_sum")).alias("density"),
    )


def scatter_points(labelled: DataFrame, x: str = "do_min", y: str = "temp_max") -> DataFrame:
    """Every sample with both coordinates known."""
    return labelled.select(presets.SAMPLE_KEY, x, y, LABEL).where(F.col(x).isNotNull() & F.col(y).isNotNull())


def sampled_points(points: DataFrame, per_class: int = 2000, seed: int = presets.SEED,
                   salts: int = 64) -> DataFrame:
    """At most ``per_class`` points per class, uniformly by a seeded hash of sample_id.

    Keeping the lowest hashes is a top-k per class.  A class may hold most
    rows, so the top-k is first taken within (class, salt) groups, spread
    over many tasks, and then once more per class over at most
    ``salts * per_class`` survivors.
    """
    from pyspark.sql import Window

    key = presets.SAMPLE_KEY
    h = F.xxhash64(F.lit(seed), F.col(key))
    hashed = points.withColumn("_h", h).withColumn("_salt", F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key)), F.lit(salts)))
    first = Window.partitionBy(LABEL, "_salt").orderBy("_h", key)
    survivors = hashed.withColumn("_pick", F.row_number().over(first)).where(F.col("_pick") <= per_class)
    final = Window.partitionBy(LABEL).orderBy("_h", key)
    return (
        survivors.withColumn("_pick", F.row_number().over(final))
        .where(F.col("_pick") <= per_class)
        .drop("_pick", "_h", "_salt")
    )


def station_trends(labelled: DataFrame, time_column: str = "sampled_at") -> DataFrame:
    """Class shares per station and sampling year, with the change since the
    station's previous year with samples.

    One aggregate per (station, year); the year-over-year change is a window
    per station over its few yearly rows.
    """
    from pyspark.sql import Window

    counts = labelled.groupBy("station_code", F.year(time_column).alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col(LABEL) == 2).cast("double")).alias("share_a"),
        F.avg((F.col(LABEL) == 1).cast("double")).alias("share_c"),
        F.avg((F.col(LABEL) == 0).cast("double")).alias("share_other"),
    )
    w = Window.partitionBy("station_code").orderBy("year")
    return counts.select(
        "station_code", F.col("year").cast("int"), F.col("n_rows").cast("long"), "share_a", "share_c", "share_other",
        (F.col("share_a") - F.lag("share_a").over(w)).alias("change_share_a"),
        (F.col("share_other") - F.lag("share_other").over(w)).alias("change_share_other"),
    )
