"""Classification metrics of scored rows, grouped by any key columns.

Scored rows carry ``y_true``, ``y_pred``, ``proba_0..2`` and
``y_pred_confidence``.  The count-based metrics all derive from one small
aggregate, the counts per (keys, true class, predicted class); only log
loss, calibration and the confidence histogram read the rows again.
A zero denominator gives 0; "weighted" weights classes by their support.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary import presets
from tributary.functions.binning import calibration_edges, edges_below, equal_width_bin, widened_range

METRIC_NAMES = ("f1_weighted", "balanced_accuracy", "precision_weighted", "recall_weighted", "log_loss")


def test_rows(predictions: DataFrame) -> DataFrame:
    """Hold-out test rows: those not held out in a cross-validation fold."""
    return predictions.where(F.col("fold").isNull())


def fold_rows(predictions: DataFrame) -> DataFrame:
    """Rows scored while held out in a cross-validation fold."""
    return predictions.where(F.col("fold").isNotNull())


def pair_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per (keys, y_true, y_pred)."""
    return rows.groupBy(*keys, "y_true", "y_pred").agg(F.count(F.lit(1)).alias("n"))


def class_stats(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group and class (the union of true and predicted classes):
    support ``s``, predicted count ``p`` and true positives ``tp``."""
    true_side = pairs.select(
        *keys, F.col("y_true").alias("cls"), F.col("n").alias("s"), F.lit(0).cast("long").alias("p"),
        F.when(F.col("y_true") == F.col("y_pred"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("tp"),
    )
    pred_side = pairs.select(
        *keys, F.col("y_pred").alias("cls"), F.lit(0).cast("long").alias("s"), F.col("n").alias("p"),
        F.lit(0).cast("long").alias("tp"),
    )
    stats = true_side.unionByName(pred_side).groupBy(*keys, "cls").agg(
        F.sum("s").alias("s"), F.sum("p").alias("p"), F.sum("tp").alias("tp"),
    )
    s, p, tp = (F.col(c).cast("double") for c in ("s", "p", "tp"))
    return stats.select(
        *keys, "cls", "s", "p", "tp",
        F.when(p > 0, tp / p).otherwise(F.lit(0.0)).alias("precision"),
        F.when(s > 0, tp / s).otherwise(F.lit(0.0)).alias("recall"),
        F.when(s + p > 0, F.lit(2.0) * tp / (s + p)).otherwise(F.lit(0.0)).alias("f1"),
    )


def count_metrics(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weighted precision, recall and F1, balanced accuracy, accuracy and row count."""
    s = F.col("s").cast("double")
    total = F.sum(s)
    return stats.groupBy(*keys).agg(
        F.sum("s").cast("long").alias("n_rows"),
        (F.sum(F.col("tp")) / total).alias("accuracy"),
        (F.sum(s * F.col("precision")) / total).alias("precision_weighted"),
        (F.sum(s * F.col("recall")) / total).alias("recall_weighted"),
        (F.sum(s * F.col("f1")) / total).alias("f1_weighted"),
        F.avg(F.when(F.col("s") > 0, F.col("recall"))).alias("balanced_accuracy"),
    )


def true_class_probability(eps: float = presets.LOG_LOSS_EPS):
    """The clipped probability of the true class; a null probability counts as 0."""
    p = (F.when(F.col("y_true") == 0, F.col("proba_0"))
         .when(F.col("y_true") == 1, F.col("proba_1"))
         .when(F.col("y_true") == 2, F.col("proba_2")))
    p = F.coalesce(p, F.lit(0.0))
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def log_loss(rows: DataFrame, keys: Sequence[str], eps: float = presets.LOG_LOSS_EPS) -> DataFrame:
    """Mean of ``-ln p(true class)`` with p clipped to [eps, 1 - eps]."""
    return rows.groupBy(*keys).agg(F.avg(-F.ln(true_class_probability(eps))).alias("log_loss"))


def all_metrics(rows: DataFrame, keys: Sequence[str], eps: float = presets.LOG_LOSS_EPS) -> DataFrame:
    """Count metrics and log loss per group, from one row aggregate each."""
    counted = count_metrics(class_stats(pair_counts(rows, keys), keys), keys)
    return counted.join(log_loss(rows, keys, eps), list(keys))


def confusion_matrix(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts per (true, predicted) class pair, every pair of the group's classes included.

    The class list of a group is the union of its true and predicted
    classes, so the grid has at most (number of classes) squared cells.
    """
    pairs = pair_counts(rows, keys)
    classes = class_stats(pairs, keys).groupBy(*keys).agg(F.collect_set("cls").alias("classes"))
    grid = (
        classes.select(*keys, F.explode("classes").alias("y_true"), "classes")
        .select(*keys, "y_true", F.explode("classes").alias("y_pred"))
    )
    return (
        grid.join(pairs, [*keys, "y_true", "y_pred"], "left")
        .select(*keys, F.col("y_true").cast("int"), F.col("y_pred").cast("int"),
                F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"))
    )


def classification_report(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows."""
    stats = class_stats(pair_counts(rows, keys), keys)
    per_class = stats.select(
        *keys, F.col("cls").cast("string").alias("label"),
        "precision", "recall", "f1", F.col("s").cast("long").alias("support"),
    )
    s = F.col("s").cast("double")
    summary = stats.groupBy(*keys).agg(
        F.sum("s").cast("long").alias("n"),
        (F.sum("tp") / F.sum(s)).alias("acc"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(s * F.col("precision")) / F.sum(s)).alias("wp"),
        (F.sum(s * F.col("recall")) / F.sum(s)).alias("wr"),
        (F.sum(s * F.col("f1")) / F.sum(s)).alias("wf"),
    )
    null = F.lit(None).cast("double")
    extra = summary.select(*keys, F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), null.alias("precision"), null.alias("recall"),
                 F.col("acc").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), F.col("n").alias("support")),
    )).alias("r")).select(*keys, "r.*")
    return per_class.unionByName(extra)


def calibration_table(rows: DataFrame, keys: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Mean confidence and share correct per right-closed confidence bin.

    The bin is the number of inner edges ``i / n_bins`` strictly below the
    confidence, so 1.0 falls in the last bin.  Empty bins have no row.
    """
    edges = calibration_edges(n_bins)
    correct = (F.col("y_pred") == F.col("y_true")).cast("double")
    return rows.groupBy(*keys, edges_below(F.col("y_pred_confidence"), edges).alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("y_pred_confidence").alias("mean_confidence"),
        F.avg(correct).alias("accuracy"),
    )


def confidence_histogram(rows: DataFrame, keys: Sequence[str], n_bins: int = 20) -> DataFrame:
    """Counts in ``n_bins`` equal bins over each group's observed confidence range.

    Every bin gets a row, empty ones with 0.  The per-group range is joined
    back from a table with one row per group.
    """
    conf = F.col("y_pred_confidence")
    ranges = rows.groupBy(*keys).agg(F.min(conf).alias("lo"), F.max(conf).alias("hi"))
    binned = rows.select(*keys, conf.alias("c")).join(ranges, list(keys)).select(
        *keys, equal_width_bin(F.col("c"), F.col("lo"), F.col("hi"), n_bins).alias("bin"),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    lo, hi = widened_range(F.col("lo"), F.col("hi"))
    w = (hi - lo) / F.lit(float(n_bins))
    grid = ranges.select(*keys, lo.alias("lo2"), w.alias("w"),
                         F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys, F.col("bin").cast("int"),
        (F.col("lo2") + F.col("bin").cast("double") * F.col("w")).alias("bin_start"),
        (F.col("lo2") + (F.col("bin") + 1).cast("double") * F.col("w")).alias("bin_end"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"),
    )


def metric_long(metrics: DataFrame, keys: Sequence[str], names: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """Metric columns to (keys, metric, value) rows."""
    return metrics.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names
    ])).alias("m")).select(*keys, "m.metric", "m.value")


def cv_summary(fold_metrics_long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean and population standard deviation of each metric over folds."""
    return fold_metrics_long.groupBy(*keys, "metric").agg(
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
        F.count(F.lit(1)).cast("int").alias("n_folds"),
    )


def run_metrics(predictions: DataFrame) -> DataFrame:
    """One row per run: size, accuracy and the headline metrics on its test rows."""
    rows = test_rows(predictions)
    names = rows.groupBy("run_id").agg(F.first("model_name").alias("model_name"), F.first("variant").alias("variant"))
    m = all_metrics(rows, ["run_id"])
    return names.join(m, "run_id").select(
        "run_id", "model_name", "variant", "n_rows", "accuracy", "f1_weighted", "balanced_accuracy",
        "precision_weighted", "recall_weighted", "log_loss",
    )


def variant_comparison(run_table: DataFrame) -> DataFrame:
    """Plain means of run metrics per model family and variant; each run counts once."""
    return run_table.groupBy("model_name", "variant").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("f1_weighted").alias("mean_f1_weighted"),
        F.avg("balanced_accuracy").alias("mean_balanced_accuracy"),
        F.avg("log_loss").alias("mean_log_loss"),
    )


def accuracy_by_group(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count and share correct per group."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("y_pred") == F.col("y_true")).cast("double")).alias("accuracy"),
    )


__all__ = [
    "test_rows", "fold_rows", "pair_counts", "class_stats", "count_metrics", "log_loss", "all_metrics",
    "confusion_matrix", "classification_report", "calibration_table", "confidence_histogram",
    "metric_long", "cv_summary", "run_metrics", "variant_comparison", "accuracy_by_group",
]
