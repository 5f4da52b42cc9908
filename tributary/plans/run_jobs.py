"""Jobs that grade model runs from the predictions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import presets
from tributary.operators import metrics
from tributary.session import table_dir
from tributary.sources import sinks
from tributary.sources.tables import current_samples, read_table
from tributary.plans.sqlparts import current_cte

RUN = ["run_id"]


def _tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.test_rows(read_table(spark, base_dir, "predictions"))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test predictions per run by true and predicted class, zero cells included."""
    return metrics.confusion_matrix(_tests(spark, base_dir), RUN)


def _count_metric(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    rows = _tests(spark, base_dir)
    return metrics.count_metrics(metrics.class_stats(metrics.pair_counts(rows, RUN), RUN), RUN).select("run_id", name)


def precision_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support-weighted precision of each run on its test rows."""
    return _count_metric(spark, base_dir, "precision_weighted")


def recall_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support-weighted recall (the accuracy) of each run on its test rows."""
    return _count_metric(spark, base_dir, "recall_weighted")


def f1_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support-weighted F1 of each run on its test rows."""
    return _count_metric(spark, base_dir, "f1_weighted")


def balanced_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per-class recall of each run on its test rows."""
    return _count_metric(spark, base_dir, "balanced_accuracy")


def log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean clipped negative log-likelihood of the true class per run."""
    return metrics.log_loss(_tests(spark, base_dir), RUN)


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class and summary precision, recall, F1 and support per run."""
    return metrics.classification_report(_tests(spark, base_dir), RUN)


def calibration_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean confidence against share correct in ten confidence bins, per run."""
    return metrics.calibration_table(_tests(spark, base_dir), RUN)


def confidence_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty-bin histogram of prediction confidence per run."""
    return metrics.confidence_histogram(_tests(spark, base_dir), RUN)


def cv_metric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population deviation of each metric over a run's held-out folds."""
    rows = metrics.fold_rows(read_table(spark, base_dir, "predictions"))
    per_fold = metrics.all_metrics(rows, ["run_id", "fold"])
    return metrics.cv_summary(metrics.metric_long(per_fold, ["run_id", "fold"]), RUN)


def run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run with its test size and headline metrics."""
    return metrics.run_metrics(read_table(spark, base_dir, "predictions"))


def variant_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average test metrics per model family and variant, each run counted once."""
    return metrics.variant_comparison(metrics.run_metrics(read_table(spark, base_dir, "predictions")))


def calibration_by_variant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calibration table pooled over all runs of each model family and variant."""
    return metrics.calibration_table(_tests(spark, base_dir), ["model_name", "variant"])


def error_rate_by_body_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy of each run per water body type of the scored samples."""
    rows = _tests(spark, base_dir).select("run_id", presets.SAMPLE_KEY, "y_true", "y_pred")
    bodies = current_samples(spark, base_dir, ["water_body_type"])
    return metrics.accuracy_by_group(rows.join(bodies, presets.SAMPLE_KEY), ["run_id", "water_body_type"])


EXPORT_COLUMNS = ["run_id", "model_name", "variant", presets.SAMPLE_KEY, "proba_0", "proba_1", "proba_2",
                  "y_true", "y_pred", "y_pred_confidence"]


def export_run_predictions(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes every run's test rows under model_name=/variant=/run_id= folders.

    Each export is a new snapshot in ``output_dir``, by default one table per
    ``base_dir``; :func:`exported_predictions` reads every run from the newest
    export that holds it, so writing a run again replaces its rows and leaves
    other runs alone.  Returns the rows written.
    """
    rows = _tests(spark, base_dir).select(*EXPORT_COLUMNS)
    table = output_dir or table_dir(spark, "run_predictions", base_dir)
    # A run's rows go to few tasks, a large run's to several, so that not every task writes a file per run.
    path = sinks.write_snapshot(spark, table, rows.hint("rebalance", F.col("run_id")), ["model_name", "variant", "run_id"])
    # With the schema given, folder names such as variant=007 stay text.
    return spark.read.schema(rows.schema).parquet(path).select(*EXPORT_COLUMNS)


def exported_predictions(spark: SparkSession, table: str) -> DataFrame:
    """The rows of every exported run, each from the newest export that holds the run."""
    exports = sinks.committed_snapshots(spark, table)
    if not exports:
        raise FileNotFoundError(f"no exported predictions in {table}")
    schema = ("run_id bigint, model_name string, variant string, sample_id bigint, proba_0 double, proba_1 double, "
              "proba_2 double, y_true int, y_pred int, y_pred_confidence double, snapshot int")
    rows = spark.read.schema(schema).option("basePath", table).parquet(*exports)
    newest = rows.groupBy("run_id").agg(F.max("snapshot").alias("snapshot"))
    return rows.join(newest, ["run_id", "snapshot"]).select(*EXPORT_COLUMNS)


# Reference SQL (DuckDB) stating what the jobs above return.
def _stats_sql(keys: str = "run_id", where: str = "fold IS NULL", source: str = "predictions") -> str:
    """CTEs t (rows), pairs, st (per class s, p, tp, precision, recall, f1)."""
    return (
        f"t AS (SELECT * FROM {source} WHERE {where}), "
        f"pairs AS (SELECT {keys}, y_true, y_pred, count(*) AS n FROM t GROUP BY ALL), "
        f"u AS (SELECT {keys}, y_true AS cls, n AS s, 0 AS p, CASE WHEN y_true = y_pred THEN n ELSE 0 END AS tp FROM pairs "
        f"UNION ALL SELECT {keys}, y_pred, 0, n, 0 FROM pairs), "
        f"st0 AS (SELECT {keys}, cls, sum(s) AS s, sum(p) AS p, sum(tp) AS tp FROM u GROUP BY ALL), "
        f"st AS (SELECT *, CASE WHEN p > 0 THEN tp / p ELSE 0 END AS prec, CASE WHEN s > 0 THEN tp / s ELSE 0 END AS rec, "
        f"CASE WHEN s + p > 0 THEN 2 * tp / (s + p) ELSE 0 END AS f1 FROM st0)"
    )


def metrics_sql(keys: str = "run_id", where: str = "fold IS NULL", source: str = "predictions",
                 prefix: str = "WITH") -> str:
    eps = presets.LOG_LOSS_EPS
    return (
        f"{prefix} {_stats_sql(keys, where, source)}, "
        f"cm AS (SELECT {keys}, sum(s) AS n_rows, sum(tp) / sum(s) AS accuracy, sum(s * prec) / sum(s) AS precision_weighted, "
        f"sum(s * rec) / sum(s) AS recall_weighted, sum(s * f1) / sum(s) AS f1_weighted, "
        f"avg(rec) FILTER (WHERE s > 0) AS balanced_accuracy FROM st GROUP BY ALL), "
        f"ll AS (SELECT {keys}, avg(-ln(least(greatest(COALESCE(CASE y_true WHEN 0 THEN proba_0 WHEN 1 THEN proba_1 "
        f"WHEN 2 THEN proba_2 END, 0), {eps!r}), 1 - {eps!r}))) AS log_loss FROM t GROUP BY ALL), "
        f"m AS (SELECT * FROM cm JOIN ll USING ({keys}))"
    )


PRECISION_WEIGHTED_SQL = f"{metrics_sql()} SELECT run_id, precision_weighted FROM m"
RECALL_WEIGHTED_SQL = f"{metrics_sql()} SELECT run_id, recall_weighted FROM m"
F1_WEIGHTED_SQL = f"{metrics_sql()} SELECT run_id, f1_weighted FROM m"
BALANCED_ACCURACY_SQL = f"{metrics_sql()} SELECT run_id, balanced_accuracy FROM m"
LOG_LOSS_SQL = f"{metrics_sql()} SELECT run_id, log_loss FROM m"

CONFUSION_MATRIX_SQL = (
    f"WITH {_stats_sql()} SELECT a.run_id, a.cls::INTEGER AS y_true, b.cls::INTEGER AS y_pred, "
    "COALESCE(pairs.n, 0) AS n_rows FROM st a JOIN st b ON a.run_id = b.run_id "
    "LEFT JOIN pairs ON pairs.run_id = a.run_id AND pairs.y_true = a.cls AND pairs.y_pred = b.cls"
)

CLASSIFICATION_REPORT_SQL = (
    f"WITH {_stats_sql()} "
    "SELECT run_id, cls::VARCHAR AS label, prec AS precision, rec AS recall, f1, s::BIGINT AS support FROM st "
    "UNION ALL SELECT run_id, 'accuracy', NULL, NULL, sum(tp) / sum(s), sum(s) FROM st GROUP BY run_id "
    "UNION ALL SELECT run_id, 'macro avg', avg(prec), avg(rec), avg(f1), sum(s) FROM st GROUP BY run_id "
    "UNION ALL SELECT run_id, 'weighted avg', sum(s * prec) / sum(s), sum(s * rec) / sum(s), sum(s * f1) / sum(s), sum(s) "
    "FROM st GROUP BY run_id"
)


def _calibration_sql(keys: str) -> str:
    edges = " + ".join(f"(CASE WHEN y_pred_confidence > {i * 0.1!r} THEN 1 ELSE 0 END)" for i in range(1, 10))
    return (
        f"SELECT {keys}, ({edges})::INTEGER AS bin, count(*) AS n_rows, avg(y_pred_confidence) AS mean_confidence, "
        "avg(CASE WHEN y_pred = y_true THEN 1.0 ELSE 0.0 END) AS accuracy FROM predictions WHERE fold IS NULL GROUP BY ALL"
    )


CALIBRATION_CURVE_SQL = _calibration_sql("run_id")
CALIBRATION_BY_VARIANT_SQL = _calibration_sql("model_name, variant")

_LO2 = "(CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END)"
_HI2 = "(CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END)"
_W = f"(({_HI2} - {_LO2}) / 20.0)"
_G = f"least(greatest(floor((c - {_LO2}) / {_W})::INTEGER, 0), 19)"
_DOWN = f"(CASE WHEN {_G} > 0 AND c < {_LO2} + {_G} * {_W} THEN {_G} - 1 ELSE {_G} END)"
_BIN = f"(CASE WHEN {_DOWN} < 19 AND c >= {_LO2} + ({_DOWN} + 1) * {_W} THEN {_DOWN} + 1 ELSE {_DOWN} END)"

CONFIDENCE_HISTOGRAM_SQL = (
    "WITH t AS (SELECT run_id, y_pred_confidence AS c FROM predictions WHERE fold IS NULL), "
    "r AS (SELECT run_id, min(c) AS lo, max(c) AS hi FROM t GROUP BY ALL), "
    f"b AS (SELECT run_id, {_BIN} AS bin, count(*) AS n FROM t JOIN r USING (run_id) GROUP BY ALL) "
    f"SELECT r.run_id, i::INTEGER AS bin, {_LO2} + i * {_W} AS bin_start, {_LO2} + (i + 1) * {_W} AS bin_end, "
    "COALESCE(n, 0) AS n_rows FROM r, range(20) g(i) LEFT JOIN b ON b.run_id = r.run_id AND b.bin = i"
)

CV_METRIC_SUMMARY_SQL = (
    f"{metrics_sql('run_id, fold', 'fold IS NOT NULL')}, "
    "l AS (UNPIVOT m ON f1_weighted, balanced_accuracy, precision_weighted, recall_weighted, log_loss "
    "INTO NAME metric VALUE value) "
    "SELECT run_id, metric, avg(value) AS mean, stddev_pop(value) AS std, count(*)::INTEGER AS n_folds FROM l GROUP BY ALL"
)

RUN_METRICS_SQL = (
    f"{metrics_sql()}, names AS (SELECT run_id, any_value(model_name) AS model_name, any_value(variant) AS variant "
    "FROM t GROUP BY ALL) SELECT run_id, model_name, variant, n_rows, accuracy, f1_weighted, balanced_accuracy, "
    "precision_weighted, recall_weighted, log_loss FROM m JOIN names USING (run_id)"
)

VARIANT_COMPARISON_SQL = (
    f"SELECT model_name, variant, count(*) AS n_runs, avg(f1_weighted) AS mean_f1_weighted, "
    f"avg(balanced_accuracy) AS mean_balanced_accuracy, avg(log_loss) AS mean_log_loss FROM ({RUN_METRICS_SQL}) GROUP BY ALL"
)

ERROR_RATE_BY_BODY_TYPE_SQL = (
    f"WITH {current_cte()} SELECT run_id, water_body_type, count(*) AS n_rows, "
    "avg(CASE WHEN y_pred = y_true THEN 1.0 ELSE 0.0 END) AS accuracy "
    "FROM predictions p JOIN cur USING (sample_id) WHERE p.fold IS NULL GROUP BY ALL"
)

EXPORTED_PREDICTIONS_SQL = (
    "SELECT " + ", ".join(EXPORT_COLUMNS) + " FROM predictions WHERE fold IS NULL"
)
