"""Jobs that apply saved decision trees to the current samples.

The saved trees (tree_nodes, model_features) are small fitted state: they
are read into node tables and compiled to expressions, so every job here is
a single pass over the current samples plus small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import presets
from tributary.functions.rules import label_expression
from tributary.operators import metrics, shap
from tributary.operators.trees import TreeModel, leaf_table, load_saved_trees, score
from tributary.plans.run_jobs import metrics_sql
from tributary.plans.sqlparts import current_cte, label_sql, reading_sql
from tributary.session import materialize
from tributary.sources.tables import current_samples, read_table


def saved_trees(spark: SparkSession, base_dir: str) -> list[TreeModel]:
    return load_saved_trees(read_table(spark, base_dir, "tree_nodes"), read_table(spark, base_dir, "model_features"))


def _current_for(spark: SparkSession, base_dir: str, trees: list[TreeModel], labelled: bool) -> DataFrame:
    sources = sorted({f.source_column for t in trees for f in t.features.values() if f.source_column is not None})
    cols = list(dict.fromkeys([*sources, *(presets.LABEL_INPUTS if labelled else ())]))
    cur = current_samples(spark, base_dir, cols)
    if labelled:
        cur = cur.withColumn(presets.LABEL_COLUMN, label_expression())
    return cur


def score_given_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class probabilities, class and confidence of every current sample under every saved tree."""
    trees = saved_trees(spark, base_dir)
    return score(_current_for(spark, base_dir, trees, False), trees)


def _labelled_scores(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[TreeModel]]:
    trees = saved_trees(spark, base_dir)
    cur = _current_for(spark, base_dir, trees, True)
    scored = score(cur, trees, keep=[presets.SAMPLE_KEY, presets.LABEL_COLUMN])
    return scored.withColumnRenamed(presets.LABEL_COLUMN, "y_true"), trees


def evaluate_given_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each saved tree graded against the rule labels of all current samples."""
    scored, _ = _labelled_scores(spark, base_dir)
    m = metrics.all_metrics(scored, ["model_id"])
    return m.select("model_id", "n_rows", "accuracy", "precision_weighted", "f1_weighted",
                    "balanced_accuracy", "log_loss")


def leaf_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current samples reaching each leaf of each saved tree, by rule class."""
    scored, trees = _labelled_scores(spark, base_dir)
    counts = scored.groupBy("model_id", "leaf_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("y_true") == 2).alias("n_a"),
        F.count_if(F.col("y_true") == 1).alias("n_c"),
        F.count_if(F.col("y_true") == 0).alias("n_other"),
    )
    leaves = leaf_table(spark, trees)
    return leaves.join(counts, ["model_id", "leaf_id"], "left").select(
        "model_id", "leaf_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_a", "n_c", "n_other")])


def tree_shap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Path-dependent SHAP values of class A probability per saved tree, sample and tested feature."""
    trees = saved_trees(spark, base_dir)
    return shap.tree_shap(_current_for(spark, base_dir, trees, False), trees, class_index=2)


def _model_feature_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_features", ["model_id", "feature", "feature_pos"])


def shap_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute SHAP value of every feature of every saved tree, ranked."""
    trees = saved_trees(spark, base_dir)
    sums = shap.tree_shap_sums(_current_for(spark, base_dir, trees, False), trees, class_index=2)
    return shap.shap_importance(sums, _model_feature_list(spark, base_dir))


def prune_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features each saved tree keeps: positive importance, topped up to 25 by rank."""
    imp = shap_importance(spark, base_dir)
    return shap.prune(imp).select("model_id", "feature", "rank", "kept")


def shap_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of SHAP values against feature values for each tree's top 20 features."""
    trees = saved_trees(spark, base_dir)
    rows = materialize(_current_for(spark, base_dir, trees, False), "explained-samples")
    sums = materialize(shap.tree_shap_sums(rows, trees, class_index=2, with_values=True), "shap-sums")
    imp = shap.shap_importance(sums, _model_feature_list(spark, base_dir))
    return shap.shap_summary(rows, trees, sums, imp, class_index=2)


# Reference SQL (DuckDB): a recursive walk down tree_nodes per model and
# current sample, with feature values looked up through model_features.

_STRING_COLUMNS = ("water_body_type", "state_name", "monitoring_location", *presets.TEXT_READINGS)
_NUMBER_COLUMNS = (*presets.DOUBLE_READINGS, *presets.TEXT_READINGS, "water_body_type", "state_name",
                   "monitoring_location", "station_code", "year")


def _number_sql(c: str) -> str:
    if c in presets.TEXT_READINGS or c in presets.DOUBLE_READINGS:
        return reading_sql(c)
    return f"TRY_CAST({c} AS DOUBLE)"


_TREE_WALK_SQL = (
    f"WITH RECURSIVE {current_cte()}, "
    "nodes AS (SELECT DISTINCT * FROM tree_nodes), "
    "feat AS (SELECT mf.model_id, cur.sample_id, mf.feature, CASE WHEN mf.category IS NOT NULL THEN "
    "(CASE mf.source_column " + " ".join(
        f"WHEN '{c}' THEN (CASE WHEN cur.{c} = mf.category THEN 1.0 ELSE 0.0 END)" for c in _STRING_COLUMNS)
    + " ELSE 0.0 END) ELSE COALESCE((CASE mf.source_column " + " ".join(
        f"WHEN '{c}' THEN {_number_sql(c)}" for c in _NUMBER_COLUMNS)
    + " END), CASE WHEN isnan(mf.impute_value) THEN NULL ELSE mf.impute_value END) END AS x "
    "FROM (SELECT DISTINCT * FROM model_features) mf, cur), "
    "walk AS (SELECT m.model_id, c.sample_id, 0 AS node_id FROM (SELECT DISTINCT model_id FROM nodes) m, cur c "
    "UNION ALL SELECT w.model_id, w.sample_id, CASE WHEN f.x <= n.threshold THEN n.left_child ELSE n.right_child END "
    "FROM walk w JOIN nodes n ON n.model_id = w.model_id AND n.node_id = w.node_id "
    "LEFT JOIN feat f ON f.model_id = w.model_id AND f.sample_id = w.sample_id AND f.feature = n.feature "
    "WHERE n.left_child IS NOT NULL AND n.right_child IS NOT NULL), "
    "scored AS (SELECT w.model_id, w.sample_id, w.node_id::INTEGER AS leaf_id, n.value_0 AS proba_0, "
    "n.value_1 AS proba_1, n.value_2 AS proba_2, CASE WHEN n.value_0 >= n.value_1 AND n.value_0 >= n.value_2 THEN 0 "
    "WHEN n.value_1 >= n.value_2 THEN 1 ELSE 2 END AS y_pred, greatest(n.value_0, n.value_1, n.value_2) AS "
    "y_pred_confidence FROM walk w JOIN nodes n ON n.model_id = w.model_id AND n.node_id = w.node_id "
    "WHERE n.left_child IS NULL OR n.right_child IS NULL)"
)

SAVED_TREE_SCORES_SQL = f"{_TREE_WALK_SQL} SELECT * FROM scored"

LEAF_OCCUPANCY_SQL = (
    f"{_TREE_WALK_SQL}, lab AS (SELECT sample_id, {label_sql()} AS q FROM cur), "
    "leaves AS (SELECT model_id, node_id::INTEGER AS leaf_id FROM nodes WHERE left_child IS NULL OR right_child IS NULL) "
    "SELECT l.model_id, l.leaf_id, count(s.sample_id) AS n_rows, count(*) FILTER (WHERE q = 2) AS n_a, "
    "count(*) FILTER (WHERE q = 1) AS n_c, count(*) FILTER (WHERE q = 0) AS n_other "
    "FROM leaves l LEFT JOIN scored s ON s.model_id = l.model_id AND s.leaf_id = l.leaf_id "
    "LEFT JOIN lab ON lab.sample_id = s.sample_id GROUP BY ALL"
)

SAVED_TREE_GRADES_SQL = (
    f"{_TREE_WALK_SQL}, graded AS (SELECT s.*, {label_sql()} AS y_true FROM scored s JOIN cur USING (sample_id)) "
    + metrics_sql("model_id", "TRUE", "graded", prefix=",")
    + " SELECT model_id, n_rows, accuracy, precision_weighted, f1_weighted, balanced_accuracy, log_loss FROM m"
)
