"""Jobs that learn and apply the feature transforms on current samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import features
from tributary import presets
from tributary.plans.sample_jobs import cleaned_current
from tributary.plans.sqlparts import cleaned_cte, current_cte


def fit_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature list: five numeric readings, then one indicator per category value."""
    return features.fit_vocabulary(cleaned_current(spark, base_dir))


def one_hot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The indicators that are 1 for each current sample."""
    cleaned = cleaned_current(spark, base_dir)
    return features.one_hot(cleaned, features.fit_vocabulary(cleaned))


def impute_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of each numeric feature."""
    return features.feature_medians(cleaned_current(spark, base_dir))


def approx_feature_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch median of each numeric feature, for very large inputs."""
    return features.approx_feature_medians(cleaned_current(spark, base_dir))


def impute_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric features of every current sample with nulls filled by the medians."""
    cleaned = cleaned_current(spark, base_dir)
    medians = features.medians_dict(features.feature_medians(cleaned))
    return features.impute(cleaned, medians)


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights over the current samples."""
    return features.class_weights(cleaned_current(spark, base_dir))


# Reference SQL (DuckDB) stating what the jobs above return.
_BASE = f"WITH {current_cte()}, {cleaned_cte()}"

_VOCAB_CTE = (
    "vocab AS (SELECT * FROM (VALUES "
    + ", ".join(f"({i}, '{f}', '{f}', NULL)" for i, f in enumerate(presets.NUMERIC_FEATURES))
    + ") t(feature_pos, feature, source_column, category) UNION ALL "
    "SELECT (row_number() OVER (ORDER BY o, category) + " + str(len(presets.NUMERIC_FEATURES) - 1) + ")::INTEGER, "
    "source_column || '_' || category, source_column, category FROM (SELECT DISTINCT * FROM ("
    + " UNION ALL ".join(f"SELECT {i} AS o, '{c}' AS source_column, {c} AS category FROM cleaned WHERE {c} IS NOT NULL"
                         for i, c in enumerate(presets.CATEGORICAL_FEATURES))
    + ")))"
)

FEATURE_VOCABULARY_SQL = f"{_BASE}, {_VOCAB_CTE} SELECT feature_pos::INTEGER AS feature_pos, feature, source_column, category FROM vocab"

ONE_HOT_FEATURES_SQL = (
    f"{_BASE}, {_VOCAB_CTE} "
    + " UNION ALL ".join(
        f"SELECT sample_id, feature, feature_pos::INTEGER AS feature_pos FROM cleaned JOIN vocab "
        f"ON vocab.source_column = '{c}' AND vocab.category = cleaned.{c}"
        for c in presets.CATEGORICAL_FEATURES)
)

FEATURE_MEDIANS_SQL = f"{_BASE} SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, count({f}) AS n_values, median({f})::DOUBLE AS median FROM cleaned"
    for f in presets.NUMERIC_FEATURES) + ") WHERE n_values > 0"

IMPUTED_FEATURES_SQL = (
    f"{_BASE}, m AS (SELECT "
    + ", ".join(f"median({f}) AS {f}_m" for f in presets.NUMERIC_FEATURES)
    + " FROM cleaned) SELECT sample_id, "
    + ", ".join(f"COALESCE({f}, {f}_m) AS {f}" for f in presets.NUMERIC_FEATURES)
    + " FROM cleaned, m"
)

CLASS_WEIGHTS_SQL = (
    f"{_BASE}, c AS (SELECT water_quality, count(*) AS n_rows FROM cleaned GROUP BY ALL) "
    "SELECT water_quality, n_rows, (SELECT sum(n_rows) FROM c) / ((SELECT count(*) FROM c) * n_rows) AS weight FROM c"
)
