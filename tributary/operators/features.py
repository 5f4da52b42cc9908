"""Feature vocabulary, indicator encoding, median imputation and class weights.

Indicators are kept in long form, one row per sample and category that is
set, instead of one column per category value: the vocabulary grows with
the data, a wide projection would not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary import presets
from tributary.operators import running
from tributary.operators.ranking import global_rank
from tributary.session import materialize

LABEL = presets.LABEL_COLUMN
VOCAB_SCHEMA = "feature_pos int, feature string, source_column string, category string"


def _categories_long(cleaned: DataFrame, categorical: Sequence[str], with_key: bool = False) -> DataFrame:
    items = F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("column_order"),
            F.lit(c).alias("source_column"),
            F.col(c).alias("category"),
        ) for i, c in enumerate(categorical)
    ]))
    cols = [presets.SAMPLE_KEY] if with_key else []
    return (
        cleaned.select(*cols, items.alias("c"))
        .select(*cols, "c.column_order", "c.source_column", "c.category")
        .where(F.col("category").isNotNull())
    )


def fit_vocabulary(
    cleaned: DataFrame,
    numeric: Sequence[str] = presets.NUMERIC_FEATURES,
    categorical: Sequence[str] = presets.CATEGORICAL_FEATURES,
) -> DataFrame:
    """The fitted feature list: numeric columns, then one indicator per value.

    Values are exact text ordered by code point within each column; the
    indicator is named ``<column>_<value>``.  Distinct values are found by a
    distributed aggregate and numbered by a distributed rank.
    """
    spark = cleaned.sparkSession
    plain = spark.createDataFrame(
        [(i, f, f, None) for i, f in enumerate(numeric)], VOCAB_SCHEMA,
    )
    values = _categories_long(cleaned, categorical).select("column_order", "source_column", "category").distinct()
    ranked = global_rank(values, [F.col("column_order").asc(), F.col("category").asc()])
    indicators = ranked.select(
        (F.col("rank") + F.lit(len(numeric) - 1)).cast("int").alias("feature_pos"),
        F.concat(F.col("source_column"), F.lit("_"), F.col("category")).alias("feature"),
        "source_column",
        "category",
    )
    return plain.unionByName(indicators)


def one_hot(cleaned: DataFrame, vocabulary: DataFrame,
            categorical: Sequence[str] = presets.CATEGORICAL_FEATURES) -> DataFrame:
    """(sample_id, feature, feature_pos) for every indicator that is 1.

    A null category, or a value the vocabulary lacks, sets no indicator.
    The vocabulary join is an equi-join on (source_column, category); Spark
    broadcasts the vocabulary when its measured size allows.
    """
    long = _categories_long(cleaned, categorical, with_key=True)
    vocab = vocabulary.where(F.col("category").isNotNull()).select("source_column", "category", "feature", "feature_pos")
    return long.join(vocab, ["source_column", "category"]).select(presets.SAMPLE_KEY, "feature", "feature_pos")


def values_long(rows: DataFrame, features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """(keys, feature, value): one row per row and feature."""
    pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    return rows.select(*keys, F.explode(F.array(*pairs)).alias("f")).select(*keys, "f.*")


def feature_medians(cleaned: DataFrame, features: Sequence[str] = presets.NUMERIC_FEATURES) -> DataFrame:
    """(feature, n_values, median) with the exact median (mean of the middle two).

    Features with no value get no row.  No feature's values are gathered in
    one task.
    """
    cleaned = materialize(cleaned.select(*features), "feature-values")
    found = running.exact_quantiles(values_long(cleaned, features), ["feature"], [0.5],
                                    running.value_cuts(cleaned, features), F.col("feature"))
    return found.select("feature", "n_values", F.col("quantiles")[0].alias("median"))


def approx_feature_medians(cleaned: DataFrame, features: Sequence[str] = presets.NUMERIC_FEATURES,
                           accuracy: int = 10000) -> DataFrame:
    """(feature, n_values, median) with a sketch median: rank error about 1/accuracy."""
    aggs = []
    for f in features:
        aggs += [F.count(F.col(f)).alias(f"{f}__n"), F.percentile_approx(F.col(f), 0.5, accuracy).alias(f"{f}__m")]
    wide = cleaned.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").cast("long").alias("n_values"),
                 F.col(f"{f}__m").cast("double").alias("median"))
        for f in features
    ]))
    return wide.select(rows.alias("r")).select("r.*").where(F.col("n_values") > 0)


def medians_dict(medians: DataFrame) -> dict[str, float]:
    """Fitted medians as {feature: value}; one row per feature."""
    return {r["feature"]: r["median"] for r in medians.collect()}


def impute(cleaned: DataFrame, medians: dict[str, float],
           features: Sequence[str] = presets.NUMERIC_FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """Fills nulls with the fitted medians; features without a median stay null."""
    out = []
    for f in features:
        if f in medians and medians[f] is not None:
            out.append(F.coalesce(F.col(f), F.lit(float(medians[f]))).alias(f))
        else:
            out.append(F.col(f))
    return cleaned.select(presets.SAMPLE_KEY, *out, *keep)


def class_weights(labelled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Balanced weights ``N / (k * n_c)`` per class (and per group of ``keys``).

    Totals come from the class-count table (one row per group and class):
    a window per group, or scalar subqueries without groups.
    """
    from pyspark.sql import Window

    counts = labelled.groupBy(*keys, LABEL).agg(F.count(F.lit(1)).alias("n_rows"))
    if keys:
        w = Window.partitionBy(*keys)
        total, k = F.sum("n_rows").over(w), F.count(F.lit(1)).over(w)
    else:
        total, k = counts.agg(F.sum("n_rows")).scalar(), counts.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        *keys, F.col(LABEL).cast("int"), F.col("n_rows").cast("long"),
        (total.cast("double") / (k.cast("double") * F.col("n_rows").cast("double"))).alias("weight"),
    )
