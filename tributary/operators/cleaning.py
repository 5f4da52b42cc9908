"""Cleaning, labelling and profiling of sample readings.

All functions are projections or single aggregates over the sample rows;
none drops a row unless its description says so.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary import presets
from tributary.functions.readings import is_number_text, nan_to_null, parse_reading, reading
from tributary.functions.rules import label_expression, rule_columns, rule_holds
from tributary.presets import Rule


def parse_readings(samples: DataFrame, columns: Sequence[str] = presets.TEXT_READINGS) -> DataFrame:
    """sample_id plus every text reading as a double ('BDL' substituted where set)."""
    return samples.select(
        presets.SAMPLE_KEY,
        *[reading(c).alias(c) for c in columns],
    )


def with_label(samples: DataFrame, rules: Sequence[Rule] = presets.DRINKING_SOURCE_RULES,
               name: str = presets.LABEL_COLUMN) -> DataFrame:
    """Adds the class code of the first rule that holds on the raw readings."""
    return samples.withColumn(name, label_expression(rules))


def label_samples(samples: DataFrame, rules: Sequence[Rule] = presets.DRINKING_SOURCE_RULES) -> DataFrame:
    """sample_id and water_quality: 2 (A), 1 (C) or 0 (Other)."""
    return samples.select(presets.SAMPLE_KEY, label_expression(rules).alias(presets.LABEL_COLUMN))


def rule_pass_flags(samples: DataFrame, rules: Sequence[Rule] = presets.DRINKING_SOURCE_RULES) -> DataFrame:
    """Whether each sample meets the class A bounds and the class C bounds."""
    by_name = {r.class_name: r for r in rules}
    return samples.select(
        presets.SAMPLE_KEY,
        rule_holds(by_name["A"]).alias("meets_a"),
        rule_holds(by_name["C"]).alias("meets_c"),
    )


def label_input_problems(samples: DataFrame, inputs: Sequence[str] = presets.LABEL_INPUTS) -> DataFrame:
    """Samples with a missing or unreadable label input, naming those inputs.

    The listed samples are the ones the rules label Other for lack of data.
    """
    problems = F.filter(
        F.array(*[F.when(reading(c).isNull(), F.lit(c)) for c in inputs]),
        lambda x: x.isNotNull(),
    )
    return (
        samples.select(presets.SAMPLE_KEY, "station_code", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def _unpivot_text(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every row and text column."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ]))
    return samples.select(pairs.alias("p")).select("p.column_name", "p.value")


def profile_text_columns(samples: DataFrame, columns: Sequence[str] = presets.TEXT_READINGS) -> DataFrame:
    """Per text column: rows, nulls, exact 'BDL' values and unparsable values.

    One aggregate over all rows; every count is a conditional sum.
    """
    token = presets.BELOW_DETECTION_TOKEN
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(col == F.lit(token)).alias(f"{c}__bdl"),
            F.count_if(col.isNotNull() & (col != F.lit(token)) & ~is_number_text(col)).alias(f"{c}__bad"),
        ]
    wide = samples.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("n_rows"),
            F.col(f"{c}__null").alias("n_null"),
            F.col(f"{c}__bdl").alias("n_bdl"),
            F.col(f"{c}__bad").alias("n_unparsable"),
        ) for c in columns
    ]))
    return wide.select(rows.alias("r")).select("r.*")


def token_census(samples: DataFrame, columns: Sequence[str] = presets.TEXT_READINGS) -> DataFrame:
    """Every distinct non-numeric token per text column, with its row count.

    Numbers are filtered out before the aggregate, which combines on the map
    side, so a token held by most rows costs no more than a rare one.
    """
    long = _unpivot_text(samples, columns)
    return (
        long.where(F.col("value").isNotNull() & ~is_number_text(F.col("value")))
        .groupBy("column_name", F.col("value").alias("token"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def clean_samples(samples: DataFrame, rules: Sequence[Rule] = presets.DRINKING_SOURCE_RULES,
                  keys: Sequence[str] = (presets.SAMPLE_KEY,), value_of: Callable[[str], Column] = reading) -> DataFrame:
    """The cleaned, labelled table: categories as given, features parsed, no imputation.

    ``value_of`` turns a column into numbers; use ``readings.text_reading`` where every column is text.
    Each column is parsed once, for the features and all rules together.
    """
    parsed = samples.select(
        *keys,
        F.col("water_body_type"),
        F.col("state_name"),
        *[value_of(c).alias(f"_parsed_{c}") for c in dict.fromkeys((*presets.NUMERIC_FEATURES, *rule_columns(rules)))],
    )
    return parsed.select(
        *keys,
        "water_body_type",
        "state_name",
        *[F.col(f"_parsed_{c}").alias(c) for c in presets.NUMERIC_FEATURES],
        label_expression(rules, lambda c: F.col(f"_parsed_{c}")).alias(presets.LABEL_COLUMN),
    )


CLEANED_SOURCE_COLUMNS = tuple(dict.fromkeys((
    presets.SAMPLE_KEY, *presets.CATEGORICAL_FEATURES, *presets.NUMERIC_FEATURES, *presets.LABEL_INPUTS,
)))


def compile_rule_sets(rule_rows: list) -> dict[str, list[Rule]]:
    """Rule sets from rule-table rows (rule_set, rule_order, class_code,
    class_name, column_name, min_value, max_value).

    Rows sharing rule_set and rule_order form one rule; a row without a
    column is a catch-all.  Rules come back in rule_order.
    """
    grouped: dict[str, dict[int, dict]] = {}
    for r in rule_rows:
        rules = grouped.setdefault(r["rule_set"], {})
        rule = rules.setdefault(r["rule_order"], {"code": r["class_code"], "name": r["class_name"], "bounds": {}})
        if r["column_name"] is not None:
            lo = r["min_value"]
            hi = r["max_value"]
            lo = None if lo is None or lo != lo else lo
            hi = None if hi is None or hi != hi else hi
            prev = rule["bounds"].get(r["column_name"])
            if prev is not None:
                # Two bounds on one column both have to hold: keep the tighter.
                plo, phi = prev
                lo = plo if lo is None else (lo if plo is None else max(lo, plo))
                hi = phi if hi is None else (hi if phi is None else min(hi, phi))
            rule["bounds"][r["column_name"]] = (lo, hi)
    out: dict[str, list[Rule]] = {}
    for name, rules in grouped.items():
        out[name] = [Rule(v["code"], v["name"], dict(v["bounds"])) for _, v in sorted(rules.items())]
    return out


def label_by_rule_sets(samples: DataFrame, rule_sets: dict[str, list[Rule]]) -> DataFrame:
    """(rule_set, sample_id, class_code, class_name) under every rule set.

    Each rule set becomes one ``when`` chain picking the first rule that
    holds; the sets are stacked with an explode, so the samples are read
    once.  When no rule holds, class_code and class_name are null.
    """
    per_set = []
    for name in sorted(rule_sets):
        rules = rule_sets[name]
        first = None
        for i, rule in enumerate(rules):
            cond = rule_holds(rule)
            first = F.when(cond, F.lit(i + 1)) if first is None else first.when(cond, F.lit(i + 1))
        codes = F.array(*[F.lit(r.class_code) for r in rules])
        names = F.array(*[F.lit(r.class_name) for r in rules])
        per_set.append(F.struct(
            F.lit(name).alias("rule_set"),
            F.element_at(codes, first).cast("int").alias("class_code"),
            F.element_at(names, first).alias("class_name"),
        ))
    if not per_set:
        return samples.sparkSession.createDataFrame(
            [], "rule_set string, sample_id bigint, class_code int, class_name string")
    return samples.select(presets.SAMPLE_KEY, F.explode(F.array(*per_set)).alias("r")).select(
        "r.rule_set", presets.SAMPLE_KEY, "r.class_code", "r.class_name")


__all__ = [
    "parse_readings", "with_label", "label_samples", "rule_pass_flags", "label_input_problems",
    "profile_text_columns", "token_census", "clean_samples", "compile_rule_sets", "label_by_rule_sets",
    "nan_to_null", "parse_reading",
]


def label_input_coverage(samples: DataFrame, inputs: Sequence[str] = presets.LABEL_INPUTS,
                         key: str = "station_code") -> DataFrame:
    """Per station: samples, and for each label input the share missing or unreadable.

    One aggregate with map-side combining, so a station holding most of the
    samples costs no more than any other.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.avg(reading(c).isNull().cast("double")).alias(f"missing_{c}") for c in inputs]
    aggs += [F.avg(F.exists(F.array(*[reading(c).isNull() for c in inputs]), lambda x: x).cast("double"))
             .alias("share_unlabellable")]
    return samples.groupBy(key).agg(*aggs)
