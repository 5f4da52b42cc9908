"""Reading, labelling, features and exploration on small rows built here."""

from __future__ import annotations

import math

import pytest
from tributary.functions.readings import parse_reading
from tributary.operators import cleaning, explore, features

LABEL_CASES = [
    # ph_min, ph_max, do_min, bod_max, coliform_max, expected class
    (6.5, 8.5, "6", "2", "50", 2),
    (6.5, 8.5, "6", "2", "51", 1),
    (6.4, 8.5, "6", "2", "50", 1),
    (6.0, 9.0, "4", "3", "5000", 1),
    (6.0, 9.1, "4", "3", "5000", 0),
    (7.0, 8.0, "7", "BDL", "10", 2),
    (7.0, 8.0, "BDL", "1", "10", 0),
    (7.0, 8.0, "7", "1", "BDL", 0),
    (7.0, 8.0, "-", "1", "10", 0),
    (7.0, 8.0, "7", "1", None, 0),
    (7.0, 8.0, "NaN", "1", "10", 0),
    (7.0, float("nan"), "7", "1", "10", 0),
    (7.0, 8.0, " 7 ", "1", "1e1", 2),
]


def test_labels_follow_the_ordered_rules(spark):
    rows = [(i, *c[:5]) for i, c in enumerate(LABEL_CASES)]
    df = spark.createDataFrame(rows, "sample_id bigint, ph_min double, ph_max double, do_min string, "
                                     "bod_max string, total_coliform_max string")
    got = {r.sample_id: r.water_quality for r in cleaning.label_samples(df).collect()}
    assert [got[i] for i in range(len(LABEL_CASES))] == [c[5] for c in LABEL_CASES]
    flags = {r.sample_id: (r.meets_a, r.meets_c) for r in cleaning.rule_pass_flags(df).collect()}
    for i, c in enumerate(LABEL_CASES):
        a, cc = flags[i]
        assert a is not None and cc is not None
        assert (not a) or cc
        assert c[5] == (2 if a else 1 if cc else 0)


@pytest.mark.parametrize("text,want", [
    (" 5 ", 5.0), ("1e3", 1000.0), ("inf", math.inf), ("-Infinity", -math.inf), (".5", 0.5), ("5.", 5.0),
    ("1,000", None), ("1d", None), ("<2", None), ("NaN", None), ("", None), ("1.2.1", None), ("-", None),
    (None, None), ("BDL", None),
])
def test_number_rule(spark, text, want):
    got = spark.createDataFrame([(text,)], "v string").select(parse_reading("v").alias("x")).first().x
    assert got == want


def test_bdl_substitution_only_where_set(spark):
    df = spark.createDataFrame([(1, "BDL", "BDL", "BDL", "bdl")],
                               "sample_id bigint, do_min string, bod_max string, bod_min string, nitrate_max string")
    r = cleaning.parse_readings(df, ["do_min", "bod_max", "bod_min", "nitrate_max"]).first()
    assert (r.do_min, r.bod_max, r.bod_min, r.nitrate_max) == (0.15, 0.5, None, None)


def test_vocabulary_and_indicators(spark):
    fit = spark.createDataFrame([(1, "a", None), (2, "b", "x")], "sample_id bigint, water_body_type string, state_name string")
    vocab = features.fit_vocabulary(fit)
    got = [(r.feature_pos, r.feature) for r in vocab.orderBy("feature_pos").collect()]
    assert got[5:] == [(5, "water_body_type_a"), (6, "water_body_type_b"), (7, "state_name_x")]
    new = spark.createDataFrame([(10, "b", None), (11, "c", None), (12, None, None)],
                                "sample_id bigint, water_body_type string, state_name string")
    hot = {(r.sample_id, r.feature) for r in features.one_hot(new, vocab).collect()}
    assert hot == {(10, "water_body_type_b")}


def test_median_fills_with_the_middle_mean(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, None])], "sample_id bigint, temp_min double")
    med = features.medians_dict(features.feature_medians(df, ["temp_min"]))
    assert med == {"temp_min": 2.5}
    filled = {r.sample_id: r.temp_min for r in features.impute(df, med, ["temp_min"]).collect()}
    assert filled[4] == 2.5 and filled[0] == 1.0


def test_box_stats_whiskers_and_outliers(spark):
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0])],
                               "sample_id bigint, water_quality int, temp_max double")
    r = explore.box_stats(df).first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n_outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_class_distribution_fills_absent_classes(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "sample_id bigint, water_quality int")
    got = [(r.class_name, r.n_rows) for r in explore.class_distribution(df).orderBy("position").collect()]
    assert got == [("A", 0), ("C", 1), ("Other", 2)]


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, None)], "a double, b double")
    got = {(r.feature_x, r.feature_y): r.corr for r in explore.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "a double, b double")
    got = {(r.feature_x, r.feature_y): r.corr for r in explore.correlation_matrix(const, ["a", "b"]).collect()}
    assert got[("a", "b")] is None


def test_null_category_decodes_to_the_first_value(spark):
    df = spark.createDataFrame([(1, "b", 2), (2, None, 0), (3, " a", 1)],
                               "sample_id bigint, water_body_type string, water_quality int")
    got = {r.water_body_type: (r.n_a, r.n_c, r.n_other) for r in explore.class_crosstab(df).collect()}
    assert got == {" a": (0, 1, 1), "b": (1, 0, 0)}


def test_rule_table_compiles_in_order(spark):
    rows = [
        {"rule_set": "s", "rule_order": 2, "class_code": 0, "class_name": "No", "column_name": None,
         "min_value": None, "max_value": None},
        {"rule_set": "s", "rule_order": 1, "class_code": 1, "class_name": "Yes", "column_name": "ph_min",
         "min_value": 6.0, "max_value": float("nan")},
    ]
    sets = cleaning.compile_rule_sets(rows)
    df = spark.createDataFrame([(1, 7.0), (2, 5.0), (3, None)], "sample_id bigint, ph_min double")
    got = {r.sample_id: (r.class_code, r.class_name) for r in cleaning.label_by_rule_sets(df, sets).collect()}
    assert got == {1: (1, "Yes"), 2: (0, "No"), 3: (0, "No")}
