"""Spells across the borders of time slices, and merged spellings, on made-up rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from tributary.operators.spellings import fold_spelling, merge_spellings
from tributary.operators.spells import class_spells


@pytest.mark.parametrize("slice_of", ["month", "day", "year"])
def test_a_spell_goes_on_across_slices(spark, slice_of):
    days = [(1, 31, 2), (2, 28, 0), (3, 1, 0), (3, 1, 0), (4, 1, 0), (4, 2, 1), (5, 1, 0), (5, 2, 2), (12, 31, 0)]
    rows = [(7, i, datetime(2022, m, d), q) for i, (m, d, q) in enumerate(days)] + [(8, 100, datetime(2022, 1, 1), 1), (9, 101, datetime(2022, 1, 1), 0)]
    frame = spark.createDataFrame(rows, "station_code long, sample_id long, sampled_at timestamp_ntz, water_quality int").repartition(4)
    got = {r["first_sample_id"]: tuple(r)[2:] for r in class_spells(frame, slice_of=slice_of).collect()}
    day = lambda m, d: datetime(2022, m, d)
    assert got == {1: (day(2, 28), day(4, 1), 4, day(4, 2)), 6: (day(5, 1), day(5, 1), 1, day(5, 2)),
                   8: (day(12, 31), day(12, 31), 1, None), 101: (day(1, 1), day(1, 1), 1, None)}


def test_spellings_that_differ_in_case_blanks_or_accents_merge(spark):
    counts = {"TAMIL NADU": 2, "TAMIL NĀDU": 3, " tamil  nādu ": 3, "TAMIL NADU": 1, "TAMILNADU": 1, "ﬁeld": 1, "FIELD": 1, "": 1, " ": 1}
    frame = spark.createDataFrame([(v, None) for v, n in counts.items() for _ in range(n)] + [(None, "x")], "state_name string, water_body_type string")
    got = {(r["column_name"], r["spelling"]): (r["merged_spelling"], r["n_rows"]) for r in merge_spellings(frame).collect()}
    tamil = " tamil  nādu "
    want = {v: tamil if fold_spelling(v) == "TAMIL NADU" else v for v in counts} | {"ﬁeld": "FIELD", " ": ""}
    assert got == {("state_name", v): (want[v], n) for v, n in counts.items()} | {("water_body_type", "x"): ("x", 1)}
