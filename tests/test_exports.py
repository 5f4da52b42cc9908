"""The export scanner against Python's csv module on the same lines."""

from __future__ import annotations

import csv
import os

import pandas as pd
import pytest

from tests.compare import assert_same_rows, duck
from tributary import presets
from tributary.plans import sample_jobs
from tributary.plans.sqlparts import cleaned_cte, number_sql
from tributary.sources.exports import scan_exports


def _python_scan(lines: pd.DataFrame):
    rows, bad = {}, set()
    for fid, g in lines.groupby("file_id"):
        g = g.sort_values("line_no")
        text = {r.line_no: (r.line[:-1] if r.line.endswith("\r") else r.line) for r in g.itertuples()}
        if 1 not in text:
            continue
        header_text = text[1].lstrip("﻿") if text[1].startswith("﻿") else text[1]
        header = next(csv.reader([header_text]))
        for no, t in text.items():
            if no == 1 or t == "" or t == header_text:
                continue
            fields = next(csv.reader([t]))
            if len(fields) != len(header):
                bad.add((fid, no))
                continue
            out = {}
            for col, names in presets.EXPORT_HEADERS.items():
                v = None
                for name in names:
                    if name in header:
                        v = fields[header.index(name)]
                        break
                out[col] = None if v in presets.CSV_NULL_TOKENS else v
            rows[(fid, no)] = out
    return rows, bad


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_scan_matches_csv_module(spark, request, folder):
    base = request.getfixturevalue(folder)
    path = os.path.join(base, "upload_lines.parquet")
    lines = pd.read_parquet(path)
    want_rows, want_bad = _python_scan(lines)
    got_rows, got_bad = scan_exports(spark.read.parquet(path))
    got = {(r.file_id, r.line_no): r.asDict() for r in got_rows.collect()}
    assert set(got) == set(want_rows)
    for k, v in want_rows.items():
        g = got[k]
        assert {c: g[c] for c in v} == v, k
    assert {(r.file_id, r.line_no) for r in got_bad.collect()} == want_bad


def test_files_on_disk(spark, scratch, tmp_path):
    from tributary.sources.exports import lines_from_files

    # Made-up exports for the test: two files, different column orders, a BOM,
    # a carriage return, a quoted comma, a short line and a repeated header.
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text(
        "﻿STN code,Monitoring Location,Dissolved - Min\r\n"
        '11,"NEAR BRIDGE, EAST",BDL\r\n'
        "12,POND\r\n"
        "STN code,Monitoring Location,Dissolved - Min\r\n"
        "13,LAKE,NA\r\n", encoding="utf-8")
    (folder / "b.CSV").write_text("Dissolved - Min,STN code\n 6.5 ,21\n", encoding="utf-8")
    rows, bad = scan_exports(lines_from_files(spark, str(folder)))
    got = sorted((r.station_code, r.monitoring_location, r.do_min) for r in rows.collect())
    assert got == [("11", "NEAR BRIDGE, EAST", "BDL"), ("13", "LAKE", None), ("21", None, " 6.5 ")]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(3, "too few fields")]
    with pytest.raises(FileNotFoundError):
        lines_from_files(spark, str(folder / "missing"))


def test_one_trailing_carriage_return_is_removed(spark):
    from pyspark.sql import functions as F

    from tributary.sources.exports import _clean_line

    rows = spark.createDataFrame([("a\r\r",), ("b\r",), ("c",)], "line string").select(_clean_line(F.col("line")).alias("line"))
    assert [r["line"] for r in rows.collect()] == ["a\r", "b", "c"]


def test_fields_split_like_the_csv_module(spark):
    from tributary.sources.exports import split_fields

    # Made-up lines; at the end, an unclosed quote takes in the rest of the line.
    lines = ["a,b", ",", "", ",a,,", '"x,y",z', '"say ""hi"", twice",1', "a" * 50_000 + ",b", '"' + "c," * 20_000 + '",d']
    got = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    fields = {r.i: r.f for r in got.select("i", split_fields(got.line).alias("f")).collect()}
    assert fields == {i: next(csv.reader([t])) or [""] for i, t in enumerate(lines)}
    unclosed = spark.createDataFrame([('a,"b,c',)], "line string")
    assert unclosed.select(split_fields(unclosed.line)).first()[0] == ["a", '"b,c']


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_ingested_rows_are_cleaned_and_labelled(spark, request, folder, scratch, tmp_path):
    base = request.getfixturevalue(folder)
    rows, bad = _python_scan(pd.read_parquet(os.path.join(base, "upload_lines.parquet")))
    table = pd.DataFrame([{"file_id": f, "line_no": n, **row} for (f, n), row in rows.items()])
    table.astype({c: "string" for c in presets.EXPORT_HEADERS}).to_parquet(tmp_path / "rows.parquet")
    numbers = ", ".join(f"{number_sql(c)} AS {c}" for c in presets.EXPORT_HEADERS if c[:4] in ("temp", "ph_m"))
    expected = duck(f"WITH cur AS (SELECT *, 0 AS sample_id FROM (SELECT * REPLACE ({numbers}) FROM '{tmp_path}/rows.parquet')), "
                    f"{cleaned_cte().replace('SELECT sample_id', 'SELECT file_id, line_no')} SELECT * FROM cleaned", base)
    assert_same_rows(sample_jobs.ingest_sample_exports(spark, base, scratch), expected, ["file_id", "line_no"])
    assert {(r.file_id, r.line_no) for r in sample_jobs.quarantined_lines(spark, scratch).collect()} == bad


def test_a_file_loaded_again_replaces_its_rows(spark, scratch):
    # Made-up exports: file 1 is loaded again with one line fewer and a malformed one.
    def load(*lines):
        return sample_jobs.load_exports(spark.createDataFrame(lines, "file_id bigint, line_no int, line string"), scratch)

    load((1, 1, "Dissolved - Min,pH - Min"), (1, 2, "BDL,7"), (1, 3, "6,1d"))
    load((2, 1, "pH - Min,Dissolved - Min"), (2, 2, "7.5,9"))
    for _ in range(2):
        got = load((1, 1, "Dissolved - Min,pH - Min"), (1, 2, "5,BDL"), (1, 3, "6"))
        assert sorted((r.file_id, r.line_no, r.do_min, r.ph_min, r.water_quality) for r in got.collect()) == [
            (1, 2, 5.0, None, 0), (2, 2, 9.0, 7.5, 0)]
        assert [tuple(r) for r in sample_jobs.quarantined_lines(spark, scratch).collect()] == [(1, 3, "too few fields")]
    load((1, 1, "Dissolved - Min"))
    assert sample_jobs.quarantined_lines(spark, scratch).count() == 0
