"""Loading inputs by header name, CSV edge cases and the extract round trip (rows made up)."""

from __future__ import annotations

import os

import pytest

from crashlens.plans.report import run_fixed_questions
from crashlens.sources.tables import BATCH_INPUTS, InputError, read_inputs, read_table, table_row_counts
from tests.tables import table


def write_text(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_fields_stay_text(spark, scratch):
    path = write_text(f"{scratch}/units.csv", 'CRASH_ID,VEH_MAKE_ID,DEATH_CNT\n01,"X, Y",NA\n02,,1\n03\n04,A,2,EXTRA\n')
    rows = [tuple(r) for r in read_table(spark, path, "csv").orderBy("CRASH_ID").collect()]
    assert rows == [("01", "X, Y", "NA"), ("02", None, "1"), ("03", None, None), ("04", "A", "2")]


def test_missing_file_and_missing_column_are_errors(spark, scratch):
    with pytest.raises(InputError, match="units"):
        read_table(spark, f"{scratch}/absent.csv", "csv", "units")
    path = write_text(f"{scratch}/charges.csv", "CRASH_ID,CITATION_NBR\n1,C1\n")
    with pytest.raises(InputError, match="CHARGE"):
        read_table(spark, path, "csv", "charges", ("CRASH_ID", "CHARGE"))
    with pytest.raises(InputError, match="damages"):
        read_inputs(spark, {"units": path}, "csv", names=("units", "damages"), required={})


def test_columns_bind_by_name(spark, scratch):
    a = write_text(f"{scratch}/a.csv", "CRASH_ID,CHARGE\n1,SPEEDING\n")
    b = write_text(f"{scratch}/b.csv", "CHARGE,CRASH_ID\nSPEEDING,1\n")
    ra = read_table(spark, a, "csv").select("CRASH_ID", "CHARGE").collect()
    rb = read_table(spark, b, "csv").select("CRASH_ID", "CHARGE").collect()
    assert ra == rb


def test_row_counts_keep_repeats(spark):
    t = {"damages": table(spark, "damages", [{"CRASH_ID": 1, "DAMAGED_PROPERTY": "NONE"}] * 3)}
    assert [tuple(r) for r in table_row_counts(t).collect()] == [("damages", 3)]


def test_batch_writes_every_answer_and_reruns_identically(spark, data_root, scratch):
    folder = data_root / "sf0.001"
    paths = {n: str(folder / f"{n}.parquet") for n in BATCH_INPUTS}
    first = sorted(tuple(r) for r in run_fixed_questions(spark, paths, f"{scratch}/out").collect())
    again = sorted(tuple(r) for r in run_fixed_questions(spark, paths, f"{scratch}/out").collect())
    assert first == again and len(first) == 10
    for name, n in first:
        assert spark.read.parquet(f"{scratch}/out/{name}").count() == n


def test_batch_fails_before_writing_when_an_input_is_missing(spark, data_root, scratch):
    folder = data_root / "sf0.001"
    paths = {n: str(folder / f"{n}.parquet") for n in BATCH_INPUTS}
    paths["restrictions"] = f"{scratch}/nowhere.parquet"
    with pytest.raises(InputError, match="restrictions"):
        run_fixed_questions(spark, paths, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_quoted_empty_text_reads_as_null(spark, scratch):
    # In these extracts NULL is an empty field; Spark's CSV reader also maps a quoted empty
    # value to NULL, so empty text cannot be told apart from NULL in this format.
    path = write_text(f"{scratch}/t.csv", 'CRASH_ID,CHARGE\n1,\n2,""\n3," "\n')
    rows = [tuple(r) for r in read_table(spark, path, "csv").orderBy("CRASH_ID").collect()]
    assert rows == [("1", None), ("2", None), ("3", " ")]


def test_command_line_batch_and_query(spark, data_root, scratch, capsys):
    from crashlens.__main__ import main

    assert main(["batch", "--inputs", str(data_root / "sf0.001"), "--output", f"{scratch}/answers"]) == 0
    assert spark.read.parquet(f"{scratch}/answers/speeding_makes").count() == 5
    assert main(["query", "two_wheeler_units", "--inputs", str(data_root / "sf0.001")]) == 0
    assert "unit_count" in capsys.readouterr().out


def test_quarantine_split_writes_typed_and_flagged_rows(spark, scratch):
    from crashlens.plans.quality import quarantine_bad_counts

    # Made-up count texts: readable, padded, unreadable, NULL and empty.
    rows = [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "DEATH_CNT": "1", "TOT_INJRY_CNT": " 2"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "DEATH_CNT": None, "TOT_INJRY_CNT": "0"},
        {"CRASH_ID": 1, "UNIT_NBR": 3, "DEATH_CNT": "NA", "TOT_INJRY_CNT": "1.0"},
        {"CRASH_ID": 1, "UNIT_NBR": 4, "DEATH_CNT": "0", "TOT_INJRY_CNT": ""},
        {"CRASH_ID": 1, "UNIT_NBR": 4, "DEATH_CNT": "0", "TOT_INJRY_CNT": ""},
    ]
    units = table(spark, "units", rows)
    report = quarantine_bad_counts(spark, {"units": units}, f"{scratch}/q").collect()
    assert [tuple(r) for r in report] == [("units", 5, 2, 3)]
    clean = spark.read.parquet(f"{scratch}/q/units/clean")
    assert dict(clean.dtypes)["DEATH_CNT"] == "bigint"
    assert sorted((r["UNIT_NBR"], r["DEATH_CNT"], r["TOT_INJRY_CNT"]) for r in clean.collect()) == [(1, 1, 2), (2, None, 0)]
    bad = spark.read.parquet(f"{scratch}/q/units/quarantine")
    got = sorted((r["UNIT_NBR"], r["DEATH_CNT"], tuple(r["failing_columns"])) for r in bad.collect())
    assert got == [(3, "NA", ("DEATH_CNT", "TOT_INJRY_CNT")), (4, "0", ("TOT_INJRY_CNT",)), (4, "0", ("TOT_INJRY_CNT",))]


def test_dedupe_treats_nulls_as_equal_and_keeps_case(spark, scratch):
    from crashlens.plans.quality import dedupe_repeated_rows

    # Made-up rows: exact repeats with NULLs, and near-repeats differing in case or spacing.
    d = table(spark, "damages", [
        {"CRASH_ID": 1, "DAMAGED_PROPERTY": None},
        {"CRASH_ID": 1, "DAMAGED_PROPERTY": None},
        {"CRASH_ID": 1, "DAMAGED_PROPERTY": "NONE"},
        {"CRASH_ID": 1, "DAMAGED_PROPERTY": "none"},
        {"CRASH_ID": 1, "DAMAGED_PROPERTY": "NONE "},
        {"CRASH_ID": 1, "DAMAGED_PROPERTY": "NONE"},
    ])
    report = [tuple(r) for r in dedupe_repeated_rows(spark, {"damages": d}, f"{scratch}/d").collect()]
    assert report == [("damages", 6, 4, 2)]
    assert spark.read.parquet(f"{scratch}/d/damages").count() == 4


def test_a_column_removed_between_two_reads_is_missed(spark, scratch):
    path = f"{scratch}/charges"
    spark.sql("SELECT 1L AS CRASH_ID, 'SPEEDING' AS CHARGE").write.parquet(path)
    read_table(spark, path, required=["CHARGE"])
    spark.sql("SELECT 1L AS CRASH_ID").write.mode("overwrite").parquet(path)
    with pytest.raises(InputError, match="CHARGE"):
        read_table(spark, path, required=["CHARGE"])
