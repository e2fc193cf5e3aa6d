"""Documents, patterns, profiles, stores and releases on hand-made rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from crashlens.plans.case_files import crash_case_files
from crashlens.plans.columns import raw_column_profile
from crashlens.plans.patterns import fatal_crash_patterns
from crashlens.plans.places import secondary_crashes
from crashlens.plans.release import public_person_release
from crashlens.sources.linked_store import PARENTS, linked_crash_store
from tests.tables import table

REPORT = (
    "CRASH_ID bigint, RPT_VERSION int, CRASH_TS timestamp_ntz, CNTY_NAME string, CRASH_SEV_ID string, CRASH_SPEED_LIMIT string, "
    "WTHR_COND_ID string, LIGHT_COND_ID string, LATITUDE double, LONGITUDE double, TOT_INJRY_CNT string, DEATH_CNT string"
)


def reports(spark, rows: list[dict]):
    names = [c.split()[0] for c in REPORT.split(", ")]
    base = {"RPT_VERSION": 1, "CRASH_TS": datetime.datetime(2022, 5, 1, 12), "CNTY_NAME": "ADA"}
    return spark.createDataFrame([tuple((base | r).get(n) for n in names) for r in rows], REPORT)


def test_case_files_list_what_only_child_tables_name(spark):
    crashes = reports(spark, [{"CRASH_ID": 1}, {"CRASH_ID": 1, "RPT_VERSION": 2, "CNTY_NAME": " Bo "}, {"CRASH_ID": 2}])
    units = table(spark, "units", [{"CRASH_ID": 1, "UNIT_NBR": 2, "VIN": "V2"}] * 2 + [{"CRASH_ID": 9, "UNIT_NBR": 1}])
    persons = table(spark, "primary_person", [{"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "PRSN_TYPE_ID": "DRIVER"}])
    charge = {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 3}
    charges = table(spark, "charges", [
        charge | {"CHARGE": "b", "CITATION_NBR": "1"}, charge | {"CHARGE": "b", "CITATION_NBR": "2"}, charge | {"CHARGE": "B"}, charge | {"CHARGE": "B"}, charge,
    ])
    damages = table(spark, "damages", [{"CRASH_ID": 1, "DAMAGED_PROPERTY": p} for p in ("SIGN", "FENCE", "SIGN", None)])
    one, two = crash_case_files(crashes, units, persons, charges, damages).orderBy("CRASH_ID").collect()
    assert (one["CNTY_NAME"], one["damaged_property"]) == (" Bo ", ["FENCE", "SIGN"])
    assert one["units"] == [
        (1, None, None, None, [(3, None, None, ["B", "b", "b"])]),
        (2, "V2", None, None, [(1, "DRIVER", None, [])]),
    ]
    assert (two["damaged_property"], two["units"]) == ([], [])


def test_a_pile_up_is_complete(spark):
    people = spark.range(5000).select(F.lit(1).alias("CRASH_ID"), (F.col("id") % 50).alias("UNIT_NBR"), F.expr("id div 50").alias("PRSN_NBR"))
    people = people.selectExpr("CAST(CRASH_ID AS BIGINT) CRASH_ID", "UNIT_NBR", "PRSN_NBR", "'P' PRSN_TYPE_ID", "'X' PRSN_INJRY_SEV_ID")
    none = [table(spark, name, []) for name in ("units", "charges", "damages")]
    (row,) = crash_case_files(reports(spark, [{"CRASH_ID": 1}]), none[0], people, none[1], none[2]).collect()
    assert [(u["UNIT_NBR"], len(u["persons"])) for u in row["units"]] == [(i, 100) for i in range(50)]


def test_patterns_like_every_subset_counted(spark):
    values = {"WTHR_COND_ID": ["CLEAR", "RAIN", "NA"], "LIGHT_COND_ID": ["DARK", "DAYLIGHT", None], "CRASH_SPEED_LIMIT": ["30", "-1"]}
    rows = [{"CRASH_ID": i, "CRASH_SEV_ID": "FATAL" if i % 7 == 0 else "OTHER"} | {k: v[i * 5 % 11 % len(v)] for k, v in values.items()} for i in range(60)]
    parts = [{"CRASH_ID": i % 40, "UNIT_NBR": i, "VEH_BODY_STYL_ID": ["VAN", "BUS", "NONE"][i % 3], "CONTRIB_FACTR_1_ID": "ICE" if i % 4 else "VAN"} for i in range(90)]
    sets = {r["CRASH_ID"]: {f"{n}={r[c]}" for n, c in (("weather", "WTHR_COND_ID"), ("light", "LIGHT_COND_ID"), ("limit", "CRASH_SPEED_LIMIT"))} for r in rows}
    for p in parts:
        sets[p["CRASH_ID"]] |= {f"style={p['VEH_BODY_STYL_ID']}", f"factor={p['CONTRIB_FACTR_1_ID']}"}
    seen, deadly = Counter(), Counter()
    for i, conditions in sets.items():
        known = sorted(c for c in conditions if c.split("=")[1] not in ("NA", "None", "-1", "NONE"))
        for size in range(1, len(known) + 1):
            for pattern in combinations(known, size):
                seen[pattern] += 1
                deadly[pattern] += i % 7 == 0
    share = sum(i % 7 == 0 for i in sets) / 60
    found = fatal_crash_patterns(reports(spark, rows), table(spark, "units", parts), least_share=0.1)
    want = {p: (n, deadly[p], round(deadly[p] / n / share, 9)) for p, n in seen.items() if n >= 6}
    assert {tuple(r[0]): (r[1], r[2], round(r[3], 9)) for r in found.collect()} == want and len(max(want, key=len)) > 3


def test_patterns_without_fatal_crashes_or_rows(spark):
    none = table(spark, "units", [])
    (row,) = fatal_crash_patterns(reports(spark, [{"CRASH_ID": 1, "WTHR_COND_ID": "RAIN"}]), none).collect()
    assert tuple(row) == (["weather=RAIN"], 1, 0, None)
    assert fatal_crash_patterns(reports(spark, []), none).count() == 0


def test_column_profile_counts_exactly(spark):
    rows = [("b", 1, -0.0), ("B", 1, 0.0), ("", None, 1.5), ("b", 2, None), ("B", 2, 0.0), (None, 2, 0.0)]
    first = spark.createDataFrame(rows, "`a.b` string, column int, value double")
    got = {(r[0], r[1]): tuple(r)[2:] for r in raw_column_profile({"t": first, "none": first.limit(0)}).collect()}
    assert got == {
        ("t", "a.b"): (6, 1, 3, "B", 2), ("t", "column"): (6, 1, 2, None, None), ("t", "value"): (6, 1, 2, None, None),
        ("none", "a.b"): (0, 0, 0, None, None), ("none", "column"): (0, 0, 0, None, None), ("none", "value"): (0, 0, 0, None, None),
    }


def test_rejecting_a_unit_rejects_what_hangs_on_it(spark, scratch):
    person = {"UNIT_NBR": 1, "PRSN_NBR": 1}
    tables = {"crashes": reports(spark, [{"CRASH_ID": 1, "DEATH_CNT": " 2 "}, {"CRASH_ID": 1, "RPT_VERSION": 2, "DEATH_CNT": "1.0"}])}
    tables["units"] = table(spark, "units", [{"CRASH_ID": i, "UNIT_NBR": 1, "DEATH_CNT": "NA"} for i in (1, 1, 7)])
    tables["primary_person"] = table(spark, "primary_person", [{"CRASH_ID": i} | person for i in (1, 7)])
    tables["charges"] = table(spark, "charges", [{"CRASH_ID": i, "CHARGE": "X"} | person for i in (1, 7, 7)] + [{"CRASH_ID": 1}])
    for name in ("damages", "endorsements", "restrictions"):
        tables[name] = table(spark, name, [{"CRASH_ID": 7}])
    for _ in range(2):  # the second run replaces the store
        rows = linked_crash_store(tables, scratch).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {
        "crashes": (2, 0, 0, 2, 1), "units": (3, 1, 1, 1, 1), "primary_person": (2, 0, 1, 1, 0), "charges": (4, 1, 2, 1, 0),
        "damages": (1, 0, 1, 0, 0), "endorsements": (1, 0, 1, 0, 0), "restrictions": (1, 0, 1, 0, 0),
    }
    stored = {name: spark.read.parquet(f"{scratch}/{name}") for name in PARENTS}
    assert {r["DEATH_CNT"] for r in stored["crashes"].collect()} == {2, None}
    assert [r["CRASH_ID"] for r in stored["charges"].collect()] == [1]
    assert spark.read.parquet(f"{scratch}/rejected/units").collect()[0]["DEATH_CNT"] == "NA"


@pytest.mark.parametrize("least", [2, 5])
def test_released_combinations_are_shared(spark, data_root, least):
    read = lambda name: spark.read.parquet(str(data_root / "sf0.001" / f"{name}.parquet"))
    found = public_person_release(read("primary_person"), read("crashes"), least).toPandas()
    assert len(found) == read("primary_person").distinct().count()
    groups = found.groupby(["crash_year", "county", "age_band", "gender", "ethnicity"], dropna=False).size()
    shown = [n for values, n in groups.items() if any(v == v and v is not None for v in values)]
    assert shown and min(shown) >= least and found["county"].notna().any()


def test_secondary_crashes_across_cells_poles_and_the_date_line(spark):
    noon = datetime.datetime(2022, 3, 13, 1, 30)  # clocks go forward at 2 in some zones
    places = [(30.0, -97.0), (30.02, -97.0), (30.0, 179.99), (30.0, -179.99), (89.99, 0.0), (89.99, 180.0), (0.0, 0.0), (None, 1.0), (float("nan"), 1.0)]
    rows = [{"CRASH_ID": 10 * i + k, "LATITUDE": lat, "LONGITUDE": lon, "CRASH_TS": noon + datetime.timedelta(minutes=m)}
            for i, (lat, lon) in enumerate(places) for k, m in enumerate((i * 3, 121 + i * 3))]
    got = {r[0]: tuple(r)[1:3] for r in secondary_crashes(reports(spark, rows)).collect()}
    assert got == {10: (0, 3), 1: (10, 118), 11: (1, 3), 30: (20, 3), 21: (30, 118), 31: (21, 3), 50: (40, 3), 41: (50, 118), 51: (41, 3)}
