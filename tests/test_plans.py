"""Physical plans: no Cartesian products or Python in the fixed questions, pruned scans."""

from __future__ import annotations

import pytest

from crashlens import jobs
from crashlens.plans.fixed_questions import QUESTIONS
from crashlens.plans.places import secondary_crashes
from crashlens.sources.county_packs import county_data_packs
from crashlens.sources.linked_store import linked_crash_store
from crashlens.sources.tables import ALL_TABLES, CrashTables
from tests.tables import table
from tests.test_case_work import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUESTIONS)
def test_fixed_questions_stay_in_the_jvm(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonEval" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_text(jobs.two_wheeler_units(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<VEH_BODY_STYL_ID:string>" in plan


def test_top_lists_are_broadcast(spark, data_root):
    plan = plan_text(jobs.speeding_makes(spark, str(data_root / "sf0.001")))
    assert "BroadcastExchange" in plan


WRITING_OR_ITERATIVE = {
    "fixed_questions_batch", "dedupe_repeated_rows", "quarantine_bad_counts", "crash_profile_table",
    "ambulance_post_sites", "county_data_packs", "crash_report_history", "crash_case_files", "linked_crash_store", "public_person_release",
    "shared_vin_crash_components", "crash_hotspot_clusters", "fatality_risk_model", "injury_severity_model",
}
# Levels of a county's months are found by dynamic programming in a pandas function.
# Charge text needs Unicode NFKC, which runs as an Arrow-batched pandas UDF.
PYTHON_ALLOWED = {"charge_category_counts", "charge_text_frequency", "approx_top_charge_texts", "top_charges_by_county", "county_level_shifts"}


def _job_names():
    import inspect

    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITING_OR_ITERATIVE
    )


@pytest.mark.parametrize("name", _job_names())
def test_no_cartesian_plans_and_python_only_where_needed(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_the_ten_answers_share_their_scans(spark, data_root, monkeypatch):
    """Counts the scans of the stored tallies and of the answers taken from them."""
    from crashlens.plans import fixed_questions as fq
    from crashlens.sources.tables import CrashTables

    frame = type(spark.range(0))
    plans, store = [], frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a, **k: plans.append(plan_text(df)) or store(df, *a, **k))
    answers = fq.all_answers(CrashTables(spark, str(data_root / "sf0.001")))
    text = "".join([*plans, *map(plan_text, answers.values())])
    scans = [line for line in text.splitlines() if "FileScan" in line]
    assert sum("/primary_person.parquet" in line for line in scans) == 3
    assert sum("/units.parquet" in line for line in scans) == 5


@pytest.fixture()
def small_files(spark, scratch):
    """All crash tables with a made-up row each, in files so small that Spark would broadcast any of them."""
    for name in ALL_TABLES:
        rows = [{"CRASH_ID": 1}]
        crashes = reports(spark, rows).selectExpr("*", "CRASH_TS as SUBMIT_TS")
        (crashes if name == "crashes" else table(spark, name, rows)).write.parquet(f"{scratch}/{name}.parquet")
    return CrashTables(spark, scratch)


# Small files can hold many rows, so their size must not have a whole table sent to every machine.
def test_crashes_meet_earlier_ones_without_a_broadcast(small_files):
    assert "BroadcastExchange" not in plan_text(secondary_crashes(small_files.crashes))


def test_rows_meet_their_parents_without_a_broadcast(spark, small_files, scratch, monkeypatch):
    frame = type(spark.range(0))
    plans, store = [], frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a, **k: plans.append(plan_text(df)) or store(df, *a, **k))
    linked_crash_store(small_files, f"{scratch}/store")
    assert len(plans) == 7 and "BroadcastExchange" not in "".join(plans)


def test_rows_of_county_packs_are_not_sorted_to_find_their_county(spark, small_files, scratch, monkeypatch):
    frame = type(spark.range(0))
    plans, deal = [], frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda df, *a: plans.append(plan_text(df)) or deal(df, *a))
    county_data_packs({name: small_files[name] for name in ALL_TABLES}, f"{scratch}/out")
    assert len(plans) == 7 and all("ShuffledHashJoin" in p and "SortMergeJoin" not in p and "BroadcastExchange" not in p for p in plans)
