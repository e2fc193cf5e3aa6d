"""Every query with a fixed answer equals its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from crashlens import jobs
from crashlens.plans import (
    counties,
    crash_reports,
    drivers,
    fixed_questions,
    free_text,
    licences,
    networks,
    persons,
    places,
    profiles,
    quality,
    release,
    report,
    vehicles,
)
from crashlens.sources import linked_store, tables
from tests.conftest import assert_same, duckdb_rows

JOB_NAMES = {"analysis_report": "analysis_report_job"}


def _reference_sql() -> dict[str, str]:
    out = {}
    modules = (
        counties, crash_reports, drivers, fixed_questions, free_text, licences, linked_store, networks, persons, places, profiles, quality,
        release, report, tables, vehicles,
    )
    for mod in modules:
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[:-4].lower()] = value
    return out


REFERENCE = _reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, data_root, name, folder):
    path = data_root / folder
    if not path.exists():
        pytest.skip(f"no {folder} tables")
    job = getattr(jobs, JOB_NAMES.get(name, name))
    assert_same(job(spark, str(path)), duckdb_rows(path, REFERENCE[name]))
