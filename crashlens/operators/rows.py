"""Distinct rows of the keyed crash tables, projected to the columns a question needs.

In ``units`` rows equal in ``(CRASH_ID, UNIT_NBR)`` are exact copies, and in
``primary_person`` rows equal in ``(CRASH_ID, UNIT_NBR, PRSN_NBR)`` are. So the distinct
rows of those tables correspond one to one to their distinct keys, and a question that
needs a few columns of the distinct rows can de-duplicate the key plus those columns: the
shuffle carries only the projected columns, and the de-duplication is a plain hash
aggregation on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")


def _project(df: DataFrame, key: tuple[str, ...], cols) -> DataFrame:
    extra = [c for c in cols if c not in key]
    return df.select(*key, *extra).distinct()


def distinct_units(units: DataFrame, *cols: str) -> DataFrame:
    """One row per distinct unit row, with the key and ``cols``."""
    return _project(units, UNIT_KEY, cols)


def distinct_persons(persons: DataFrame, *cols: str) -> DataFrame:
    """One row per distinct person row, with the key and ``cols``."""
    return _project(persons, PERSON_KEY, cols)
