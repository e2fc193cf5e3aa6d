"""Crash networks linked through vehicles that appear in more than one crash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import bipartite_components
from crashlens.plans.vehicles import vin_crashes


def shared_vin_crash_components(units: DataFrame, min_crashes: int = 2) -> DataFrame:
    """``CRASH_ID, component_id, component_size`` for crashes linked through a shared VIN.

    VINs are cleaned (trimmed, upper-cased; placeholders and empties dropped). Only VINs
    seen in at least ``min_crashes`` crashes can link anything, so the graph keeps just
    those; every crash left belongs to a component of at least two crashes.
    """
    pairs = vin_crashes(units)
    shared = pairs.groupBy("vin").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_crashes).select("vin")
    edges = pairs.join(shared, "vin", "left_semi")
    return bipartite_components(edges, "vin", "CRASH_ID")


# Reference SQL (DuckDB dialect, tables as views under their own names): the transitive
# closure of the crash-to-crash links, fine for small test tables.
SHARED_VIN_CRASH_COMPONENTS_SQL = r"""
WITH RECURSIVE e AS (
  SELECT DISTINCT upper(trim(VIN)) AS vin, CRASH_ID FROM units
  WHERE VIN IS NOT NULL AND upper(trim(VIN)) <> '' AND NOT regexp_matches(upper(trim(VIN)), '^0+$')),
links AS (SELECT DISTINCT a.CRASH_ID AS x, b.CRASH_ID AS y FROM e a JOIN e b USING (vin)),
reach(x, y) AS (SELECT x, y FROM links UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x)
SELECT x AS CRASH_ID, min(y) AS component_id, count(DISTINCT y)::BIGINT AS component_size
FROM reach GROUP BY x HAVING count(DISTINCT y) >= 2
"""
