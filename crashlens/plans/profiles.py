"""One wide row per crash: the current report with vehicle, person and charge totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import upper_trim, whole_number
from crashlens.operators.rows import distinct_units
from crashlens.operators.versions import latest_reports


def crash_profiles(crashes: DataFrame, units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """``CRASH_ID, CRASH_TS, county, reported_deaths, unit_count, person_count, charge_count,
    unit_deaths`` for every reported crash; counts are 0 when a crash has no such rows.

    Every side is reduced to one row per crash before the joins, and all of them are hash
    partitioned on ``CRASH_ID``, so the joins reuse that partitioning.
    """
    current = latest_reports(
        crashes.select("CRASH_ID", "RPT_VERSION", "CRASH_TS", "CNTY_NAME", "DEATH_CNT"),
        ["CRASH_TS", "CNTY_NAME", "DEATH_CNT"],
    ).select(
        "CRASH_ID", "CRASH_TS", upper_trim("CNTY_NAME").alias("county"), whole_number("DEATH_CNT").alias("reported_deaths")
    )
    unit_totals = distinct_units(units, "DEATH_CNT").groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("unit_count"), F.sum(whole_number("DEATH_CNT")).alias("unit_deaths")
    )
    person_totals = persons.groupBy("CRASH_ID").agg(F.count_distinct("UNIT_NBR", "PRSN_NBR").alias("person_count"))
    charge_totals = charges.distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("charge_count"))
    joined = (
        current.join(unit_totals, "CRASH_ID", "left")
        .join(person_totals, "CRASH_ID", "left")
        .join(charge_totals, "CRASH_ID", "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "CRASH_ID",
        "CRASH_TS",
        "county",
        "reported_deaths",
        F.coalesce("unit_count", zero).alias("unit_count"),
        F.coalesce("person_count", zero).alias("person_count"),
        F.coalesce("charge_count", zero).alias("charge_count"),
        F.coalesce("unit_deaths", zero).cast("bigint").alias("unit_deaths"),
    )


# Reference SQL (DuckDB dialect, tables as views under their own names); the tests compare
# the Spark plan above with it.
CRASH_PROFILE_TABLE_SQL = r"""
WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1),
u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS n,
             sum(TRY_CAST(NULLIF(regexp_extract(DEATH_CNT, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT)) AS d
      FROM (SELECT DISTINCT * FROM units) GROUP BY 1),
p AS (SELECT CRASH_ID, count(DISTINCT (UNIT_NBR, PRSN_NBR)) AS n FROM primary_person GROUP BY 1),
c AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM charges) GROUP BY 1)
SELECT cur.CRASH_ID, cur.CRASH_TS, upper(regexp_replace(cur.CNTY_NAME, '^\s+|\s+$', '', 'g')) AS county,
       TRY_CAST(NULLIF(regexp_extract(cur.DEATH_CNT, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS reported_deaths,
       coalesce(u.n, 0)::BIGINT AS unit_count, coalesce(p.n, 0)::BIGINT AS person_count,
       coalesce(c.n, 0)::BIGINT AS charge_count, coalesce(u.d, 0)::BIGINT AS unit_deaths
FROM cur LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID) LEFT JOIN c USING (CRASH_ID)
"""
