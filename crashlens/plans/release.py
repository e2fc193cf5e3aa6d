"""Person records for publication, in which nobody stands out by what describes them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.values import driving_age_band, upper_trim
from crashlens.operators.versions import latest_reports

DESCRIBING = ["crash_year", "county", "age_band", "gender", "ethnicity"]


def public_person_release(persons: DataFrame, crashes: DataFrame, least: int = 5) -> DataFrame:
    """``crash_year, county, age_band, gender, ethnicity, severity``: a row for each distinct person row.

    Where fewer than ``least`` rows share all describing values, the county goes. Where still
    fewer do, all of them go. The severity stays. Both steps work on one row per combination,
    and the persons then look up what theirs became, so no group of persons is gathered.
    """
    reports = latest_reports(crashes.select("CRASH_ID", "RPT_VERSION", "CRASH_TS", "CNTY_NAME"), ["CRASH_TS", "CNTY_NAME"])
    where = reports.select("CRASH_ID", F.year("CRASH_TS").alias("crash_year"), upper_trim("CNTY_NAME").alias("county"))
    rows = persons.distinct().join(where, "CRASH_ID", "left").select(
        "crash_year", "county", driving_age_band("PRSN_AGE").alias("age_band"), F.col("PRSN_GNDR_ID").alias("gender"),
        F.col("PRSN_ETHNICITY_ID").alias("ethnicity"), F.col("PRSN_INJRY_SEV_ID").alias("severity"),
    )
    groups = rows.groupBy(*DESCRIBING).agg(F.count("*").alias("n"))
    first = groups.withColumn("shown", F.when(F.col("n") >= least, F.col("county")))
    now = ["shown" if c == "county" else c for c in DESCRIBING]
    together = first.withColumn("together", F.sum("n").over(Window.partitionBy(*now)))
    kept = F.when(F.col("together") >= least, F.struct(*[F.col(c).alias(name) for c, name in zip(now, DESCRIBING)]))
    became = together.select(*[F.col(c).alias(f"of_{c}") for c in DESCRIBING], kept.alias("now"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in DESCRIBING])
    return rows.join(became, same).select(*[F.col(f"now.{c}").alias(c) for c in DESCRIBING], "severity")


# Reference SQL (DuckDB dialect, tables as views under their own names); the tests compare
# the Spark plan above with it.
PUBLIC_PERSON_RELEASE_SQL = r"""
WITH c AS (SELECT CRASH_ID, year(CRASH_TS)::INT AS y, upper(regexp_replace(CNTY_NAME, '^\s+|\s+$', '', 'g')) AS county
           FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1),
p AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(PRSN_AGE, '^\s*([0-9]+)\s*$', 1), '') AS DOUBLE) AS age FROM (SELECT DISTINCT * FROM primary_person)),
r AS (SELECT y, county, CASE WHEN age BETWEEN 14 AND 20 THEN '14-20' WHEN age BETWEEN 21 AND 34 THEN '21-34'
               WHEN age BETWEEN 35 AND 54 THEN '35-54' WHEN age >= 55 THEN '55+' ELSE 'unknown' END AS band,
             PRSN_GNDR_ID AS g, PRSN_ETHNICITY_ID AS e, PRSN_INJRY_SEV_ID AS s FROM p LEFT JOIN c USING (CRASH_ID)),
a AS (SELECT y, CASE WHEN count(*) OVER (PARTITION BY y, county, band, g, e) >= 5 THEN county END AS county, band, g, e, s FROM r),
b AS (SELECT *, count(*) OVER (PARTITION BY y, county, band, g, e) >= 5 AS ok FROM a)
SELECT CASE WHEN ok THEN y END AS crash_year, CASE WHEN ok THEN county END AS county, CASE WHEN ok THEN band END AS age_band,
       CASE WHEN ok THEN g END AS gender, CASE WHEN ok THEN e END AS ethnicity, s AS severity FROM b
"""
