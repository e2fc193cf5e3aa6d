"""Questions over the persons of a crash: injuries, ages, alcohol tests, helmets, licences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import count_or_zero, is_valid_zip, share, unsigned_number
from crashlens.operators.ranking import competition_rank
from crashlens.operators.rows import distinct_persons
from crashlens.operators.versions import latest_reports

# Person injury severities from worst to least, as written in the person table.
INJURY_ORDER = ("KILLED", "INCAPACITATING INJURY", "NON-INCAPACITATING INJURY", "POSSIBLE INJURY", "NOT INJURED")
# Output columns of the injury cross-table and the severity each counts.
INJURY_COLUMNS = (
    ("killed", "KILLED"),
    ("incapacitating", "INCAPACITATING INJURY"),
    ("non_incapacitating", "NON-INCAPACITATING INJURY"),
    ("possible", "POSSIBLE INJURY"),
    ("not_injured", "NOT INJURED"),
    ("unknown", "UNKNOWN"),
)
MOTORCYCLE_RIDER = "DRIVER OF MOTORCYCLE TYPE VEHICLE"
# Licence classes that cover motorcycles.
MOTORCYCLE_CLASSES = ("CLASS M", "CLASS C AND M")
SERIOUS = ("KILLED", "INCAPACITATING INJURY")


def valid_age(col: str = "PRSN_AGE", lowest: int = 1, highest: int = 120) -> Column:
    """Age as a whole number from ``lowest`` to ``highest``, else NULL."""
    age = unsigned_number(col)
    return F.when(age.between(lowest, highest), age)


def injury_severity_by_gender_pivot(persons: DataFrame) -> DataFrame:
    """Distinct persons per gender (NULL a row) and injury severity, one column per severity."""
    sev = F.col("PRSN_INJRY_SEV_ID")
    known = [v for _, v in INJURY_COLUMNS]
    rows = distinct_persons(persons, "PRSN_GNDR_ID", "PRSN_INJRY_SEV_ID")
    aggs = [F.count_if(sev == v).alias(name) for name, v in INJURY_COLUMNS]
    aggs.append(F.count_if(sev.isNull() | ~sev.isin(*known)).alias("other"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return rows.groupBy(F.col("PRSN_GNDR_ID").alias("gender")).agg(*aggs)


def age_band(age: Column) -> Column:
    """'14-20', '21-34', '35-54', '55+' or 'unknown' (unreadable, NULL or under 14)."""
    return (
        F.when(age.between(14, 20), "14-20")
        .when(age.between(21, 34), "21-34")
        .when(age.between(35, 54), "35-54")
        .when(age >= 55, "55+")
        .otherwise("unknown")
    )


def alcohol_positive_rate_by_age_band(persons: DataFrame) -> DataFrame:
    """Tested and positive persons per age band; a result counts ignoring case and spaces."""
    result = F.lower(F.regexp_replace(F.col("PRSN_ALC_RSLT_ID"), r"^\s+|\s+$", ""))
    rows = distinct_persons(persons, "PRSN_AGE", "PRSN_ALC_RSLT_ID")
    out = rows.groupBy(age_band(unsigned_number("PRSN_AGE")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(result.isin("positive", "negative")).alias("tested"),
        F.count_if(result == "positive").alias("positive"),
    )
    return out.withColumn("positive_rate", share("positive", "tested"))


def helmet_use_motorcycle_outcomes(persons: DataFrame) -> DataFrame:
    """Motorcycle riders per helmet value: riders, killed and killed share."""
    rows = distinct_persons(persons, "PRSN_TYPE_ID", "PRSN_HELMET_ID", "PRSN_INJRY_SEV_ID")
    out = (
        rows.where(F.col("PRSN_TYPE_ID") == MOTORCYCLE_RIDER)
        .groupBy(F.col("PRSN_HELMET_ID").alias("helmet"))
        .agg(F.count(F.lit(1)).alias("riders"), F.count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed"))
    )
    return out.withColumn("killed_share", share("killed", "riders"))


def restraint_vs_injury_severity(persons: DataFrame) -> DataFrame:
    """Persons per restraint value: killed, killed-or-incapacitated, and that share."""
    sev = F.col("PRSN_INJRY_SEV_ID")
    rows = distinct_persons(persons, "PRSN_REST_ID", "PRSN_INJRY_SEV_ID")
    out = rows.groupBy(F.col("PRSN_REST_ID").alias("restraint")).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(sev == "KILLED").alias("killed"),
        F.count_if(sev.isin(*SERIOUS)).alias("serious"),
    )
    return out.withColumn("serious_share", share("serious", "persons"))


def age_percentiles_by_severity(persons: DataFrame) -> DataFrame:
    """Exact median and 90th percentile age per injury severity (linear interpolation).

    Persons are counted per severity and age first, so a severity has at most 120 rows."""
    rows = distinct_persons(persons, "PRSN_AGE", "PRSN_INJRY_SEV_ID").select(
        F.col("PRSN_INJRY_SEV_ID").alias("severity"), valid_age().alias("age")
    )
    ages = rows.where("age is not null").groupBy("severity", "age").agg(F.count("*").alias("n"))
    return ages.groupBy("severity").agg(
        F.sum("n").alias("persons"),
        F.percentile("age", 0.5, F.col("n")).alias("median_age"),
        F.percentile("age", 0.9, F.col("n")).alias("p90_age"),
    )


def approx_age_quantiles_by_severity(persons: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate age quartiles per injury severity over all person rows, one pass.

    ``percentile_approx`` returns ages whose rank is within ``1 / accuracy`` of the group
    size of the exact position; ``persons`` is exact.
    """
    rows = persons.select("PRSN_INJRY_SEV_ID", valid_age().alias("age")).where(F.col("age").isNotNull())
    out = rows.groupBy(F.col("PRSN_INJRY_SEV_ID").alias("severity")).agg(
        F.count(F.lit(1)).alias("persons"), F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return out.select(
        "severity",
        "persons",
        F.col("_q")[0].cast("double").alias("age_q1"),
        F.col("_q")[1].cast("double").alias("age_median"),
        F.col("_q")[2].cast("double").alias("age_q3"),
    )


def driver_zip_casualty_ranking(persons: DataFrame) -> DataFrame:
    """Valid five-digit driver ZIPs by their drivers' deaths plus injuries, dense-ranked.

    Valid ZIPs are at most 99,999 values, so the ranking works on a bounded table.
    """
    rows = distinct_persons(persons, "DRVR_ZIP", "DEATH_CNT", "TOT_INJRY_CNT").where(is_valid_zip("DRVR_ZIP"))
    per_zip = rows.groupBy(F.col("DRVR_ZIP").alias("zip")).agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum(count_or_zero("DEATH_CNT") + count_or_zero("TOT_INJRY_CNT")).cast("bigint").alias("casualties"),
    )
    return competition_rank(per_zip, "casualties", dense=True).select("zip", "persons", "casualties", "rank")


def motorcycle_riders_without_m_class(persons: DataFrame) -> DataFrame:
    """Motorcycle riders per licence class that does not cover motorcycles: riders, killed."""
    cls = F.col("DRVR_LIC_CLS_ID")
    rows = distinct_persons(persons, "PRSN_TYPE_ID", "DRVR_LIC_CLS_ID", "PRSN_INJRY_SEV_ID")
    return (
        rows.where((F.col("PRSN_TYPE_ID") == MOTORCYCLE_RIDER) & (cls.isNull() | ~cls.isin(*MOTORCYCLE_CLASSES)))
        .groupBy(cls.alias("licence_class"))
        .agg(F.count(F.lit(1)).alias("riders"), F.count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed"))
    )


def crash_severity_from_persons(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Reported crash severity against the worst person injury, crashes per pair.

    The worst injury is the minimum position in :data:`INJURY_ORDER`; ``KILLED`` is named
    ``FATAL`` and a crash with no ranked injury is ``UNKNOWN``.
    """
    sev = F.col("PRSN_INJRY_SEV_ID")
    position = F.when(sev == INJURY_ORDER[0], 0)
    for i, v in enumerate(INJURY_ORDER[1:], start=1):
        position = position.when(sev == v, i)
    worst = persons.groupBy("CRASH_ID").agg(F.min(position).alias("_w"))
    names = F.when(F.col("_w") == 0, "FATAL")
    for i, v in enumerate(INJURY_ORDER[1:], start=1):
        names = names.when(F.col("_w") == i, v)
    derived = worst.select("CRASH_ID", names.otherwise("UNKNOWN").alias("derived"))
    reported = latest_reports(crashes.select("CRASH_ID", "RPT_VERSION", "CRASH_SEV_ID"), ["CRASH_SEV_ID"])
    return (
        reported.join(derived, "CRASH_ID")
        .groupBy(F.col("CRASH_SEV_ID").alias("reported"), "derived")
        .agg(F.count(F.lit(1)).alias("crash_count"))
    )


# Reference SQL (DuckDB dialect, tables as views under their own names); the tests compare
# the Spark plans above with it.
_NUM = r"TRY_CAST(NULLIF(regexp_extract({0}, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT)"
_AGE = r"TRY_CAST(NULLIF(regexp_extract(PRSN_AGE, '^\s*([0-9]+)\s*$', 1), '') AS BIGINT)"
_CURRENT = "(SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1)"

INJURY_SEVERITY_BY_GENDER_PIVOT_SQL = """
SELECT PRSN_GNDR_ID AS gender,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED')::BIGINT AS killed,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'INCAPACITATING INJURY')::BIGINT AS incapacitating,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'NON-INCAPACITATING INJURY')::BIGINT AS non_incapacitating,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'POSSIBLE INJURY')::BIGINT AS possible,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'NOT INJURED')::BIGINT AS not_injured,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'UNKNOWN')::BIGINT AS unknown,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID IS NULL OR PRSN_INJRY_SEV_ID NOT IN ('KILLED', 'INCAPACITATING INJURY',
     'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY', 'NOT INJURED', 'UNKNOWN'))::BIGINT AS other,
  count(*)::BIGINT AS total
FROM (SELECT DISTINCT * FROM primary_person) GROUP BY 1
"""

ALCOHOL_POSITIVE_RATE_BY_AGE_BAND_SQL = f"""
WITH p AS (SELECT {_AGE} AS age, lower(regexp_replace(PRSN_ALC_RSLT_ID, '^\\s+|\\s+$', '', 'g')) AS r
           FROM (SELECT DISTINCT * FROM primary_person))
SELECT CASE WHEN age BETWEEN 14 AND 20 THEN '14-20' WHEN age BETWEEN 21 AND 34 THEN '21-34'
            WHEN age BETWEEN 35 AND 54 THEN '35-54' WHEN age >= 55 THEN '55+' ELSE 'unknown' END AS age_band,
       count(*)::BIGINT AS persons, count(*) FILTER (WHERE r IN ('positive', 'negative'))::BIGINT AS tested,
       count(*) FILTER (WHERE r = 'positive')::BIGINT AS positive,
       CASE WHEN count(*) FILTER (WHERE r IN ('positive', 'negative')) > 0
            THEN (count(*) FILTER (WHERE r = 'positive'))::DOUBLE / count(*) FILTER (WHERE r IN ('positive', 'negative')) END
         AS positive_rate
FROM p GROUP BY 1
"""

HELMET_USE_MOTORCYCLE_OUTCOMES_SQL = """
SELECT PRSN_HELMET_ID AS helmet, count(*)::BIGINT AS riders,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED')::BIGINT AS killed,
       (count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED'))::DOUBLE / count(*) AS killed_share
FROM (SELECT DISTINCT * FROM primary_person) WHERE PRSN_TYPE_ID = 'DRIVER OF MOTORCYCLE TYPE VEHICLE' GROUP BY 1
"""

RESTRAINT_VS_INJURY_SEVERITY_SQL = """
SELECT PRSN_REST_ID AS restraint, count(*)::BIGINT AS persons,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED')::BIGINT AS killed,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY'))::BIGINT AS serious,
       (count(*) FILTER (WHERE PRSN_INJRY_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY')))::DOUBLE / count(*) AS serious_share
FROM (SELECT DISTINCT * FROM primary_person) GROUP BY 1
"""

AGE_PERCENTILES_BY_SEVERITY_SQL = f"""
SELECT PRSN_INJRY_SEV_ID AS severity, count(*)::BIGINT AS persons,
       quantile_cont(age, 0.5) AS median_age, quantile_cont(age, 0.9) AS p90_age
FROM (SELECT PRSN_INJRY_SEV_ID, {_AGE} AS age FROM (SELECT DISTINCT * FROM primary_person))
WHERE age BETWEEN 1 AND 120 GROUP BY 1
"""

DRIVER_ZIP_CASUALTY_RANKING_SQL = f"""
SELECT zip, persons, casualties, CAST(dense_rank() OVER (ORDER BY casualties DESC) AS INT) AS rank
FROM (SELECT DRVR_ZIP AS zip, count(*)::BIGINT AS persons,
             sum(coalesce({_NUM.format('DEATH_CNT')}, 0) + coalesce({_NUM.format('TOT_INJRY_CNT')}, 0))::BIGINT AS casualties
      FROM (SELECT DISTINCT * FROM primary_person)
      WHERE regexp_matches(DRVR_ZIP, '^[0-9]{{5}}$') AND DRVR_ZIP <> '00000' GROUP BY 1)
"""

MOTORCYCLE_RIDERS_WITHOUT_M_CLASS_SQL = """
SELECT DRVR_LIC_CLS_ID AS licence_class, count(*)::BIGINT AS riders,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED')::BIGINT AS killed
FROM (SELECT DISTINCT * FROM primary_person)
WHERE PRSN_TYPE_ID = 'DRIVER OF MOTORCYCLE TYPE VEHICLE'
  AND (DRVR_LIC_CLS_ID IS NULL OR DRVR_LIC_CLS_ID NOT IN ('CLASS M', 'CLASS C AND M'))
GROUP BY 1
"""

CRASH_SEVERITY_FROM_PERSONS_SQL = f"""
WITH w AS (SELECT CRASH_ID, min(CASE PRSN_INJRY_SEV_ID WHEN 'KILLED' THEN 0 WHEN 'INCAPACITATING INJURY' THEN 1
                  WHEN 'NON-INCAPACITATING INJURY' THEN 2 WHEN 'POSSIBLE INJURY' THEN 3 WHEN 'NOT INJURED' THEN 4 END) AS w
           FROM primary_person GROUP BY 1)
SELECT c.CRASH_SEV_ID AS reported,
       CASE w.w WHEN 0 THEN 'FATAL' WHEN 1 THEN 'INCAPACITATING INJURY' WHEN 2 THEN 'NON-INCAPACITATING INJURY'
                WHEN 3 THEN 'POSSIBLE INJURY' WHEN 4 THEN 'NOT INJURED' ELSE 'UNKNOWN' END AS derived,
       count(*)::BIGINT AS crash_count
FROM {_CURRENT} c JOIN w USING (CRASH_ID) GROUP BY 1, 2
"""
