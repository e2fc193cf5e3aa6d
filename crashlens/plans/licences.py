"""Questions over driver licence endorsements and restrictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import above_zero
from crashlens.operators.rows import distinct_persons

COMMERCIAL = "COMMERCIAL DRIVER LIC."
# Restriction values that name no restriction.
NOT_RESTRICTIONS = ("NONE", "UNKNOWN")


def endorsement_mix_by_licence_type(endorsements: DataFrame, persons: DataFrame, person_nbr: int = 1) -> DataFrame:
    """Units per (licence type of the unit's person ``person_nbr``, endorsement)."""
    drivers = distinct_persons(persons, "DRVR_LIC_TYPE_ID").where(F.col("PRSN_NBR") == person_nbr).drop("PRSN_NBR")
    rows = endorsements.select("CRASH_ID", "UNIT_NBR", "DRVR_LIC_ENDORS_ID").distinct()
    matched = rows.join(drivers, ["CRASH_ID", "UNIT_NBR"], "left")
    return matched.groupBy(
        F.col("DRVR_LIC_TYPE_ID").alias("licence_type"), F.col("DRVR_LIC_ENDORS_ID").alias("endorsement")
    ).agg(F.count_distinct("CRASH_ID", "UNIT_NBR").alias("units"))


def restricted_drivers_in_fatal_crashes(restrictions: DataFrame, units: DataFrame) -> DataFrame:
    """Per restriction: units holding it, those of them with a death, and the share."""
    restriction = F.col("DRVR_LIC_RESTRIC_ID")
    held = (
        restrictions.where(restriction.isNotNull() & ~restriction.isin(*NOT_RESTRICTIONS))
        .select("CRASH_ID", "UNIT_NBR", restriction.alias("restriction"))
        .distinct()
    )
    fatal = units.where(above_zero("DEATH_CNT")).select("CRASH_ID", "UNIT_NBR").distinct().withColumn("fatal", F.lit(True))
    out = held.join(fatal, ["CRASH_ID", "UNIT_NBR"], "left").groupBy("restriction").agg(
        F.count(F.lit(1)).alias("units"), F.count_if(F.col("fatal").isNotNull()).alias("fatal_units")
    )
    return out.withColumn("fatal_share", F.col("fatal_units").cast("double") / F.col("units"))


def commercial_driver_endorsement_gaps(persons: DataFrame, endorsements: DataFrame, prefix: str = "CDL") -> DataFrame:
    """Commercial-licence persons whose unit lists no endorsement starting with ``prefix``."""
    drivers = (
        persons.where(F.col("DRVR_LIC_TYPE_ID") == COMMERCIAL).select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct()
    )
    endorsed = (
        endorsements.where(F.col("DRVR_LIC_ENDORS_ID").startswith(prefix)).select("CRASH_ID", "UNIT_NBR").distinct()
    )
    return drivers.join(endorsed, ["CRASH_ID", "UNIT_NBR"], "left_anti")


# Reference SQL (DuckDB dialect, tables as views under their own names); the tests compare
# the Spark plans above with it.
ENDORSEMENT_MIX_BY_LICENCE_TYPE_SQL = """
SELECT p.DRVR_LIC_TYPE_ID AS licence_type, e.DRVR_LIC_ENDORS_ID AS endorsement,
       count(DISTINCT (e.CRASH_ID, e.UNIT_NBR))::BIGINT AS units
FROM (SELECT DISTINCT * FROM endorsements) e
LEFT JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_TYPE_ID FROM primary_person WHERE PRSN_NBR = 1) p
  ON e.CRASH_ID = p.CRASH_ID AND e.UNIT_NBR = p.UNIT_NBR
GROUP BY 1, 2
"""

RESTRICTED_DRIVERS_IN_FATAL_CRASHES_SQL = r"""
WITH r AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID AS restriction FROM restrictions
           WHERE DRVR_LIC_RESTRIC_ID IS NOT NULL AND DRVR_LIC_RESTRIC_ID NOT IN ('NONE', 'UNKNOWN')),
f AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units
      WHERE TRY_CAST(NULLIF(regexp_extract(DEATH_CNT, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) > 0)
SELECT restriction, count(*)::BIGINT AS units, count(f.CRASH_ID)::BIGINT AS fatal_units,
       count(f.CRASH_ID)::DOUBLE / count(*) AS fatal_share
FROM r LEFT JOIN f USING (CRASH_ID, UNIT_NBR) GROUP BY 1
"""

COMMERCIAL_DRIVER_ENDORSEMENT_GAPS_SQL = """
SELECT DISTINCT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR FROM primary_person p
WHERE p.DRVR_LIC_TYPE_ID = 'COMMERCIAL DRIVER LIC.'
  AND NOT EXISTS (SELECT 1 FROM endorsements e WHERE e.CRASH_ID = p.CRASH_ID AND e.UNIT_NBR = p.UNIT_NBR
                  AND e.DRVR_LIC_ENDORS_ID LIKE 'CDL%')
"""
