"""Drivers at fault compared with the drivers they collided with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import driving_age_band, share

def driver_fault_ratios(units: DataFrame, persons: DataFrame) -> DataFrame:
    """``age_band, gender, at_fault, not_at_fault, fault_ratio`` of drivers in two-vehicle crashes.

    Who happens to be hit stands for the traffic on the road, so a group with a ratio above 1
    causes more crashes than its share of driving. Used are crashes of two units of which one
    alone cites a contributing factor, with one driver in each.
    """
    factors = [F.coalesce(~F.col(c).isin("NA", "NONE"), F.lit(False)) for c in ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")]
    cited = units.groupBy("CRASH_ID", "UNIT_NBR").agg(F.max(factors[0] | factors[1]).alias("cited"))
    crashes = cited.groupBy("CRASH_ID").agg(
        F.count("UNIT_NBR").alias("n_units"), F.count_if("cited").alias("n_cited"),
        F.max(F.when(F.col("cited"), F.col("UNIT_NBR"))).alias("fault_unit"),
        F.max(F.when(~F.col("cited"), F.col("UNIT_NBR"))).alias("other_unit"),
    ).where("n_units = 2 AND n_cited = 1")

    people = persons.where(F.col("PRSN_TYPE_ID").startswith("DRIVER"))
    driver = F.struct(driving_age_band("PRSN_AGE").alias("age_band"), F.col("PRSN_GNDR_ID").alias("gender"))
    drivers = people.groupBy("CRASH_ID", "UNIT_NBR").agg(
        F.min("PRSN_NBR").alias("first"), F.max("PRSN_NBR").alias("last"), F.min(driver).alias("driver")
    ).where(F.col("first") == F.col("last"))
    sides = crashes
    for side in ("fault", "other"):
        one = drivers.select("CRASH_ID", F.col("UNIT_NBR").alias(f"{side}_unit"), F.col("driver").alias(side))
        sides = sides.join(one, ["CRASH_ID", f"{side}_unit"])

    both = F.array(F.struct(F.lit(True).alias("fault"), F.col("fault").alias("driver")), F.struct(F.lit(False).alias("fault"), F.col("other").alias("driver")))
    groups = sides.select(F.inline(both)).groupBy("driver.age_band", "driver.gender")
    counts = groups.agg(F.count_if("fault").alias("at_fault"), F.count_if(~F.col("fault")).alias("not_at_fault"))
    return counts.withColumn("fault_ratio", share("at_fault", "not_at_fault"))


# Reference SQL (DuckDB dialect, tables as views under their own names).
DRIVER_FAULT_RATIOS_SQL = r"""
WITH u AS (SELECT CRASH_ID, UNIT_NBR, bool_or(coalesce(CONTRIB_FACTR_1_ID NOT IN ('NA', 'NONE'), false)
                                           OR coalesce(CONTRIB_FACTR_2_ID NOT IN ('NA', 'NONE'), false)) AS fault
           FROM units GROUP BY ALL),
d AS (SELECT CRASH_ID, UNIT_NBR, any_value(PRSN_AGE) AS age, max(PRSN_GNDR_ID) AS gender
      FROM primary_person WHERE PRSN_TYPE_ID LIKE 'DRIVER%' GROUP BY ALL HAVING count(DISTINCT PRSN_NBR) = 1),
c AS (SELECT CRASH_ID FROM u LEFT JOIN d USING (CRASH_ID, UNIT_NBR) GROUP BY 1
      HAVING count(*) = 2 AND count(d.CRASH_ID) = 2 AND count(*) FILTER (WHERE fault) = 1),
a AS (SELECT fault, gender, TRY_CAST(NULLIF(regexp_extract(age, '^\s*([0-9]+)\s*$', 1), '') AS BIGINT) AS years
      FROM c JOIN u USING (CRASH_ID) JOIN d USING (CRASH_ID, UNIT_NBR))
SELECT CASE WHEN years BETWEEN 14 AND 20 THEN '14-20' WHEN years BETWEEN 21 AND 34 THEN '21-34'
            WHEN years BETWEEN 35 AND 54 THEN '35-54' WHEN years >= 55 THEN '55+' ELSE 'unknown' END AS age_band,
       gender, count(*) FILTER (WHERE fault) AS at_fault, count(*) FILTER (WHERE NOT fault) AS not_at_fault,
       at_fault / NULLIF(not_at_fault, 0) AS fault_ratio
FROM a GROUP BY 1, 2
"""
