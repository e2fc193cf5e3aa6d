"""Every version of a crash report with the time it was in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a report says about its crash.
REPORTED = (
    "CRASH_TS", "CNTY_NAME", "CITY_NAME", "CRASH_SEV_ID", "CRASH_SPEED_LIMIT", "WTHR_COND_ID", "LIGHT_COND_ID",
    "LATITUDE", "LONGITUDE", "TOT_INJRY_CNT", "DEATH_CNT",
)


def crash_report_history(crashes: DataFrame) -> DataFrame:
    """One row per report version that was ever in force, from ``valid_from`` until ``valid_to``.

    In force is the highest version submitted so far, so one that comes in after a higher one,
    or together with it, never is. ``valid_to`` is NULL for the version still in force.
    ``changed`` names the columns that differ from the version before. Reports without a crash
    number, a version or a time of submission are left out.
    """
    known = "CRASH_ID IS NOT NULL AND RPT_VERSION IS NOT NULL AND SUBMIT_TS IS NOT NULL"
    rows = crashes.where(known).select("CRASH_ID", "RPT_VERSION", F.col("SUBMIT_TS").alias("valid_from"), *REPORTED).distinct()
    arrival = Window.partitionBy("CRASH_ID").orderBy("valid_from", F.desc("RPT_VERSION"))
    highest = F.max("RPT_VERSION").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    in_force = rows.withColumn("highest", highest).where("highest IS NULL OR RPT_VERSION > highest")

    before = F.lag(F.struct(*REPORTED)).over(arrival)
    rows = in_force.withColumn("before", before).withColumn("valid_to", F.lead("valid_from").over(arrival))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(REPORTED)]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return rows.select("CRASH_ID", "RPT_VERSION", "valid_from", "valid_to", *REPORTED, changed.alias("changed"))
