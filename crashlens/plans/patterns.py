"""Combinations of circumstances that go with fatal crashes more often than crashes at large."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.versions import latest_reports

#: Values that say nothing about a crash.
NO_CONDITION = ("NA", "UNKNOWN", "NONE", "NOT REPORTED", "-1", "0", "OTHER  (EXPLAIN IN NARRATIVE)")
REPORT_CONDITIONS = {"weather": "WTHR_COND_ID", "light": "LIGHT_COND_ID", "limit": "CRASH_SPEED_LIMIT"}
UNIT_CONDITIONS = (("style", "VEH_BODY_STYL_ID"), ("factor", "CONTRIB_FACTR_1_ID"), ("factor", "CONTRIB_FACTR_2_ID"))


def _conditions(named: list[tuple[str, str]]) -> Column:
    """An array of ``name=value`` for the columns that say something."""
    said = [F.when(~F.col(c).isin(*NO_CONDITION), F.concat(F.lit(f"{name}="), F.col(c))) for name, c in named]
    return F.array_compact(F.array(*said))


def crash_conditions(crashes: DataFrame, units: DataFrame, fatal: str = "FATAL") -> DataFrame:
    """``conditions`` (distinct, ascending) and ``fatal`` for each crash."""
    cols = [*REPORT_CONDITIONS.values(), "CRASH_SEV_ID"]
    current = latest_reports(crashes.select("CRASH_ID", "RPT_VERSION", *cols), cols)
    own = units.select("CRASH_ID", F.explode(_conditions(list(UNIT_CONDITIONS))).alias("c"))
    of_units = own.groupBy("CRASH_ID").agg(F.collect_set("c").alias("of_units"))
    both = F.concat(_conditions(list(REPORT_CONDITIONS.items())), F.coalesce("of_units", F.array().cast("array<string>")))
    is_fatal = F.coalesce(F.col("CRASH_SEV_ID") == fatal, F.lit(False))
    return current.join(of_units, "CRASH_ID", "left").select(F.array_sort(F.array_distinct(both)).alias("conditions"), is_fatal.alias("fatal"))


def fatal_crash_patterns(crashes: DataFrame, units: DataFrame, least_share: float = 0.01) -> DataFrame:
    """``conditions, crash_count, fatal_count, lift`` of every set of conditions that enough crashes match.

    FP-growth finds the sets that at least ``least_share`` of all crashes match. Their fatal
    crashes are then counted by a join: a set and a crash meet at the set's rarest condition,
    and crashes with the same conditions are one row.
    """
    sets = crash_conditions(crashes, units).checkpoint()
    total, deadly = sets.agg(F.count("*"), F.count_if("fatal")).first()
    least = max(1, math.ceil(Decimal(str(least_share)) * total))
    support = (least - 0.5) / max(1, total)  # half a crash below, so that rounding decides nothing
    found = FPGrowth(itemsCol="conditions", minSupport=support).fit(sets.select("conditions")).freqItemsets
    patterns = found.select(F.array_sort("items").alias("pattern"), F.col("freq").alias("crash_count")).checkpoint()

    single = patterns.where(F.size("pattern") == 1).select(F.col("pattern")[0].alias("c"), F.col("crash_count").alias("n"))
    keyed = patterns.select("pattern", F.explode("pattern").alias("c")).join(single, "c")
    keyed = keyed.groupBy("pattern").agg(F.min(F.struct("n", "c"))["c"].alias("rarest"))
    fatal = sets.where("fatal").groupBy("conditions").agg(F.count("*").alias("n"))
    met = fatal.withColumn("rarest", F.explode("conditions")).join(keyed, "rarest")
    matched = met.where(F.size(F.array_except("pattern", "conditions")) == 0).groupBy("pattern").agg(F.sum("n").alias("fatal_count"))
    counted = patterns.join(matched, "pattern", "left").withColumn("fatal_count", F.coalesce("fatal_count", F.lit(0)).cast("bigint"))
    lift = F.try_divide(F.col("fatal_count") / F.col("crash_count"), F.lit(deadly / max(1, total)))
    return counted.select(F.col("pattern").alias("conditions"), "crash_count", "fatal_count", lift.alias("lift"))
