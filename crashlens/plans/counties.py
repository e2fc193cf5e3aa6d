"""Counties over time: a forecast for the coming year, lasting changes of level, and how deadly crashes are."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.values import upper_trim
from crashlens.operators.versions import latest_reports


def _month(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")


def county_months(crashes: DataFrame) -> DataFrame:
    """``county, month, n``: current crash reports per county and calendar month, where there are any."""
    cols = ["CNTY_NAME", "CRASH_TS"]
    current = latest_reports(crashes.select("CRASH_ID", "RPT_VERSION", *cols), cols)
    months = current.groupBy(upper_trim("CNTY_NAME").alias("county"), _month(F.col("CRASH_TS")).alias("month"))
    return months.agg(F.count("*").alias("n"))


def every_month(months: DataFrame) -> DataFrame:
    """``months`` with 0 for the missing ones, from the first to the last month of any county, and their ``days``."""
    first, last = (months.agg(f("month")).scalar() for f in (F.min, F.max))
    calendar = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    full = months.select("county").distinct().select(F.col("county").alias("of"), calendar)
    met = full.join(months, full["of"].eqNullSafe(months["county"]) & (full["month"] == months["month"]), "left")
    days = F.datediff(F.add_months(full["month"], 1), full["month"])
    return met.select(F.col("of").alias("county"), full["month"], F.coalesce("n", F.lit(0)).alias("n"), days.alias("days"))


def forecast_months(months: DataFrame, first: datetime.date, weight: float) -> DataFrame:
    """``county, month, crash_forecast`` for the twelve months from ``first``, from the ``months`` before it.

    A county's level is its crashes per day, each year back counting ``weight`` times as much
    as the one after it. The season is that of all counties together: how a calendar month's
    crashes compare with what their levels alone would give.
    """
    start = F.lit(first)
    past = months.where(F.col("month") < start)
    years_back = F.floor((F.months_between(start, "month") - 1) / 12)
    weighed = past.withColumn("w", F.pow(F.lit(weight), years_back))
    levels = weighed.groupBy(F.col("county").alias("of")).agg((F.sum(F.col("w") * F.col("n")) / F.sum(F.col("w") * F.col("days"))).alias("level"))
    of_all = past.groupBy(F.month("month").alias("k"), "month").agg(F.sum("n").alias("n"), F.first("days").alias("days"))
    year = of_all.withColumn("year", F.floor((F.months_between(start, "month") - 1) / 12))
    in_year = Window.partitionBy("year")
    usual = F.sum("n").over(in_year) / F.sum("days").over(in_year) * F.col("days")
    seasons = year.withColumn("usual", usual).groupBy("k").agg(F.try_divide(F.sum("n"), F.sum("usual")).alias("season"))
    coming = levels.withColumn("month", F.explode(F.sequence(start, F.add_months(start, 11), F.expr("INTERVAL 1 MONTH"))))
    days = F.datediff(F.add_months("month", 1), "month")
    met = coming.join(seasons, F.month("month") == F.col("k"), "left")
    return met.select(F.col("of").alias("county"), "month", (F.col("level") * F.coalesce("season", F.lit(1.0)) * days).alias("crash_forecast"))


def county_crash_forecast(crashes: DataFrame, year: int = 2023, weights: Sequence[float] = (0.1, 0.3, 0.5, 0.7, 0.9, 1.0)) -> DataFrame:
    """``county, month, crash_forecast``: twelve rows for every county with a crash before ``year``.

    Uses crashes before ``year`` only. How much older years count is chosen from ``weights``:
    the one that would have forecast the last known year best from the years before it.
    """
    start = datetime.date(year, 1, 1)
    months = every_month(county_months(crashes).where(F.col("month") < F.lit(start)).checkpoint()).checkpoint()
    last = datetime.date(year - 1, 1, 1)
    errors = {}
    for weight in weights:
        tried = forecast_months(months, last, weight).withColumnsRenamed({"county": "of", "month": "at"})
        met = months.join(tried, F.col("county").eqNullSafe(F.col("of")) & (F.col("month") == F.col("at")))
        errors[weight] = met.agg(F.sum((F.col("crash_forecast") - F.col("n")) ** 2)).first()[0]
    known = {w: e for w, e in errors.items() if e is not None}
    return forecast_months(months, start, min(known, key=known.get) if known else 1.0)


def best_levels(counts: Sequence[int], days: Sequence[int], shortest: int, price: float) -> list[int]:
    """Where the levels of a monthly series begin, by dynamic programming over their ends.

    Each level of S crashes on D days scores S ln(S / D), and each after the first costs
    ``price``. Ties go to fewer levels, then to the earlier first change.
    """
    crashes, time = [0], [0]
    for n, d in zip(counts, days):
        crashes.append(crashes[-1] + int(n))
        time.append(time[-1] + int(d))
    end = len(counts)

    def gain(a: int, b: int) -> float:
        s = crashes[b] - crashes[a]
        return s * math.log(s / (time[b] - time[a])) if s else 0.0

    # For each end: score (rounded, so that equal scores are ties), levels, first change, starts.
    best: dict[int, tuple] = {}
    for b in range(1, end + 1):
        options = [(round(gain(0, b), 7), -1, 0, [0])] if b >= shortest or b == end else []
        for a in range(shortest, b - shortest + 1):
            score, levels, change, starts = best[a]
            options.append((round(score + gain(a, b) - price, 7), levels - 1, change or -a, [*starts, a]))
        if options:
            best[b] = max(options, key=lambda o: o[:3])
    return best[end][3]


def county_level_shifts(crashes: DataFrame, shortest: int = 6, price: float = 6.0) -> DataFrame:
    """``county, first_month, last_month, crash_count, crashes_per_day`` of each lasting level of a county.

    A task gets the months of a county, whose number the calendar bounds, never its crashes.
    """
    def levels(county: pd.DataFrame) -> pd.DataFrame:
        rows = county.sort_values("month").reset_index(drop=True)
        starts = best_levels(rows["n"].tolist(), rows["days"].tolist(), shortest, price)
        found = []
        for a, b in zip(starts, [*starts[1:], len(rows)]):
            part = rows.iloc[a:b]
            crashes, days = int(part["n"].sum()), int(part["days"].sum())
            found.append((rows["county"][0], part["month"].iloc[0], part["month"].iloc[-1], crashes, crashes / days))
        return pd.DataFrame(found, columns=["county", "first_month", "last_month", "crash_count", "crashes_per_day"])

    schema = "county string, first_month date, last_month date, crash_count bigint, crashes_per_day double"
    return every_month(county_months(crashes).checkpoint()).groupBy("county").applyInPandas(levels, schema)


def adjusted_county_risk(crashes: DataFrame, fatal: str = "FATAL") -> DataFrame:
    """``county, crash_count, fatal_count, raw_share, adjusted_share``: small counties are drawn to the mean.

    An empirical Bayes estimate. What chance alone would spread the counties' shares is taken
    from their spread; the rest says how far a county's own share can be trusted.
    """
    cols = ["CNTY_NAME", "CRASH_SEV_ID"]
    current = latest_reports(crashes.select("CRASH_ID", "RPT_VERSION", *cols), cols)
    counties = current.groupBy(upper_trim("CNTY_NAME").alias("county")).agg(
        F.count("*").alias("crash_count"), F.count_if(F.col("CRASH_SEV_ID") == fatal).alias("fatal_count")
    )
    everywhere = Window.partitionBy()  # over one row per county
    n, r, m = F.col("crash_count"), F.col("raw_share"), F.col("m")
    shares = counties.withColumn("raw_share", F.col("fatal_count") / n).withColumn("m", F.sum("fatal_count").over(everywhere) / F.sum(n).over(everywhere))
    chance = m * (1 - m) / F.avg(n).over(everywhere)
    spread = F.sum(n * (r - m) ** 2).over(everywhere) / F.sum(n).over(everywhere)
    known = shares.withColumn("v", F.greatest(F.lit(0.0), spread - chance))
    adjusted = F.when(F.col("v") > 0, m + (r - m) * F.col("v") / (F.col("v") + m * (1 - m) / n)).otherwise(m)
    return known.select("county", "crash_count", "fatal_count", "raw_share", adjusted.alias("adjusted_share"))


# Reference SQL (DuckDB dialect, tables as views under their own names); the tests compare
# the Spark plan above with it.
ADJUSTED_COUNTY_RISK_SQL = r"""
WITH g AS (SELECT upper(regexp_replace(CNTY_NAME, '^\s+|\s+$', '', 'g')) AS county, count(*)::BIGINT AS n,
                  count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL')::BIGINT AS f
           FROM (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1)
           GROUP BY 1),
w AS (SELECT sum(f) / sum(n) AS m, avg(n) AS c FROM g),
v AS (SELECT greatest(0, sum(n * (f / n - m) ** 2) / sum(n) - any_value(m * (1 - m) / c)) AS v FROM g, w)
SELECT county, n AS crash_count, f AS fatal_count, f / n AS raw_share,
       CASE WHEN v = 0 THEN m ELSE m + (f / n - m) * v / (v + m * (1 - m) / n) END AS adjusted_share
FROM g, w, v
"""
