"""Questions over the crash report table: current reports, time trends, places, latency.

Most questions use the current report of each crash (its highest ``RPT_VERSION``), built
by :func:`crashlens.operators.versions.latest_reports` with only the columns they need, so
the Parquet scan reads just those columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.values import count_or_zero, share, unsigned_number, upper_trim, whole_number
from crashlens.operators.quantiles import exact_percentile
from crashlens.operators.versions import latest_reports

REPORT_COLUMNS = (
    "CRASH_ID", "RPT_VERSION", "CRASH_TS", "SUBMIT_TS", "CNTY_NAME", "CITY_NAME", "CRASH_SEV_ID",
    "CRASH_SPEED_LIMIT", "WTHR_COND_ID", "LIGHT_COND_ID", "LATITUDE", "LONGITUDE",
    "TOT_INJRY_CNT", "DEATH_CNT",
)


def _current(crashes: DataFrame, *cols: str) -> DataFrame:
    return latest_reports(crashes.select("CRASH_ID", "RPT_VERSION", *cols), list(cols))


def _month(ts: str) -> Column:
    return F.trunc(F.col(ts).cast("date"), "month")


def _sum_or_zero(values: Column) -> Column:
    return F.coalesce(F.sum(values), F.lit(0)).cast("bigint")


def casualties_by_county_month(crashes: DataFrame) -> DataFrame:
    """Crashes, deaths and injuries per county (trimmed, upper-cased) and calendar month."""
    cur = _current(crashes, "CNTY_NAME", "CRASH_TS", "DEATH_CNT", "TOT_INJRY_CNT")
    return (
        cur.groupBy(upper_trim("CNTY_NAME").alias("county"), _month("CRASH_TS").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("crash_count"),
            _sum_or_zero(whole_number("DEATH_CNT")).alias("deaths"),
            _sum_or_zero(whole_number("TOT_INJRY_CNT")).alias("injuries"),
        )
    )


def crash_counts_by_hour_weekday(crashes: DataFrame, fatal: str = "FATAL") -> DataFrame:
    """Crashes per day of week (1 = Sunday) and hour of the stored local crash time."""
    cur = _current(crashes, "CRASH_TS", "CRASH_SEV_ID")
    return cur.groupBy(
        F.dayofweek("CRASH_TS").cast("int").alias("day_of_week"), F.hour("CRASH_TS").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("crash_count"), F.count_if(F.col("CRASH_SEV_ID") == fatal).alias("fatal_count"))


def crash_geo_grid_counts(crashes: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Crashes and deaths per map cell of ``1 / cells_per_degree`` degrees.

    Locations that are NULL, or 0.0 in both coordinates (not captured), are left out.
    """
    cur = _current(crashes, "LATITUDE", "LONGITUDE", "DEATH_CNT")
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    located = cur.where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0.0) & (lon == 0.0)))
    return located.groupBy(
        F.floor(lat * cells_per_degree).cast("int").alias("lat_cell"),
        F.floor(lon * cells_per_degree).cast("int").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("crash_count"), _sum_or_zero(count_or_zero("DEATH_CNT")).alias("deaths"))


def county_city_rollup(crashes: DataFrame) -> DataFrame:
    """Crash and death totals per (county, city), per county and overall.

    ``level`` tells the rows apart, so a NULL city at city level is not mistaken for a
    county subtotal.
    """
    cur = _current(crashes, "CNTY_NAME", "CITY_NAME", "DEATH_CNT")
    rolled = (
        cur.select(upper_trim("CNTY_NAME").alias("county"), F.col("CITY_NAME").alias("city"), "DEATH_CNT")
        .rollup("county", "city")
        .agg(
            F.count(F.lit(1)).alias("crash_count"),
            _sum_or_zero(count_or_zero("DEATH_CNT")).alias("deaths"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "county").otherwise("all")
    return rolled.select(level.alias("level"), "county", "city", "crash_count", "deaths")


def running_deaths_by_county(crashes: DataFrame) -> DataFrame:
    """Monthly deaths per county with a running total and a calendar-year-to-date total."""
    cur = _current(crashes, "CNTY_NAME", "CRASH_TS", "DEATH_CNT")
    monthly = cur.groupBy(upper_trim("CNTY_NAME").alias("county"), _month("CRASH_TS").alias("month")).agg(
        _sum_or_zero(count_or_zero("DEATH_CNT")).alias("deaths")
    )
    upto = Window.unboundedPreceding, Window.currentRow
    running = Window.partitionBy("county").orderBy("month").rowsBetween(*upto)
    ytd = Window.partitionBy("county", F.year("month")).orderBy("month").rowsBetween(*upto)
    return monthly.select(
        "county",
        "month",
        "deaths",
        F.sum("deaths").over(running).cast("bigint").alias("running_deaths"),
        F.sum("deaths").over(ytd).cast("bigint").alias("year_to_date"),
    )


def rolling_7day_crashes(crashes: DataFrame, days: int = 7) -> DataFrame:
    """Crashes per calendar day, every day of the covered range, with a trailing total.

    The day range is bounded by the data's time span, not its size, so the trailing
    window runs over at most one row per calendar day.
    """
    cur = _current(crashes, "CRASH_TS")
    daily = cur.groupBy(F.col("CRASH_TS").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("crash_count"))
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    filled = calendar.join(daily, "day", "left").select(
        "day", F.coalesce("crash_count", F.lit(0)).cast("bigint").alias("crash_count")
    )
    trailing = Window.orderBy("day").rowsBetween(-(days - 1), Window.currentRow)
    return filled.withColumn("crashes_7d", F.sum("crash_count").over(trailing).cast("bigint"))


def month_over_month_change(crashes: DataFrame) -> DataFrame:
    """Per county, every month from its first to its last crash month, gaps filled with 0,
    compared with the calendar month before."""
    cur = _current(crashes, "CNTY_NAME", "CRASH_TS")
    monthly = cur.groupBy(upper_trim("CNTY_NAME").alias("county"), _month("CRASH_TS").alias("month")).agg(
        F.count(F.lit(1)).alias("crash_count")
    )
    spans = monthly.groupBy("county").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = spans.select("county", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(monthly, ["county", "month"], "left").select(
        "county", "month", F.coalesce("crash_count", F.lit(0)).cast("bigint").alias("crash_count")
    )
    prev = F.lag("crash_count").over(Window.partitionBy("county").orderBy("month"))
    return filled.withColumn("previous_count", prev).withColumn(
        "change", F.col("crash_count") - F.col("previous_count")
    )


def latency_hours(start: str = "CRASH_TS", end: str = "SUBMIT_TS") -> Column:
    """Hours from ``start`` to ``end`` as a double, computed on local (zone-less) times."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})").cast("double") / 3.6e9


def report_latency_by_county(crashes: DataFrame, late_hours: float = 720.0) -> DataFrame:
    """First-report delay per county: reports, exact median hours, share later than 30 days.

    Delays have sub-second resolution, so nearly every value is distinct; the exact median
    narrows down by hour, second and microsecond and never holds a county's delays in one place.
    """
    first = crashes.where(F.col("RPT_VERSION") == 1).select("CRASH_ID", "CNTY_NAME", "CRASH_TS", "SUBMIT_TS").distinct()
    delay = F.expr("timestampdiff(MICROSECOND, CRASH_TS, SUBMIT_TS)").alias("micros")
    hours = first.select("CRASH_ID", upper_trim("CNTY_NAME").alias("county"), latency_hours().alias("h"), delay)
    counts = hours.groupBy("county").agg(
        F.count_distinct("CRASH_ID").alias("reports"),
        F.avg(F.when(F.col("h") > late_hours, 1.0).otherwise(0.0)).alias("late_share"),
    )
    median = exact_percentile(hours, "county", "micros", 0.5, "median", widths=(3_600_000_000, 1_000_000, 1))
    both = counts.join(median.withColumnRenamed("county", "_county"), F.col("county").eqNullSafe(F.col("_county")), "left")
    return both.select("county", "reports", (F.col("median") / 3.6e9).alias("median_latency_hours"), "late_share")


def death_count_restatements(crashes: DataFrame) -> DataFrame:
    """Crashes and deaths per crash month, as they were known at the start of each later month.

    A report counts from the first month that starts after its submission, until one with a
    higher version does. Each crash adds what it changes in a month; running totals over
    these changes give the figures, so no report is repeated for the months it stays current.
    """
    known = crashes.where("SUBMIT_TS is not null").select(
        "CRASH_ID",
        F.add_months(_month("SUBMIT_TS"), 1).alias("as_of"),
        F.struct("RPT_VERSION", _month("CRASH_TS").alias("month"), count_or_zero("DEATH_CNT").alias("deaths")).alias("report"),
    )
    by_time = Window.partitionBy("CRASH_ID").orderBy("as_of")
    now = F.max("report").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.max("report").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    reports = known.groupBy("CRASH_ID", "as_of").agg(F.max("report").alias("report"))
    both = reports.select("as_of", now.alias("now"), before.alias("before"))
    added = both.select("as_of", "now.month", F.lit(1).alias("crashes"), "now.deaths")
    removed = both.where("before is not null").select("as_of", "before.month", F.lit(-1), -F.col("before.deaths"))
    changes = added.union(removed).groupBy("month", "as_of").agg(F.sum("crashes").alias("crashes"), F.sum("deaths").alias("deaths"))
    # From here on there is one row per pair of calendar months at most.
    of_month = Window.partitionBy("month").orderBy("as_of")
    last = F.max("as_of").over(Window.partitionBy())
    until = F.coalesce(F.add_months(F.lead("as_of").over(of_month), -1), last)
    totals = changes.select(
        F.col("month").alias("crash_month"), "as_of", until.alias("until"),
        F.sum("crashes").over(of_month).alias("crash_count"), F.sum("deaths").over(of_month).alias("deaths"),
    )
    months = F.explode(F.sequence("as_of", "until", F.expr("INTERVAL 1 MONTH")))
    return totals.where("crash_count > 0").select("crash_month", months.alias("as_of"), "crash_count", "deaths")


def severity_by_weather_light(crashes: DataFrame, fatal: str = "FATAL") -> DataFrame:
    """Fatal share of current crash reports per weather and light condition."""
    cur = _current(crashes, "WTHR_COND_ID", "LIGHT_COND_ID", "CRASH_SEV_ID")
    out = cur.groupBy(F.col("WTHR_COND_ID").alias("weather"), F.col("LIGHT_COND_ID").alias("light")).agg(
        F.count(F.lit(1)).alias("crash_count"), F.count_if(F.col("CRASH_SEV_ID") == fatal).alias("fatal_count")
    )
    return out.withColumn("fatal_share", share("fatal_count", "crash_count"))


def fatal_share_by_speed_limit(crashes: DataFrame, lowest: int = 5, highest: int = 90, fatal: str = "FATAL") -> DataFrame:
    """Fatal share per posted limit; limits outside ``lowest..highest`` or unreadable are NULL."""
    cur = _current(crashes, "CRASH_SPEED_LIMIT", "CRASH_SEV_ID")
    limit = unsigned_number("CRASH_SPEED_LIMIT")
    speed = F.when(limit.between(lowest, highest), limit).cast("int")
    out = cur.groupBy(speed.alias("speed_limit")).agg(
        F.count(F.lit(1)).alias("crash_count"), F.count_if(F.col("CRASH_SEV_ID") == fatal).alias("fatal_count")
    )
    return out.withColumn("fatal_share", share("fatal_count", "crash_count"))


def alcohol_crashes_by_county_year(units: DataFrame, crashes: DataFrame, words=("ALCOHOL", "DRINKING")) -> DataFrame:
    """Per county and year: crashes, crashes with a unit citing alcohol, their deaths, share."""
    def cites(col: str) -> Column:
        c = F.col(col)
        hit = c.contains(words[0])
        for w in words[1:]:
            hit = hit | c.contains(w)
        return F.coalesce(hit, F.lit(False))

    alcohol = (
        units.where(cites("CONTRIB_FACTR_1_ID") | cites("CONTRIB_FACTR_2_ID"))
        .select("CRASH_ID")
        .distinct()
        .withColumn("alcohol", F.lit(True))
    )
    cur = _current(crashes, "CNTY_NAME", "CRASH_TS", "DEATH_CNT")
    tagged = cur.join(alcohol, "CRASH_ID", "left")
    is_alc = F.coalesce(F.col("alcohol"), F.lit(False))
    out = tagged.groupBy(upper_trim("CNTY_NAME").alias("county"), F.year("CRASH_TS").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("crash_count"),
        F.count_if(is_alc).alias("alcohol_crashes"),
        _sum_or_zero(F.when(is_alc, count_or_zero("DEATH_CNT"))).alias("alcohol_deaths"),
    )
    return out.withColumn("alcohol_share", share("alcohol_crashes", "crash_count"))


# Reference SQL (DuckDB dialect, tables as views under their own names); the tests compare
# the Spark plans above with it.
_NUM = r"TRY_CAST(NULLIF(regexp_extract({0}, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT)"
_UPPER_TRIM = r"upper(regexp_replace({0}, '^\s+|\s+$', '', 'g'))"
_CURRENT = "(SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1)"

LATEST_CRASH_REPORTS_SQL = f"""
SELECT c.*, CAST(v.n AS INT) AS n_versions FROM {_CURRENT} c
JOIN (SELECT CRASH_ID, count(DISTINCT RPT_VERSION) AS n FROM crashes GROUP BY 1) v USING (CRASH_ID)
"""

CASUALTIES_BY_COUNTY_MONTH_SQL = f"""
SELECT {_UPPER_TRIM.format('CNTY_NAME')} AS county, CAST(date_trunc('month', CRASH_TS) AS DATE) AS month,
       count(*)::BIGINT AS crash_count, coalesce(sum({_NUM.format('DEATH_CNT')}), 0)::BIGINT AS deaths,
       coalesce(sum({_NUM.format('TOT_INJRY_CNT')}), 0)::BIGINT AS injuries
FROM {_CURRENT} GROUP BY 1, 2
"""

CRASH_COUNTS_BY_HOUR_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(CRASH_TS) + 1 AS INT) AS day_of_week, CAST(hour(CRASH_TS) AS INT) AS hour,
       count(*)::BIGINT AS crash_count, count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL')::BIGINT AS fatal_count
FROM {_CURRENT} GROUP BY 1, 2
"""

CRASH_GEO_GRID_COUNTS_SQL = f"""
SELECT CAST(floor(LATITUDE * 10) AS INT) AS lat_cell, CAST(floor(LONGITUDE * 10) AS INT) AS lon_cell,
       count(*)::BIGINT AS crash_count, sum(coalesce({_NUM.format('DEATH_CNT')}, 0))::BIGINT AS deaths
FROM {_CURRENT}
WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0 AND LONGITUDE = 0)
GROUP BY 1, 2
"""

COUNTY_CITY_ROLLUP_SQL = f"""
WITH c AS (SELECT {_UPPER_TRIM.format('CNTY_NAME')} AS county, CITY_NAME AS city,
                  coalesce({_NUM.format('DEATH_CNT')}, 0) AS d FROM {_CURRENT})
SELECT 'city' AS level, county, city, count(*)::BIGINT AS crash_count, sum(d)::BIGINT AS deaths FROM c GROUP BY county, city
UNION ALL
SELECT 'county', county, NULL, count(*)::BIGINT, sum(d)::BIGINT FROM c GROUP BY county
UNION ALL
SELECT 'all', NULL, NULL, count(*)::BIGINT, sum(d)::BIGINT FROM c
"""

RUNNING_DEATHS_BY_COUNTY_SQL = f"""
WITH m AS (SELECT {_UPPER_TRIM.format('CNTY_NAME')} AS county, CAST(date_trunc('month', CRASH_TS) AS DATE) AS month,
                  sum(coalesce({_NUM.format('DEATH_CNT')}, 0))::BIGINT AS deaths
           FROM {_CURRENT} GROUP BY 1, 2)
SELECT county, month, deaths,
       sum(deaths) OVER (PARTITION BY county ORDER BY month)::BIGINT AS running_deaths,
       sum(deaths) OVER (PARTITION BY county, year(month) ORDER BY month)::BIGINT AS year_to_date
FROM m
"""

ROLLING_7DAY_CRASHES_SQL = f"""
WITH d AS (SELECT CAST(CRASH_TS AS DATE) AS day, count(*) AS n FROM {_CURRENT} GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT cal.day, coalesce(d.n, 0)::BIGINT AS crash_count FROM cal LEFT JOIN d USING (day))
SELECT day, crash_count,
       sum(crash_count) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT AS crashes_7d
FROM f
"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH m AS (SELECT {_UPPER_TRIM.format('CNTY_NAME')} AS county, CAST(date_trunc('month', CRASH_TS) AS DATE) AS month,
                  count(*) AS n FROM {_CURRENT} GROUP BY 1, 2),
s AS (SELECT county, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM m GROUP BY county),
f AS (SELECT s.county, s.month, coalesce(m.n, 0)::BIGINT AS crash_count FROM s LEFT JOIN m USING (county, month))
SELECT county, month, crash_count,
       lag(crash_count) OVER (PARTITION BY county ORDER BY month) AS previous_count,
       crash_count - lag(crash_count) OVER (PARTITION BY county ORDER BY month) AS change
FROM f
"""

REPORT_LATENCY_BY_COUNTY_SQL = f"""
WITH r AS (SELECT DISTINCT CRASH_ID, CNTY_NAME, CRASH_TS, SUBMIT_TS FROM crashes WHERE RPT_VERSION = 1),
h AS (SELECT CRASH_ID, {_UPPER_TRIM.format('CNTY_NAME')} AS county,
             (epoch_us(SUBMIT_TS) - epoch_us(CRASH_TS)) / 3.6e9 AS h FROM r)
SELECT county, count(DISTINCT CRASH_ID)::BIGINT AS reports,
       quantile_cont(h, 0.5) AS median_latency_hours,
       avg(CASE WHEN h > 720 THEN 1.0 ELSE 0.0 END) AS late_share
FROM h GROUP BY county
"""

SEVERITY_BY_WEATHER_LIGHT_SQL = f"""
SELECT WTHR_COND_ID AS weather, LIGHT_COND_ID AS light, count(*)::BIGINT AS crash_count,
       count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL')::BIGINT AS fatal_count,
       (count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL'))::DOUBLE / count(*) AS fatal_share
FROM {_CURRENT} GROUP BY 1, 2
"""

FATAL_SHARE_BY_SPEED_LIMIT_SQL = rf"""
WITH s AS (SELECT TRY_CAST(NULLIF(regexp_extract(CRASH_SPEED_LIMIT, '^\s*([0-9]+)\s*$', 1), '') AS BIGINT) AS v,
                  CRASH_SEV_ID FROM {_CURRENT})
SELECT CAST(CASE WHEN v BETWEEN 5 AND 90 THEN v END AS INT) AS speed_limit, count(*)::BIGINT AS crash_count,
       count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL')::BIGINT AS fatal_count,
       (count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL'))::DOUBLE / count(*) AS fatal_share
FROM s GROUP BY 1
"""

ALCOHOL_CRASHES_BY_COUNTY_YEAR_SQL = f"""
WITH a AS (SELECT DISTINCT CRASH_ID FROM units
           WHERE CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR CONTRIB_FACTR_1_ID LIKE '%DRINKING%'
              OR CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%' OR CONTRIB_FACTR_2_ID LIKE '%DRINKING%'),
c AS (SELECT {_UPPER_TRIM.format('CNTY_NAME')} AS county, CAST(year(CRASH_TS) AS INT) AS year,
             a.CRASH_ID IS NOT NULL AS alc, coalesce({_NUM.format('DEATH_CNT')}, 0) AS d
      FROM {_CURRENT} cur LEFT JOIN a USING (CRASH_ID))
SELECT county, year, count(*)::BIGINT AS crash_count, count(*) FILTER (WHERE alc)::BIGINT AS alcohol_crashes,
       coalesce(sum(d) FILTER (WHERE alc), 0)::BIGINT AS alcohol_deaths,
       (count(*) FILTER (WHERE alc))::DOUBLE / count(*) AS alcohol_share
FROM c GROUP BY 1, 2
"""

DEATH_COUNT_RESTATEMENTS_SQL = r"""
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(SUBMIT_TS)) + INTERVAL 1 MONTH,
                                date_trunc('month', max(SUBMIT_TS)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of
  FROM crashes),
known AS (
  SELECT as_of, CRASH_TS, DEATH_CNT FROM months JOIN crashes ON SUBMIT_TS < as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, CRASH_ID ORDER BY RPT_VERSION DESC) = 1)
SELECT CAST(date_trunc('month', CRASH_TS) AS DATE) AS crash_month, CAST(as_of AS DATE) AS as_of, count(*)::BIGINT AS crash_count,
       sum(coalesce(TRY_CAST(NULLIF(regexp_extract(DEATH_CNT, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT), 0))::BIGINT AS deaths
FROM known GROUP BY 1, 2
"""
