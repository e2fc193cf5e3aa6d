"""Questions over vehicle units: crash size, pile-ups, body styles, makes, VINs, damage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.values import above_zero, clean_vin, share, upper_trim, whole_number
from crashlens.operators.ranking import competition_rank, dense_rank_within
from crashlens.operators.rows import distinct_units
from crashlens.operators.versions import latest_reports

# Contributing-factor values that cite no factor.
NOT_FACTORS = ("NA", "NONE")


def units_per_crash(units: DataFrame) -> DataFrame:
    """Distinct ``UNIT_NBR`` per ``CRASH_ID`` (repeated rows count once)."""
    return distinct_units(units).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("unit_count"))


def units_per_crash_histogram(units: DataFrame) -> DataFrame:
    """How many crashes have exactly n distinct units, for every n that occurs."""
    return units_per_crash(units).groupBy("unit_count").agg(F.count(F.lit(1)).alias("crash_count"))


def pileup_crashes(units: DataFrame, crashes: DataFrame, min_units: int = 10) -> DataFrame:
    """Crashes with at least ``min_units`` distinct units, with time, county and deaths.

    Time and county come from the highest report version; both are NULL for a crash
    without a report.
    """
    per_crash = (
        distinct_units(units, "DEATH_CNT")
        .groupBy("CRASH_ID")
        .agg(
            F.count(F.lit(1)).alias("unit_count"),
            F.coalesce(F.sum(whole_number("DEATH_CNT")), F.lit(0)).cast("bigint").alias("deaths"),
        )
        .where(F.col("unit_count") >= min_units)
    )
    reports = latest_reports(crashes.select("CRASH_ID", "RPT_VERSION", "CRASH_TS", "CNTY_NAME"), ["CRASH_TS", "CNTY_NAME"])
    return per_crash.join(reports, "CRASH_ID", "left").select("CRASH_ID", "unit_count", "CRASH_TS", "CNTY_NAME", "deaths")


def fatality_rate_by_body_style(units: DataFrame) -> DataFrame:
    """Per body style (NULL a group): distinct unit rows, those with a death, and the share."""
    out = distinct_units(units, "VEH_BODY_STYL_ID", "DEATH_CNT").groupBy(F.col("VEH_BODY_STYL_ID").alias("body_style")).agg(
        F.count(F.lit(1)).alias("unit_count"), F.count_if(above_zero("DEATH_CNT")).alias("fatal_units")
    )
    return out.withColumn("fatal_share", share("fatal_units", "unit_count"))


def hit_and_run_share_by_county(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Per county of the current crash report: distinct unit rows, hit-and-run ones, share."""
    county = latest_reports(crashes.select("CRASH_ID", "RPT_VERSION", "CNTY_NAME"), ["CNTY_NAME"])
    # Reduce units to distinct rows first, then to a per-crash tally, before meeting crashes.
    per_crash = distinct_units(units, "VEH_HNR_FL").groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("VEH_HNR_FL") == "Y").alias("h")
    )
    out = per_crash.join(county, "CRASH_ID").groupBy(upper_trim("CNTY_NAME").alias("county")).agg(
        F.sum("n").cast("bigint").alias("unit_count"), F.sum("h").cast("bigint").alias("hnr_units")
    )
    return out.withColumn("hnr_share", share("hnr_units", "unit_count"))


def factor_mentions(units: DataFrame) -> DataFrame:
    """One row per factor mention of distinct unit rows: ``CRASH_ID, UNIT_NBR, factor``."""
    rows = distinct_units(units, "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")
    mentions = rows.select(
        "CRASH_ID", "UNIT_NBR", F.explode(F.array("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")).alias("factor")
    )
    return mentions.where(F.col("factor").isNotNull() & ~F.col("factor").isin(*NOT_FACTORS))


def contributing_factor_ranking(units: DataFrame) -> DataFrame:
    """Every factor with its mentions, citing units and competition rank by mentions."""
    counts = factor_mentions(units).groupBy("factor").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("CRASH_ID", "UNIT_NBR").alias("units")
    )
    return competition_rank(counts, "mentions").select("factor", "mentions", "units", "rank")


def vin_crashes(units: DataFrame) -> DataFrame:
    """Distinct ``(vin, CRASH_ID)`` with ``vin`` cleaned; placeholder and empty VINs dropped."""
    return units.select(clean_vin("VIN").alias("vin"), "CRASH_ID").where(F.col("vin").isNotNull()).distinct()


def repeat_vin_vehicles(units: DataFrame, min_crashes: int = 2) -> DataFrame:
    """VINs seen in at least ``min_crashes`` distinct crashes, with first and last crash id."""
    return (
        vin_crashes(units)
        .groupBy("vin")
        .agg(
            F.count(F.lit(1)).alias("crash_count"),
            F.min("CRASH_ID").alias("first_crash_id"),
            F.max("CRASH_ID").alias("last_crash_id"),
        )
        .where(F.col("crash_count") >= min_crashes)
    )


def vehicle_age_distribution(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Distinct units by age of the vehicle at the crash (crash year - model year)."""
    years = latest_reports(crashes.select("CRASH_ID", "RPT_VERSION", "CRASH_TS"), ["CRASH_TS"]).select(
        "CRASH_ID", F.year("CRASH_TS").alias("crash_year")
    )
    model = F.regexp_extract(F.col("VEH_MOD_YEAR"), r"^\s*([0-9]{4})\s*$", 1)
    # Tally units per crash and model year before meeting the crash year, so a crash with
    # very many units joins as a few rows.
    tallies = (
        distinct_units(units, "VEH_MOD_YEAR", "DEATH_CNT")
        .groupBy("CRASH_ID", F.when(model != "", model.cast("int")).alias("model_year"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(above_zero("DEATH_CNT")).alias("f"))
    )
    rows = tallies.join(years, "CRASH_ID", "left")
    usable = F.col("model_year").between(F.lit(1900), F.col("crash_year") + 1)
    age = F.when(usable, F.col("crash_year") - F.col("model_year")).cast("int")
    return rows.groupBy(age.alias("vehicle_age")).agg(
        F.sum("n").cast("bigint").alias("unit_count"), F.sum("f").cast("bigint").alias("fatal_units")
    )


def damage_level(col: str) -> Column:
    """The number after ``DAMAGED `` at the start of a damage label, else NULL."""
    digits = F.regexp_extract(F.col(col), r"^DAMAGED ([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def damage_scale_histogram(units: DataFrame) -> DataFrame:
    """Distinct units by the worse (larger) of their two damage levels; NULL when neither rates."""
    worst = F.greatest(damage_level("VEH_DMAG_SCL_1_ID"), damage_level("VEH_DMAG_SCL_2_ID"))
    rows = distinct_units(units, "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")
    return rows.groupBy(worst.alias("damage_level")).agg(F.count(F.lit(1)).alias("unit_count"))


def make_state_cube(units: DataFrame) -> DataFrame:
    """Unit counts for every (make, state), per make, per state and overall.

    ``make_all`` / ``state_all`` mark totalled dimensions, so NULL makes and states stay
    ordinary groups.
    """
    cube = (
        distinct_units(units, "VEH_MAKE_ID", "VEH_LIC_STATE_ID")
        .select(F.col("VEH_MAKE_ID").alias("make"), F.col("VEH_LIC_STATE_ID").alias("state"))
        .cube("make", "state")
        .agg(
            F.count(F.lit(1)).alias("unit_count"),
            F.grouping("make").alias("_gm"),
            F.grouping("state").alias("_gs"),
        )
    )
    return cube.select(
        "make", "state", (F.col("_gm") == 1).alias("make_all"), (F.col("_gs") == 1).alias("state_all"), "unit_count"
    )


def top_makes_per_state(units: DataFrame, max_rank: int = 3) -> DataFrame:
    """The leading makes per plate state by distinct units, dense ranks 1..max_rank (ties kept)."""
    counts = (
        distinct_units(units, "VEH_MAKE_ID", "VEH_LIC_STATE_ID")
        .where(F.col("VEH_MAKE_ID") != "NA")
        .groupBy(F.col("VEH_LIC_STATE_ID").alias("state"), F.col("VEH_MAKE_ID").alias("make"))
        .agg(F.count(F.lit(1)).alias("unit_count"))
    )
    return dense_rank_within(counts, ["state"], "unit_count", max_rank)


def make_name_variants(units: DataFrame) -> DataFrame:
    """Makes written more than one way: canonical (trimmed, upper-cased) spelling, raw
    spellings, all rows under it and rows whose raw text differs from it."""
    raw = units.where(F.col("VEH_MAKE_ID").isNotNull()).groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n"))
    canon = raw.withColumn("canonical", upper_trim("VEH_MAKE_ID"))
    return (
        canon.groupBy("canonical")
        .agg(
            F.count(F.lit(1)).alias("variant_count"),
            F.sum("n").cast("bigint").alias("unit_rows"),
            F.coalesce(F.sum(F.when(F.col("VEH_MAKE_ID") != F.col("canonical"), F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias("variant_rows"),
        )
        .where(F.col("variant_count") >= 2)
    )


def approx_distinct_vins_by_make(units: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct cleaned VINs per make (HyperLogLog++, ``relative_sd`` std. error)."""
    v = clean_vin("VIN")
    return (
        units.where(v.isNotNull())
        .groupBy(F.col("VEH_MAKE_ID").alias("make"))
        .agg(F.approx_count_distinct(v, relative_sd).cast("double").alias("vin_estimate"))
    )


def unit_sample_by_body_style(units: DataFrame, per_style: int = 20, seed: int = 17) -> DataFrame:
    """A reproducible sample of up to ``per_style`` distinct units per body style.

    Units are ordered within their style by a seeded hash of ``(CRASH_ID, UNIT_NBR)`` and
    the first ``per_style`` kept, so the sample does not depend on partitioning or row
    order. Spark keeps at most ``per_style`` rows per style in each task before the
    shuffle, so even a style holding most units moves only a few rows.
    """
    cols = ("VEH_BODY_STYL_ID", "VIN", "VEH_MAKE_ID", "VEH_MOD_YEAR", "DEATH_CNT", "TOT_INJRY_CNT")
    keyed = distinct_units(units, *cols).withColumn(
        "sample_key", F.xxhash64(F.lit(seed), "CRASH_ID", "UNIT_NBR")
    )
    w = Window.partitionBy("VEH_BODY_STYL_ID").orderBy("sample_key", "CRASH_ID", "UNIT_NBR")
    picked = keyed.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= per_style)
    return picked.select(
        F.col("VEH_BODY_STYL_ID").alias("body_style"),
        F.col("sample_rank").cast("int").alias("sample_rank"),
        "CRASH_ID",
        "UNIT_NBR",
        "VIN",
        "VEH_MAKE_ID",
        "VEH_MOD_YEAR",
        "DEATH_CNT",
        "TOT_INJRY_CNT",
    )


# Reference SQL (DuckDB dialect, tables as views under their own names); the tests compare
# the Spark plans above with it.
_NUM = r"TRY_CAST(NULLIF(regexp_extract({0}, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT)"
_CURRENT = "(SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1)"
_VIN = r"CASE WHEN upper(trim(VIN)) <> '' AND NOT regexp_matches(upper(trim(VIN)), '^0+$') THEN upper(trim(VIN)) END"

UNITS_PER_CRASH_HISTOGRAM_SQL = """
SELECT unit_count, count(*)::BIGINT AS crash_count
FROM (SELECT CRASH_ID, count(DISTINCT UNIT_NBR)::BIGINT AS unit_count FROM units GROUP BY 1) GROUP BY 1
"""

PILEUP_CRASHES_SQL = f"""
WITH u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR)::BIGINT AS unit_count,
                  coalesce(sum({_NUM.format('DEATH_CNT')}), 0)::BIGINT AS deaths
           FROM (SELECT DISTINCT * FROM units) GROUP BY 1 HAVING count(DISTINCT UNIT_NBR) >= 10)
SELECT u.CRASH_ID, u.unit_count, c.CRASH_TS, c.CNTY_NAME, u.deaths FROM u LEFT JOIN {_CURRENT} c USING (CRASH_ID)
"""

FATALITY_RATE_BY_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID AS body_style, count(*)::BIGINT AS unit_count,
       count(*) FILTER (WHERE {_NUM.format('DEATH_CNT')} > 0)::BIGINT AS fatal_units,
       (count(*) FILTER (WHERE {_NUM.format('DEATH_CNT')} > 0))::DOUBLE / count(*) AS fatal_share
FROM (SELECT DISTINCT * FROM units) GROUP BY 1
"""

HIT_AND_RUN_SHARE_BY_COUNTY_SQL = rf"""
SELECT upper(regexp_replace(c.CNTY_NAME, '^\s+|\s+$', '', 'g')) AS county, count(*)::BIGINT AS unit_count,
       count(*) FILTER (WHERE u.VEH_HNR_FL = 'Y')::BIGINT AS hnr_units,
       (count(*) FILTER (WHERE u.VEH_HNR_FL = 'Y'))::DOUBLE / count(*) AS hnr_share
FROM (SELECT DISTINCT * FROM units) u JOIN {_CURRENT} c USING (CRASH_ID) GROUP BY 1
"""

CONTRIBUTING_FACTOR_RANKING_SQL = """
WITH u AS (SELECT DISTINCT * FROM units),
m AS (SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID AS factor FROM u
      UNION ALL SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_2_ID FROM u),
f AS (SELECT factor, count(*)::BIGINT AS mentions, count(DISTINCT (CRASH_ID, UNIT_NBR))::BIGINT AS units
      FROM m WHERE factor IS NOT NULL AND factor NOT IN ('NA', 'NONE') GROUP BY 1)
SELECT factor, mentions, units, CAST(rank() OVER (ORDER BY mentions DESC) AS INT) AS rank FROM f
"""

REPEAT_VIN_VEHICLES_SQL = f"""
SELECT vin, count(DISTINCT CRASH_ID)::BIGINT AS crash_count, min(CRASH_ID) AS first_crash_id,
       max(CRASH_ID) AS last_crash_id
FROM (SELECT {_VIN} AS vin, CRASH_ID FROM units) WHERE vin IS NOT NULL
GROUP BY vin HAVING count(DISTINCT CRASH_ID) >= 2
"""

VEHICLE_AGE_DISTRIBUTION_SQL = rf"""
WITH u AS (SELECT DISTINCT * FROM units),
y AS (SELECT CRASH_ID, year(CRASH_TS) AS cy FROM {_CURRENT}),
m AS (SELECT u.*, y.cy, TRY_CAST(NULLIF(regexp_extract(VEH_MOD_YEAR, '^\s*([0-9]{{4}})\s*$', 1), '') AS INT) AS my
      FROM u LEFT JOIN y USING (CRASH_ID))
SELECT CAST(CASE WHEN my BETWEEN 1900 AND cy + 1 THEN cy - my END AS INT) AS vehicle_age,
       count(*)::BIGINT AS unit_count, count(*) FILTER (WHERE {_NUM.format('DEATH_CNT')} > 0)::BIGINT AS fatal_units
FROM m GROUP BY 1
"""

DAMAGE_SCALE_HISTOGRAM_SQL = """
SELECT CAST(greatest(TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_1_ID, '^DAMAGED ([0-9]+)', 1), '') AS INT),
                     TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_2_ID, '^DAMAGED ([0-9]+)', 1), '') AS INT)) AS INT)
       AS damage_level, count(*)::BIGINT AS unit_count
FROM (SELECT DISTINCT * FROM units) GROUP BY 1
"""

MAKE_STATE_CUBE_SQL = """
WITH u AS (SELECT DISTINCT * FROM units)
SELECT VEH_MAKE_ID AS make, VEH_LIC_STATE_ID AS state, false AS make_all, false AS state_all, count(*)::BIGINT AS unit_count FROM u GROUP BY 1, 2
UNION ALL SELECT VEH_MAKE_ID, NULL, false, true, count(*)::BIGINT FROM u GROUP BY 1
UNION ALL SELECT NULL, VEH_LIC_STATE_ID, true, false, count(*)::BIGINT FROM u GROUP BY 2
UNION ALL SELECT NULL, NULL, true, true, count(*)::BIGINT FROM u
"""

TOP_MAKES_PER_STATE_SQL = """
SELECT state, make, unit_count, rank FROM (
  SELECT VEH_LIC_STATE_ID AS state, VEH_MAKE_ID AS make, count(*)::BIGINT AS unit_count,
         CAST(dense_rank() OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY count(*) DESC) AS INT) AS rank
  FROM (SELECT DISTINCT * FROM units) WHERE VEH_MAKE_ID <> 'NA' GROUP BY 1, 2)
WHERE rank <= 3
"""

MAKE_NAME_VARIANTS_SQL = r"""
WITH r AS (SELECT VEH_MAKE_ID AS raw, upper(regexp_replace(VEH_MAKE_ID, '^\s+|\s+$', '', 'g')) AS canonical
           FROM units WHERE VEH_MAKE_ID IS NOT NULL)
SELECT canonical, count(DISTINCT raw)::BIGINT AS variant_count, count(*)::BIGINT AS unit_rows,
       count(*) FILTER (WHERE raw <> canonical)::BIGINT AS variant_rows
FROM r GROUP BY 1 HAVING count(DISTINCT raw) >= 2
"""
