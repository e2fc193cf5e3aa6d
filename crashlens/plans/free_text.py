"""Questions over officers' free text: charges and damaged property."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.text import normalise_spacing, with_normalised_text
from crashlens.functions.values import upper_trim
from crashlens.operators.rows import distinct_persons, distinct_units
from crashlens.operators.versions import latest_reports
from crashlens.plans.vehicles import NOT_FACTORS

# Charge categories, first match wins, as (category, words any of which the normalised
# text contains).
CHARGE_CATEGORIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("speed", ("SPEED",)),
    ("alcohol", ("INTOXICATED", "ALCOHOL", "OPEN CONTAINER")),
    ("licence", ("LICENSE",)),
    ("insurance", ("INSURANCE", "FINANCIAL RESPONSIBILITY")),
)


def charge_category(text: Column, categories=CHARGE_CATEGORIES) -> Column:
    """Category of a normalised charge; ``other`` when none matches, ``missing`` when NULL."""
    out = F.when(text.isNull(), "missing")
    for name, words in categories:
        hit = text.contains(words[0])
        for w in words[1:]:
            hit = hit | text.contains(w)
        out = out.when(hit, name)
    return out.otherwise("other")


def charge_category_counts(charges: DataFrame) -> DataFrame:
    """Distinct charge rows and distinct charged persons per charge category."""
    rows = with_normalised_text(charges.distinct(), "CHARGE", "_text").withColumn("category", charge_category(F.col("_text")))
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("charge_count"),
        F.count_distinct("CRASH_ID", "UNIT_NBR", "PRSN_NBR").alias("persons"),
    )


def top_charges_by_county(charges: DataFrame, crashes: DataFrame) -> DataFrame:
    """Distinct charge rows per category in the county of the current crash report, with the
    category's share of the county and its rank there (ties share one).

    Charges are counted per crash before they meet the reports. Those of unknown crashes are
    left out."""
    rows = with_normalised_text(charges.distinct(), "CHARGE", "_text")
    per_crash = rows.groupBy("CRASH_ID", charge_category(F.col("_text")).alias("category")).agg(F.count("*").alias("n"))
    counties = latest_reports(crashes, ["CNTY_NAME"]).select("CRASH_ID", upper_trim("CNTY_NAME").alias("county"))
    counts = per_crash.join(counties, "CRASH_ID").groupBy("county", "category").agg(F.sum("n").alias("charge_count"))
    county = Window.partitionBy("county")
    return counts.select(
        "county", "category", "charge_count",
        (F.col("charge_count").cast("double") / F.sum("charge_count").over(county)).alias("charge_share"),
        F.rank().over(county.orderBy(F.desc("charge_count"))).alias("rank"),
    )


def charge_text_frequency(charges: DataFrame) -> DataFrame:
    """Every normalised charge text with its row count (repeats included) and crash count."""
    texts = with_normalised_text(charges.select("CRASH_ID", "CHARGE"), "CHARGE", "charge").where(F.col("charge").isNotNull())
    return texts.groupBy("charge").agg(
        F.count(F.lit(1)).alias("charge_count"), F.count_distinct("CRASH_ID").alias("crash_count")
    )


def approx_top_charge_texts(charges: DataFrame, n: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``n`` most frequent normalised charge texts, estimated in one pass.

    Each task tracks at most ``tracked`` texts, whatever number there is. Estimates are within
    ``3.5 / tracked`` of all rows, so every text above ``1 / n`` of them is listed.
    """
    texts = with_normalised_text(charges.select("CHARGE"), "CHARGE", "charge").where("charge is not null")
    top = texts.agg(F.expr(f"approx_top_k(charge, {n}, {tracked})").alias("top"))
    return top.select(F.inline("top")).toDF("charge", "count_estimate")


def speeding_charges_by_licence_state(charges: DataFrame, persons: DataFrame, text: str = "SPEED") -> DataFrame:
    """Speed-related distinct charge rows and charged persons per driver licence state.

    A charge without a matching person has a NULL state.
    """
    key = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
    per_person = (
        charges.distinct()
        .where(F.upper(F.col("CHARGE")).contains(text.upper()))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    states = distinct_persons(persons, "DRVR_LIC_STATE_ID")
    matched = per_person.join(states, key, "left")
    return matched.groupBy(F.col("DRVR_LIC_STATE_ID").alias("licence_state")).agg(
        F.sum("n").cast("bigint").alias("charge_count"), F.count(F.lit(1)).alias("persons")
    )


def charge_rate_by_contributing_factor(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Per contributing factor: citing units, those with a charged driver, and the share."""
    rows = distinct_units(units, "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")
    cited = (
        rows.select("CRASH_ID", "UNIT_NBR", F.explode(F.array("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")).alias("factor"))
        .where(F.col("factor").isNotNull() & ~F.col("factor").isin(*NOT_FACTORS))
        .distinct()
    )
    charged = (
        charges.where(F.col("CHARGE").isNotNull())
        .select("CRASH_ID", "UNIT_NBR")
        .distinct()
        .withColumn("charged", F.lit(True))
    )
    tagged = cited.join(charged, ["CRASH_ID", "UNIT_NBR"], "left")
    out = tagged.groupBy("factor").agg(
        F.count(F.lit(1)).alias("units"), F.count_if(F.col("charged").isNotNull()).alias("charged_units")
    )
    return out.withColumn("charged_share", F.col("charged_units").cast("double") / F.col("units"))


def duplicate_citation_numbers(charges: DataFrame, min_rows: int = 2) -> DataFrame:
    """Citation numbers (trimmed) carried by at least ``min_rows`` distinct charge rows."""
    citation = F.regexp_replace(F.col("CITATION_NBR"), r"^\s+|\s+$", "")
    rows = charges.where(F.col("CITATION_NBR").isNotNull()).distinct()
    return (
        rows.groupBy(citation.alias("citation"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("CRASH_ID").alias("crash_count"))
        .where(F.col("row_count") >= min_rows)
    )


def property_damage_frequency(damages: DataFrame) -> DataFrame:
    """Mentions and crashes per normalised damaged-property text (NULL a group)."""
    rows = damages.distinct().select("CRASH_ID", normalise_spacing("DAMAGED_PROPERTY").alias("property"))
    return rows.groupBy("property").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("CRASH_ID").alias("crash_count")
    )



# Reference SQL (DuckDB dialect, tables as views under their own names); the tests compare
# the Spark plans above with it. DuckDB has no NFKC function, so this SQL spells out
# the compatibility characters that occur in charge text (no-break space) next to dashes.
_NORM = (
    r"NULLIF(upper(trim(regexp_replace(regexp_replace({0}, '[\x{{2010}}-\x{{2015}}\x{{2212}}\x{{FE58}}\x{{FE63}}\x{{FF0D}}]', '-', 'g'),"
    r" '[\s\x{{00A0}}\x{{2007}}\x{{202F}}\x{{3000}}]+', ' ', 'g'))), '')"
)

CHARGE_TEXT_FREQUENCY_SQL = f"""
SELECT charge, count(*)::BIGINT AS charge_count, count(DISTINCT CRASH_ID)::BIGINT AS crash_count
FROM (SELECT CRASH_ID, {_NORM.format('CHARGE')} AS charge FROM charges) WHERE charge IS NOT NULL GROUP BY 1
"""

_CATEGORY = """CASE WHEN t IS NULL THEN 'missing' WHEN t LIKE '%SPEED%' THEN 'speed'
            WHEN t LIKE '%INTOXICATED%' OR t LIKE '%ALCOHOL%' OR t LIKE '%OPEN CONTAINER%' THEN 'alcohol'
            WHEN t LIKE '%LICENSE%' THEN 'licence'
            WHEN t LIKE '%INSURANCE%' OR t LIKE '%FINANCIAL RESPONSIBILITY%' THEN 'insurance' ELSE 'other' END"""

TOP_CHARGES_BY_COUNTY_SQL = rf"""
WITH c AS (SELECT CRASH_ID, {_NORM.format('CHARGE')} AS t FROM (SELECT DISTINCT * FROM charges)),
k AS (SELECT CRASH_ID, upper(regexp_replace(CNTY_NAME, '^\s+|\s+$', '', 'g')) AS county FROM crashes
      QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1),
n AS (SELECT county, {_CATEGORY} AS category, count(*)::BIGINT AS charge_count FROM c JOIN k USING (CRASH_ID) GROUP BY 1, 2)
SELECT *, charge_count / sum(charge_count) OVER (PARTITION BY county) AS charge_share,
       rank() OVER (PARTITION BY county ORDER BY charge_count DESC)::INT AS rank
FROM n
"""

CHARGE_CATEGORY_COUNTS_SQL = f"""
WITH c AS (SELECT *, {_NORM.format('CHARGE')} AS t FROM (SELECT DISTINCT * FROM charges))
SELECT {_CATEGORY} AS category,
       count(*)::BIGINT AS charge_count, count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR))::BIGINT AS persons
FROM c GROUP BY 1
"""

SPEEDING_CHARGES_BY_LICENCE_STATE_SQL = """
SELECT p.DRVR_LIC_STATE_ID AS licence_state, count(*)::BIGINT AS charge_count,
       count(DISTINCT (c.CRASH_ID, c.UNIT_NBR, c.PRSN_NBR))::BIGINT AS persons
FROM (SELECT DISTINCT * FROM charges) c
LEFT JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_STATE_ID FROM primary_person) p
  ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
WHERE upper(c.CHARGE) LIKE '%SPEED%' GROUP BY 1
"""

CHARGE_RATE_BY_CONTRIBUTING_FACTOR_SQL = """
WITH f AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, factor FROM (
             SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID AS factor FROM units
             UNION ALL SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_2_ID FROM units)
           WHERE factor IS NOT NULL AND factor NOT IN ('NA', 'NONE')),
c AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM charges WHERE CHARGE IS NOT NULL)
SELECT factor, count(*)::BIGINT AS units, count(c.CRASH_ID)::BIGINT AS charged_units,
       count(c.CRASH_ID)::DOUBLE / count(*) AS charged_share
FROM f LEFT JOIN c USING (CRASH_ID, UNIT_NBR) GROUP BY 1
"""

DUPLICATE_CITATION_NUMBERS_SQL = r"""
SELECT regexp_replace(CITATION_NBR, '^\s+|\s+$', '', 'g') AS citation, count(*)::BIGINT AS row_count,
       count(DISTINCT CRASH_ID)::BIGINT AS crash_count
FROM (SELECT DISTINCT * FROM charges WHERE CITATION_NBR IS NOT NULL) GROUP BY 1 HAVING count(*) >= 2
"""

PROPERTY_DAMAGE_FREQUENCY_SQL = r"""
SELECT upper(trim(regexp_replace(DAMAGED_PROPERTY, '[\s\x{00A0}\x{2007}\x{202F}\x{3000}]+', ' ', 'g'))) AS property,
       count(*)::BIGINT AS mentions, count(DISTINCT CRASH_ID)::BIGINT AS crash_count
FROM (SELECT DISTINCT * FROM damages) GROUP BY 1
"""
