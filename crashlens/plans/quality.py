"""Data-quality jobs: repeated rows, unreadable counts, orphans, coverage, postal codes.

Jobs that produce cleaned tables write them under an output folder given by the caller and
report counts read back from what was written, so the report describes the stored data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.values import is_valid_zip, unreadable_count, whole_number

COUNT_COLUMNS = ("DEATH_CNT", "TOT_INJRY_CNT")
CHILD_TABLES = ("units", "primary_person", "charges", "damages", "endorsements", "restrictions")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _counts(**frames: DataFrame) -> DataFrame:
    """One row with the row count of each named frame, from one aggregation over a union."""
    names = list(frames)
    tagged = [
        df.select(*[F.lit(1 if n == name else 0).alias(n) for n in names]) for name, df in frames.items()
    ]
    return _union(tagged).agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def dedupe_repeated_rows(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_base: str, fmt: str = "parquet"
) -> DataFrame:
    """Write one copy of each distinct row of every table to ``output_base/<table>``.

    Rows repeat when every column is equal, NULL equal to NULL, text compared exactly.
    Returns ``table_name, rows_in, rows_out, rows_removed`` with ``rows_out`` counted from
    the written tables.
    """
    base = output_base.rstrip("/")
    parts = []
    for name, df in tables.items():
        df.distinct().write.mode("overwrite").format(fmt).save(f"{base}/{name}")
        written = spark.read.format(fmt).load(f"{base}/{name}")
        rows = _counts(rows_in=df, rows_out=written)
        parts.append(
            rows.select(
                F.lit(name).alias("table_name"),
                "rows_in",
                "rows_out",
                (F.col("rows_in") - F.col("rows_out")).alias("rows_removed"),
            )
        )
    return _union(parts)


def failing_count_columns(columns=COUNT_COLUMNS) -> Column:
    """Array of the names of count columns whose non-NULL text has no whole-number value."""
    flags = [F.when(unreadable_count(c), F.lit(c)) for c in columns]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def split_bad_counts(df: DataFrame, columns=COUNT_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: clean rows with counts as ``bigint``; quarantined rows with
    their original text and ``failing_columns``. Every row lands on exactly one side."""
    tagged = df.withColumn("failing_columns", failing_count_columns(columns))
    bad = F.size("failing_columns") > 0
    clean = tagged.where(~bad).drop("failing_columns")
    for c in columns:
        clean = clean.withColumn(c, whole_number(c))
    return clean, tagged.where(bad)


def quarantine_bad_counts(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_base: str, fmt: str = "parquet"
) -> DataFrame:
    """Write ``<table>/clean`` and ``<table>/quarantine`` under ``output_base`` per table.

    Returns ``table_name, rows_in, rows_clean, rows_quarantined`` counted from the written
    tables.
    """
    base = output_base.rstrip("/")
    parts = []
    for name, df in tables.items():
        clean, bad = split_bad_counts(df)
        clean.write.mode("overwrite").format(fmt).save(f"{base}/{name}/clean")
        bad.write.mode("overwrite").format(fmt).save(f"{base}/{name}/quarantine")
        counts = _counts(
            rows_in=df,
            rows_clean=spark.read.format(fmt).load(f"{base}/{name}/clean"),
            rows_quarantined=spark.read.format(fmt).load(f"{base}/{name}/quarantine"),
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), "rows_in", "rows_clean", "rows_quarantined"))
    return _union(parts)


def orphan_child_rows(crashes: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """Per child table: rows naming a crash absent from ``crashes``, and their distinct crashes."""
    known = crashes.select("CRASH_ID").distinct()
    parts = []
    for name, df in children.items():
        per_crash = df.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n"))
        orphans = per_crash.join(known, "CRASH_ID", "left_anti")
        parts.append(
            orphans.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).alias("orphan_crashes"),
            ).select(F.lit(name).alias("table_name"), "orphan_rows", "orphan_crashes")
        )
    return _union(parts)


def crash_coverage(crashes: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """Reported crashes, and those without any unit, any person, or either."""
    ids = crashes.select("CRASH_ID").distinct()
    has_units = units.select("CRASH_ID").distinct().withColumn("u", F.lit(True))
    has_persons = persons.select("CRASH_ID").distinct().withColumn("p", F.lit(True))
    tagged = ids.join(has_units, "CRASH_ID", "left").join(has_persons, "CRASH_ID", "left")
    no_u, no_p = F.col("u").isNull(), F.col("p").isNull()
    return tagged.agg(
        F.count(F.lit(1)).alias("crash_count"),
        F.count_if(no_u).alias("without_units"),
        F.count_if(no_p).alias("without_persons"),
        F.count_if(no_u & no_p).alias("without_both"),
    )


def referential_checks(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Person rows without their unit; charge rows without their person (NULL keys never match)."""
    unit_keys = units.select("CRASH_ID", "UNIT_NBR").distinct()
    person_keys = persons.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct()
    unit_key, person_key = ["CRASH_ID", "UNIT_NBR"], ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]

    def tally(df: DataFrame, key: list[str]) -> DataFrame:
        return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))

    # Rows are tallied per key before the anti-joins; a NULL key part never matches.
    checks = {
        "persons_without_unit": tally(persons, unit_key).join(unit_keys, unit_key, "left_anti"),
        "charges_without_person": tally(charges, person_key).join(person_keys, person_key, "left_anti"),
    }
    return _union(
        [
            bad.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("bad_rows"),
                F.count_distinct("CRASH_ID").alias("bad_crashes"),
            ).select(F.lit(name).alias("check_name"), "bad_rows", "bad_crashes")
            for name, bad in checks.items()
        ]
    )


def zip_profile(df: DataFrame, col: str) -> DataFrame:
    """Rows, NULLs, valid five-digit codes, other values and distinct other values of ``col``."""
    z = F.col(col)
    valid = is_valid_zip(col)
    invalid = z.isNotNull() & ~valid
    return df.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(z.isNull()).alias("null_values"),
        F.count_if(valid).alias("valid"),
        F.count_if(invalid).alias("invalid"),
        F.count_distinct(F.when(invalid, z)).alias("distinct_invalid"),
    ).select(F.lit(col).alias("column_name"), "*")


def zip_code_validation(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Quality of driver ZIPs (all person rows) and owner ZIPs (all unit rows)."""
    return zip_profile(persons, "DRVR_ZIP").unionByName(zip_profile(units, "OWNR_ZIP"))


# Reference SQL (DuckDB dialect, tables as views under their own names); the tests compare
# the Spark plans above with it.
ORPHAN_CHILD_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS orphan_rows, count(DISTINCT CRASH_ID)::BIGINT AS orphan_crashes "
    f"FROM {t} WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM crashes)"
    for t in CHILD_TABLES
)

CRASH_COVERAGE_SQL = """
WITH c AS (SELECT DISTINCT CRASH_ID FROM crashes),
f AS (SELECT CRASH_ID, CRASH_ID IN (SELECT CRASH_ID FROM units) AS u,
             CRASH_ID IN (SELECT CRASH_ID FROM primary_person) AS p FROM c)
SELECT count(*)::BIGINT AS crash_count, count(*) FILTER (WHERE NOT u)::BIGINT AS without_units,
       count(*) FILTER (WHERE NOT p)::BIGINT AS without_persons,
       count(*) FILTER (WHERE NOT u AND NOT p)::BIGINT AS without_both
FROM f
"""

REFERENTIAL_CHECKS_SQL = """
SELECT 'persons_without_unit' AS check_name, count(*)::BIGINT AS bad_rows, count(DISTINCT CRASH_ID)::BIGINT AS bad_crashes
FROM primary_person p WHERE NOT EXISTS (
  SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
UNION ALL
SELECT 'charges_without_person', count(*)::BIGINT, count(DISTINCT CRASH_ID)::BIGINT
FROM charges c WHERE NOT EXISTS (
  SELECT 1 FROM primary_person p WHERE p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR)
"""

ZIP_CODE_VALIDATION_SQL = """
SELECT 'DRVR_ZIP' AS column_name, count(*)::BIGINT AS rows_total, count(*) FILTER (WHERE z IS NULL)::BIGINT AS null_values,
       count(*) FILTER (WHERE v)::BIGINT AS valid, count(*) FILTER (WHERE z IS NOT NULL AND NOT v)::BIGINT AS invalid,
       count(DISTINCT CASE WHEN z IS NOT NULL AND NOT v THEN z END)::BIGINT AS distinct_invalid
FROM (SELECT DRVR_ZIP AS z, coalesce(regexp_matches(DRVR_ZIP, '^[0-9]{5}$') AND DRVR_ZIP <> '00000', false) AS v
      FROM primary_person)
UNION ALL
SELECT 'OWNR_ZIP', count(*)::BIGINT, count(*) FILTER (WHERE z IS NULL)::BIGINT, count(*) FILTER (WHERE v)::BIGINT,
       count(*) FILTER (WHERE z IS NOT NULL AND NOT v)::BIGINT,
       count(DISTINCT CASE WHEN z IS NOT NULL AND NOT v THEN z END)::BIGINT
FROM (SELECT OWNR_ZIP AS z, coalesce(regexp_matches(OWNR_ZIP, '^[0-9]{5}$') AND OWNR_ZIP <> '00000', false) AS v
      FROM units)
"""

DEDUPE_REPEATED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS rows_out, "
    f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS rows_removed FROM {t}"
    for t in ("crashes",) + CHILD_TABLES
)

_BAD = (
    r"((DEATH_CNT IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(DEATH_CNT, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL)"
    r" OR (TOT_INJRY_CNT IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(TOT_INJRY_CNT, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL))"
)
QUARANTINE_BAD_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows_in, count(*) FILTER (WHERE NOT {_BAD})::BIGINT AS rows_clean, "
    f"count(*) FILTER (WHERE {_BAD})::BIGINT AS rows_quarantined FROM {t}"
    for t in ("units", "primary_person", "crashes")
)
