"""A folder for each county with its own part of all crash tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import upper_trim


def county_data_packs(tables: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Write ``output/packs/county=<name>/table_name=<table>``; return ``county, table_name, rows_written``.

    All rows of a crash go, unchanged, to the county that its latest report names, whatever
    earlier ones say. Rows of unreported crashes, and of those with an empty county, go into a
    pack without a county (``NULL``). A rerun replaces all packs.
    """
    latest = tables["crashes"].groupBy(F.col("CRASH_ID").alias("reported")).agg(F.max_by("CNTY_NAME", "RPT_VERSION").alias("named"))
    counties = latest.select("reported", F.nullif(upper_trim("named"), F.lit("")).alias("county"))
    packs = f"{output}/packs"
    for i, (name, table) in enumerate(tables.items()):
        # A hash join leaves the tables' long rows unsorted, so they are not spilled on the way.
        rows = table.join(counties.hint("shuffle_hash"), table["CRASH_ID"] == counties["reported"], "left").drop("reported")
        # Ranges hold about as many rows each, so a large county is written by several tasks.
        spread = rows.repartitionByRange("county", F.xxhash64(*[table[c] for c in table.columns]))
        writer = spread.withColumn("table_name", F.lit(name)).write.mode("append" if i else "overwrite")
        # Whatever the session's overwrite mode, packs of counties without records any more go too.
        writer.option("partitionOverwriteMode", "static").partitionBy("county", "table_name").parquet(packs)
    written = latest.sparkSession.read.schema("county string, table_name string").parquet(packs)
    return written.groupBy("county", "table_name").agg(F.count("*").alias("rows_written"))
