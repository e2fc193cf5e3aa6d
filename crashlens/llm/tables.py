"""Reading input tables, keeping intermediate ones, and positions in a global order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.session import job_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the session's shared folder and read again.

    This cuts the lineage, survives lost executors, and gives Spark the true size of the
    table, so that it broadcasts a small one by its own threshold and shuffles a large one.
    """
    folder = job_folder(frame.sparkSession, f"llm/{name}")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def placed(frame: DataFrame, order: list, name: str) -> DataFrame:
    """``frame`` kept with ``part`` and ``row``: its place in the order of ``order``.

    Rows are dealt out by range and sorted within each range, so ``part`` numbers even
    pieces of the global order and ``row`` the rows within one. ``order`` should end in a
    column that tells rows apart; no key then has to fit into one task.
    """
    at = F.col("at")
    ranged = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = kept(ranged.withColumn("at", F.monotonically_increasing_id()), name)
    return stored.select(
        *frame.columns, F.shiftright(at, 33).alias("part"), at.bitwiseAND((1 << 33) - 1).alias("row")
    )


def part_starts(rows: DataFrame, **sums) -> DataFrame:
    """For each ``part`` of ``placed`` rows, the totals of all earlier parts.

    ``sums`` maps a result column to the aggregate it accumulates. There is one row per
    part, that is per task of the sort, whatever the number of rows.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(*[total.alias(name) for name, total in sums.items()])
    return totals.select("part", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n) for n in sums])
