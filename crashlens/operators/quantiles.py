"""Exact percentiles per group without gathering a group's values in one place.

The values are counted in wide bins first. A running count over a group's bins shows which
one or two of them hold the wanted ranks, and only the values in those are counted again in
narrower bins, down to single values. Every step is an aggregation, partial before its
shuffle, and rows meet the wanted bins by group and bin together. What one task sorts are
the bins inside one wider bin, whose number depends on the widths and not on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentile(df: DataFrame, group: str, value: str, p: float, name: str, widths: Sequence[int]) -> DataFrame:
    """``group`` and ``name``: the percentile ``p`` of the whole numbers ``value``, as a double.

    It interpolates linearly at position ``p (n - 1)`` of the ascending values, counted from
    0. NULL values are left out, and a NULL group is a group. Each of ``widths`` is a multiple
    of the next, and the last is 1.
    """
    rows = df.select(F.col(group).alias("g"), F.col(value).cast("bigint").alias("v")).where("v is not null")
    position = p * (F.sum("n").over(Window.partitionBy("g")) - 1)
    part = position - F.floor(position)
    ranks = F.array(
        F.struct(F.floor(position).alias("rank"), (1 - part).alias("weight")),
        F.struct(F.ceil(position).alias("rank"), part.alias("weight")),
    )
    binned = rows.groupBy("g", F.expr(f"v div {widths[0]}").alias("bin")).agg(F.count("*").alias("n"))
    wanted = _bins_of_ranks(binned.select("g", F.lit(0).alias("outer"), "bin", "n", ranks.alias("ranks")))
    for wide, width in zip(widths, widths[1:]):
        inside = rows["g"].eqNullSafe(wanted["group"]) & (F.expr(f"v div {wide}") == wanted["outer"])
        binned = rows.join(wanted, inside).groupBy("g", "outer", "ranks", F.expr(f"v div {width}").alias("bin"))
        wanted = _bins_of_ranks(binned.agg(F.count("*").alias("n")))
    weight = F.aggregate("ranks", F.lit(0.0), lambda total, r: total + r["weight"])
    return wanted.groupBy(F.col("group").alias(group)).agg(F.sum(F.col("outer") * weight).alias(name))


def _bins_of_ranks(binned: DataFrame) -> DataFrame:
    """The bins that hold any of their ``ranks``, with these ranks counted from the bin's start."""
    upto = F.sum("n").over(Window.partitionBy("g", "outer").orderBy("bin"))
    counted = binned.withColumn("end", upto).withColumn("start", F.col("end") - F.col("n"))
    held = F.filter("ranks", lambda r: (r["rank"] >= F.col("start")) & (r["rank"] < F.col("end")))
    moved = F.transform(held, lambda r: F.struct((r["rank"] - F.col("start")).alias("rank"), r["weight"].alias("weight")))
    return counted.select(F.col("g").alias("group"), F.col("bin").alias("outer"), moved.alias("ranks")).where(F.size("ranks") > 0)
