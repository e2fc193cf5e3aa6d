"""Deterministic rankings over aggregated groups.

Every ranking breaks ties by its key, so the same input always gives the same order and
membership. Top-k answers cut first (``TakeOrderedAndProject`` keeps k rows per task) and
number only the rows left, so no unpartitioned window sees the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, first_rank: int = 1, rank: str = "rank") -> DataFrame:
    """Rows ranked ``first_rank`` to ``k`` by ``order`` (a total order), numbered from 1.

    Fewer rows when there are fewer groups. ``order`` must include a unique tie-break.
    """
    cut = df.orderBy(*order).limit(k)
    numbered = cut.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    if first_rank > 1:
        numbered = numbered.where(F.col(rank) >= first_rank)
    return numbered


def leader_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group by ``order``; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dense_rank_within(
    df: DataFrame, group: Sequence[str], measure: str, max_rank: int | None = None, rank: str = "rank"
) -> DataFrame:
    """Dense rank by ``measure`` descending within each group; optionally keep ranks <= max_rank."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    out = df.withColumn(rank, F.dense_rank().over(w).cast("int"))
    if max_rank is not None:
        out = out.where(F.col(rank) <= max_rank)
    return out


def competition_rank(df: DataFrame, measure: str, rank: str = "rank", dense: bool = False) -> DataFrame:
    """Rank of each row: 1 + the number of rows (or distinct values, when ``dense``) with a
    strictly larger ``measure``.

    Rows are not ordered globally: only the histogram of distinct measure values (one row
    per value, far fewer than groups) is ordered to give each value its rank, which is then
    joined back on the measure.
    """
    hist = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    if dense:
        ranked = hist.withColumn(rank, (F.coalesce(F.count(F.lit(1)).over(w), F.lit(0)) + 1).cast("int"))
    else:
        ranked = hist.withColumn(rank, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int"))
    return df.join(ranked.select(measure, rank), measure, "left")


def ranked_list(ranked: DataFrame, key: str, rank: str = "rank", name: str | None = None) -> DataFrame:
    """One row: the ``key`` values of a bounded ranking as an array in ``rank`` order.

    For answers already cut to a few rows (top-k), never for a whole table.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(rank), F.col(key))))
    return ranked.agg(F.transform(entries, lambda e: e[key]).alias(name or f"{key}_list"))


def keyed_map(df: DataFrame, key: str, value: str, name: str = "map") -> DataFrame:
    """One row: a map from ``key`` to ``value`` over a bounded answer (one row per key)."""
    return df.agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(key), F.col(value))))).alias(name))
