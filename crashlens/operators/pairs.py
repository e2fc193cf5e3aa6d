"""Counting rows of many-to-many joins on ``CRASH_ID`` without building them.

Several questions count the rows of ``units x primary_person`` (or ``x charges``) joined on
``CRASH_ID``: every vehicle is paired with every person of its crash and repeated rows
multiply. Materialising that join costs the product of the group sizes, and a pile-up crash
holding a large share of all rows would land in one task.

Instead each side is first reduced to counts per ``(CRASH_ID, grouping columns)``, which
Spark aggregates partially before the shuffle. The small per-crash counts are then joined
on ``CRASH_ID`` and their products summed: the count of joined rows of a group equals
``sum over crashes of n_left * n_right``. A hot crash contributes at most one row per
distinct grouping value on each side, so the join no longer skews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("CRASH_ID",)
# Pair each vehicle only with its own persons instead of every person of its crash.
OWN_UNIT = ("CRASH_ID", "UNIT_NBR")


def crash_counts(
    df: DataFrame,
    by: Sequence[str | Column] = (),
    where: Column | None = None,
    name: str = "n",
    key: Sequence[str] = KEY,
    weight: Column | None = None,
) -> DataFrame:
    """Rows (or the sum of ``weight``) per join ``key`` and grouping columns, after ``where``."""
    if where is not None:
        df = df.where(where)
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*key, *by).agg(measure.alias(name))


def joined_row_counts(
    sides: Sequence[DataFrame],
    by: Sequence[str],
    name: str = "match_count",
    key: Sequence[str] = KEY,
    weights: Sequence[str] | None = None,
) -> DataFrame:
    """Count the rows the inner join of ``sides`` on ``key`` would have, per ``by``.

    Each side is a count frame from :func:`crash_counts` on the same ``key``, with a count
    column (named by ``weights``, default ``n``). The result has the ``by`` columns and
    ``name``.
    """
    weights = list(weights or ["n"] * len(sides))
    renamed = []
    for i, (side, w) in enumerate(zip(sides, weights)):
        renamed.append(side.withColumnRenamed(w, f"_w{i}"))
    joined = renamed[0]
    for side in renamed[1:]:
        joined = joined.join(side, list(key), "inner")
    product = F.col("_w0")
    for i in range(1, len(renamed)):
        product = product * F.col(f"_w{i}")
    return joined.groupBy(*by).agg(F.sum(product).cast("bigint").alias(name))
