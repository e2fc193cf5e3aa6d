"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import kept


def spanning_stars(links: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links ``(child, parent)`` that connect the same ids, each child to its smallest one.

    Takes the links of one task and gives at most one for each id among them.
    """
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.setdefault(x, x)) != x:
            above[x] = above[up]
            x = up
        return x

    for batch in links:
        for a, b in zip(batch["child"].tolist(), batch["parent"].tolist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    stars = [(x, root) for x in list(above) if (root := top(x)) != x]
    yield pd.DataFrame(stars, columns=["child", "parent"], dtype="int64")


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for each linked id.

    Links with a null end or from an id to itself say nothing and are ignored. Every round
    ties each id's neighbours to the smallest of them, first the larger neighbours, then
    the smaller ones, until nothing changes. That takes about log(ids) rounds or a few
    more. The neighbours of an id are never gathered, so one id may have any number.
    """
    schema = "child bigint, parent bigint"
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
    stars = kept(pairs.mapInPandas(spanning_stars, schema).distinct(), "components")
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first()
        if mark == seen:
            return stars.select(F.col("child").alias("id"), F.col("parent").alias("component_id")).union(
                stars.select("parent", "parent").distinct()
            )
        seen = mark
        both = stars.union(stars.select("parent", "child")).toDF("id", "other")
        lowest = both.groupBy("id").agg(F.least("id", F.min("other")).alias("low"))
        larger = both.where(F.col("other") > F.col("id")).join(lowest, "id").select("other", "low").distinct()
        larger = kept(larger.toDF("child", "parent"), "components")
        lowest = larger.groupBy("child").agg(F.min("parent").alias("low"))
        smaller = larger.join(lowest, "child").select(F.col("parent").alias("child"), "low")
        stars = smaller.where(F.col("child") != F.col("low")).union(lowest).distinct().toDF("child", "parent")
        stars = kept(stars, "components")
