"""The store that analysts query: typed tables without repeats, each row linked to its parent.

Tables are checked from the top down, so a row whose parent is rejected is rejected too.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import unreadable_count, whole_number

#: For each table in checking order: its parent, and the columns that name a row of it.
PARENTS: dict[str, tuple[str | None, list[str]]] = {
    "crashes": (None, []),
    "units": ("crashes", ["CRASH_ID"]),
    "damages": ("crashes", ["CRASH_ID"]),
    "primary_person": ("units", ["CRASH_ID", "UNIT_NBR"]),
    "endorsements": ("units", ["CRASH_ID", "UNIT_NBR"]),
    "restrictions": ("units", ["CRASH_ID", "UNIT_NBR"]),
    "charges": ("primary_person", ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]),
}
COUNTS = ("DEATH_CNT", "TOT_INJRY_CNT")


def linked_crash_store(tables: Mapping[str, DataFrame], store: str, fmt: str = "parquet") -> DataFrame:
    """Write ``store/<table>`` and ``store/rejected/<table>``; return how many rows went where.

    Exact repeats are dropped. Rejected are rows without a stored parent, also where a part of
    its key is NULL; they stay as they were read. Stored rows have their counts as numbers,
    or NULL where the text has none. A rerun replaces the tables.

    Returns ``table_name, rows_in, rows_repeated, rows_orphaned, rows_stored, counts_unreadable``.
    """
    checked: dict[str, DataFrame] = {}
    results = []
    for name, (parent, key) in PARENTS.items():
        columns = tables[name].columns
        # One struct holds the columns, so that those beyond the known ones clash with nothing.
        rows = tables[name].groupBy(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("r")).agg(F.count("*").alias("copies"))
        if parent is None:
            rows = rows.withColumn("linked", F.lit(True))
        else:
            parents = checked[parent].where("linked").select(*[F.col(f"r.{k}").alias(k) for k in key]).distinct()
            same = reduce(lambda a, b: a & b, [F.col(f"r.{k}") == F.col(k) for k in key])
            # Compressed files look small to Spark, which would then send all parents to every machine.
            rows = rows.join(parents.withColumn("found", F.lit(True)).hint("merge"), same, "left")
            rows = rows.select("r", "copies", F.col("found").isNotNull().alias("linked"))
        rows = checked[name] = rows.checkpoint()
        counts = [c for c in COUNTS if c in columns]
        stored = rows.where("linked").select("r.*").withColumns({c: whole_number(c) for c in counts})
        stored.write.mode("overwrite").format(fmt).save(f"{store}/{name}")
        rows.where("not linked").select("r.*").write.mode("overwrite").format(fmt).save(f"{store}/rejected/{name}")
        unreadable = sum([unreadable_count(F.col(f"r.{c}")).cast("int") for c in counts], F.lit(0))
        total = F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint")
        results.append(rows.agg(
            F.lit(name).alias("table_name"),
            total.alias("rows_in"),
            (total - F.count("*")).alias("rows_repeated"),
            F.count_if(~F.col("linked")).alias("rows_orphaned"),
            F.count_if("linked").alias("rows_stored"),
            F.coalesce(F.sum(F.when(F.col("linked"), unreadable)), F.lit(0)).cast("bigint").alias("counts_unreadable"),
        ))
    return reduce(DataFrame.unionByName, results)


# Reference SQL (DuckDB dialect, tables as views under their own names); the tests compare
# the Spark job above with it.
def _sql() -> str:
    number = r"TRY_CAST(NULLIF(regexp_extract({0}, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT)"
    steps, parts = [], []
    for name, (parent, key) in PARENTS.items():
        link = "true" if parent is None else "EXISTS (SELECT 1 FROM {0}_ p WHERE ok AND {1})".format(
            parent, " AND ".join(f"p.{k} = t.{k}" for k in key)
        )
        steps.append(f"{name}_ AS MATERIALIZED (SELECT *, {link} AS ok FROM (SELECT DISTINCT * FROM {name}) t)")
        bad = " + ".join(
            f"count(*) FILTER (WHERE ok AND {c} IS NOT NULL AND {number.format(c)} IS NULL)" for c in COUNTS
        ) if name in ("crashes", "units", "primary_person") else "0"
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name})::BIGINT AS rows_in, "
            f"((SELECT count(*) FROM {name}) - count(*))::BIGINT AS rows_repeated, count(*) FILTER (WHERE NOT ok)::BIGINT AS rows_orphaned, "
            f"count(*) FILTER (WHERE ok)::BIGINT AS rows_stored, ({bad})::BIGINT AS counts_unreadable FROM {name}_"
        )
    return "WITH " + ",\n".join(steps) + "\n" + "\nUNION ALL\n".join(parts)


LINKED_CRASH_STORE_SQL = _sql()
