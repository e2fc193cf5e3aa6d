"""Current version of each crash report.

A crash may be reported several times: amendments carry a higher ``RPT_VERSION``, and rows
equal in ``(CRASH_ID, RPT_VERSION)`` are identical copies. The current report is the row
with the highest version, whatever order the rows arrived in.

The reduction stays on hash-based operators: the highest version per crash is a hash
aggregation over two fixed-width columns (partially aggregated before its shuffle); the
report rows are then shuffled once by ``CRASH_ID`` and matched to it with a shuffled hash
join that reuses the aggregate's partitioning, and identical copies collapse in a hash
distinct that needs no further exchange. No step sorts the report rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "CRASH_ID"
VERSION = "RPT_VERSION"


def latest_reports(
    crashes: DataFrame,
    columns: Sequence[str] | None = None,
    key: str = KEY,
    version: str = VERSION,
    count_versions: bool = False,
) -> DataFrame:
    """One row per ``key`` carrying ``columns`` of its highest-``version`` row.

    ``columns`` defaults to every column; naming only the needed ones keeps the scan
    pruned. With ``count_versions``, adds ``n_versions``: distinct versions seen.
    """
    cols = [c for c in (columns if columns is not None else crashes.columns) if c not in (key, version)]
    aggs = [F.max(version).alias("_top")]
    if count_versions:
        aggs.append(F.count_distinct(F.col(version)).cast("int").alias("n_versions"))
    top = crashes.groupBy(key).agg(*aggs)
    rows = crashes.select(key, version, *cols)
    # ``>=`` (equal to the maximum) keeps the join on ``key`` alone, so the aggregate's
    # partitioning is reused and the distinct needs no further exchange.
    current = (
        rows.join(top.hint("shuffle_hash"), key)
        .where(F.col(version) >= F.col("_top"))
        .drop("_top")
        .distinct()
    )
    return current.select(key, version, *cols, *(["n_versions"] if count_versions else []))
