"""A stored crash table: one row per crash, which holds its current report.

Reports are merged into the table in any order and any number of times. The table is cut
into ranges of crash numbers, and a merge reads and rewrites only the ranges that its reports
fall in. ``versions`` lists the report versions seen for a crash, so merging a report again,
or the table into itself, changes nothing.

Each range has two places, 0 and 1, and a small list names the current one. A merge writes to
the other place, then writes a new list. Wherever a merge stops, the table stays as it was,
and the next merge needs no repair. Rows read before a merge stay readable until the next
merge but one begins.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.operators.versions import latest_reports

#: Crash numbers in one range.
RANGE = 1_000_000
#: A list of current places. Two are kept, the last one and the one before.
LIST = "number bigint, columns string, ranges array<struct<range: bigint, place: int>>, copy int"


def crash_table(spark: SparkSession, store: str) -> DataFrame:
    """The current report of each crash in ``store``, with ``versions``."""
    last = _last_list(spark, store)
    if last is None:
        raise FileNotFoundError(f"No merge into {store} was completed")
    return _rows(spark, store, last, {r["range"] for r in last["ranges"]})


def merge_reports(reports: DataFrame, store: str, new: bool) -> None:
    """Merge crash reports into the table in ``store``; only if ``new`` may it be missing.

    A crash gets the row with the highest version among its stored and its new ones. Reports
    without a crash number or version are left out. ``reports`` may have ``versions`` of its own.
    """
    spark = reports.sparkSession
    try:
        last = _last_list(spark, store)
    except AnalysisException as error:
        if not new or error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    if "versions" not in reports.columns:
        reports = reports.withColumn("versions", F.array("RPT_VERSION"))
    rows = reports.where("CRASH_ID IS NOT NULL AND RPT_VERSION IS NOT NULL")
    in_range = F.expr(f"CRASH_ID div {RANGE}").alias("range")
    touched = {r["range"] for r in rows.select(in_range).distinct().collect()}  # one for each million numbers
    places = {} if last is None else {r["range"]: r["place"] for r in last["ranges"]}
    if touched & places.keys():
        rows = rows.unionByName(_rows(spark, store, last, touched))
    seen = rows.groupBy("CRASH_ID").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("versions")))).alias("versions"))
    current = latest_reports(rows, [c for c in rows.columns if c != "versions"]).join(seen, "CRASH_ID")

    places |= {r: 1 - places.get(r, 1) for r in touched}
    placed = current.select("*", in_range).withColumn("place", F.col("range").isin([r for r in touched if places[r]]).cast("int"))
    _replace(placed.repartition("range", F.expr("CRASH_ID div 100000")), f"{store}/table", "place", "range")
    number = 0 if last is None else last["number"] + 1
    entry = (number, current.schema.json(), sorted(places.items()), number % 2)
    _replace(spark.createDataFrame([entry], LIST), f"{store}/lists", "copy")


def _last_list(spark: SparkSession, store: str) -> Row | None:
    return spark.read.schema(LIST).parquet(f"{store}/lists").orderBy(F.desc("number")).first()


def _rows(spark: SparkSession, store: str, last: Row, ranges: set[int]) -> DataFrame:
    """The rows that the list ``last`` names for ``ranges``."""
    schema = StructType.fromJson(json.loads(last["columns"]))
    paths = [f"{store}/table/place={r['place']}/range={r['range']}" for r in last["ranges"] if r["range"] in ranges]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _replace(rows: DataFrame, path: str, *by: str) -> None:
    """Write ``rows`` to ``path``, replacing only the parts that they belong to."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
