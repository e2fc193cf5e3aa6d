"""Profiles of every column of the raw tables, the first look at a new delivery."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """The profile of each column of one table, from a single scan.

    Each row is turned into one row per column, with its value as text, and equal values are
    counted. So no value has to be compared with all others of its column in one place.
    """
    def text(field: T.StructField):
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            value = value + F.lit(0.0)  # -0.0 and 0.0 are equal
        return F.struct(F.lit(i[field.name]).alias("column"), value.cast("string").alias("value"))

    i = {field.name: k for k, field in enumerate(df.schema)}
    cells = df.select(F.explode(F.array(*map(text, df.schema))).alias("cell")).select("cell.*", F.lit(1).alias("n"))
    # A row without weight for each column, so that those of an empty table are listed too.
    listed = df.sparkSession.range(len(i)).select(F.col("id").cast("int").alias("column"), F.lit(None).cast("string").alias("value"), F.lit(0).alias("n"))
    counted = cells.unionByName(listed).groupBy("column", "value").agg(F.sum("n").alias("n"))
    known = F.col("value").isNotNull()
    profiles = counted.groupBy("column").agg(
        F.sum("n").alias("rows_total"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("null_values"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("less"), "value"))).alias("first"),
    )
    names = F.array(*[F.lit(field.name) for field in df.schema])
    is_text = F.array(*[F.lit(isinstance(field.dataType, T.StringType)) for field in df.schema])
    first = F.when(F.get(is_text, F.col("column")), F.col("first"))
    return profiles.select(
        F.lit(name).alias("table_name"), F.get(names, F.col("column")).alias("column_name"), "rows_total", "null_values",
        "distinct_values", first["value"].alias("commonest"), (-first["less"]).alias("commonest_count"),
    )


def raw_column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, rows_total, null_values, distinct_values, commonest, commonest_count``.

    Repeated rows count. Text is compared exactly, so ``NA`` and empty text are values. The
    commonest value is given for text only; ties go to the smallest.
    """
    return reduce(DataFrame.unionByName, [column_profile(name, df) for name, df in tables.items()])
