"""Labelled documents to learn from: the split into two parts, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import kept


def held_out(id: Column) -> Column:
    """Whether a document is kept from learning: a fifth of all ids, by their checksum."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample_ids(rows: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``label`` (all, where there are fewer), the same every time.

    ``rows`` has ``doc_id`` and few other columns. Rows are chosen by a hash of their id.
    """
    counts = kept(rows.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_n")), "label-counts")
    part = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(11)), 11) / float(1 << 53)
    chosen = rows.join(F.broadcast(counts), F.col(label) == F.col("_label")).where(part < F.lit(size) / F.col("_n"))
    return kept(chosen.select(rows.columns), "label-sample")
