"""Combining and writing the ten fixed answers.

``analysis_report`` puts every answer into one common row shape. ``run_fixed_questions``
is the whole batch: open the six inputs by header name, compute all ten answers, then write
each to its own folder, replacing earlier output.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.ranking import keyed_map, ranked_list
from crashlens.plans.fixed_questions import QUESTIONS, all_answers
from crashlens.sources.tables import BATCH_INPUTS, read_inputs

_COUNTS = {
    "multi_fatality_crashes": "crash_count",
    "two_wheeler_units": "unit_count",
    "licensed_hit_and_run_vehicles": "vehicle_count",
    "insured_severe_damage_crashes": "crash_count",
}
_RANKED = {
    "fatal_no_airbag_makes": ("make", "match_count"),
    "makes_by_casualties": ("make", "casualties"),
    "alcohol_zip_codes": ("zip", "match_count"),
    "speeding_makes": ("make", "match_count"),
}


def _shape(rank, group_key, label, measure) -> list:
    return [
        rank.cast("int").alias("rank"),
        group_key.cast("string").alias("group_key"),
        label.cast("string").alias("label"),
        measure.cast("bigint").alias("measure"),
    ]


def analysis_report(answers: Mapping[str, DataFrame]) -> DataFrame:
    """One table of all answers: ``analysis, rank, group_key, label, measure``.

    Counts give one row with only ``measure``; rankings one row per rank with the make or
    ZIP as ``label``; the leading state rank 1; the per-style leaders ``group_key`` = style.
    """
    null = F.lit(None)
    parts = []
    for name in QUESTIONS:
        df = answers[name]
        if name in _COUNTS:
            cols = _shape(null, null, null, F.col(_COUNTS[name]))
        elif name in _RANKED:
            label, measure = _RANKED[name]
            cols = _shape(F.col("rank"), null, F.col(label), F.col(measure))
        elif name == "leading_non_female_state":
            cols = _shape(F.lit(1), null, F.col("state"), F.col("match_count"))
        else:
            cols = _shape(null, F.col("body_style"), F.col("ethnicity"), F.col("match_count"))
        parts.append(df.select(F.lit(name).alias("analysis"), *cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class BatchWriteError(RuntimeError):
    """One or more answers could not be written; the others were written."""


def run_fixed_questions(
    spark: SparkSession,
    paths: Mapping[str, str],
    output_base: str,
    input_format: str = "parquet",
    output_format: str = "parquet",
) -> DataFrame:
    """Open the six inputs, compute the ten answers, write each to ``output_base/<name>``.

    All inputs are checked (existence and required columns) before anything runs. Every
    answer is computed and checkpointed to the shared checkpoint folder before the first
    write, so a failing question leaves earlier output untouched. Each write replaces its
    folder, so a rerun after a stop part-way leaves the same folders and never appends.
    Every write is attempted; afterwards any failure raises :class:`BatchWriteError`.

    Returns ten rows: ``analysis`` and ``rows_written``.
    """
    tables = read_inputs(spark, paths, input_format, BATCH_INPUTS)
    answers = {name: df.checkpoint(eager=True) for name, df in all_answers(tables).items()}
    base = output_base.rstrip("/")
    failures = {}
    for name in QUESTIONS:
        try:
            answers[name].write.mode("overwrite").format(output_format).save(f"{base}/{name}")
        except Exception as exc:  # every write is attempted before failing
            failures[name] = exc
    if failures:
        raise BatchWriteError(
            "failed to write: " + ", ".join(f"{n} ({e.__class__.__name__}: {e})" for n, e in failures.items())
        )
    counts = [
        answers[name].agg(F.count(F.lit(1)).cast("bigint").alias("rows_written")).select(
            F.lit(name).alias("analysis"), "rows_written"
        )
        for name in QUESTIONS
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect, tables as views under their own names), composed from the
# reference SQL of the ten questions.
def _report_sql() -> str:
    from crashlens.plans import fixed_questions as fq

    parts = []
    for name in QUESTIONS:
        sql = getattr(fq, name.upper() + "_SQL")
        if name in _COUNTS:
            cols = f"NULL::INT, NULL::VARCHAR, NULL::VARCHAR, {_COUNTS[name]}::BIGINT"
        elif name in _RANKED:
            label, measure = _RANKED[name]
            cols = f"rank::INT, NULL::VARCHAR, {label}::VARCHAR, {measure}::BIGINT"
        elif name == "leading_non_female_state":
            cols = "1::INT, NULL::VARCHAR, state::VARCHAR, match_count::BIGINT"
        else:
            cols = "NULL::INT, body_style::VARCHAR, ethnicity::VARCHAR, match_count::BIGINT"
        parts.append(f"SELECT '{name}' AS analysis, {cols} FROM ({sql})")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT analysis, col1 AS rank, col2 AS group_key, col3 AS label, col4 AS measure FROM ({body}) t(analysis, col1, col2, col3, col4)"


def _batch_sql() -> str:
    from crashlens.plans import fixed_questions as fq

    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS analysis, count(*)::BIGINT AS rows_written FROM ({getattr(fq, name.upper() + '_SQL')})"
        for name in QUESTIONS
    )


ANALYSIS_REPORT_SQL = _report_sql()
FIXED_QUESTIONS_BATCH_SQL = _batch_sql()


def answer_values(answers: Mapping[str, DataFrame]) -> DataFrame:
    """One row per question with its answer in the column of its kind; the others are NULL.

    ``count_value`` has a count, ``text_value`` the leading state, ``list_value`` the ranked
    keys in order, and ``map_value`` the ethnicity of each body style. A list or map
    without entries is empty."""
    kinds = {"count_value": "bigint", "text_value": "string", "list_value": "array<string>", "map_value": "map<string,string>"}
    parts = []
    for name in QUESTIONS:
        df = answers[name]
        if name in _COUNTS:
            kind, value = "count_value", df.select(F.col(_COUNTS[name]).alias("v"))
        elif name in _RANKED:
            kind, value = "list_value", ranked_list(df, _RANKED[name][0], name="v")
        elif name == "leading_non_female_state":
            kind, value = "text_value", df.agg(F.first("state").alias("v"))
        else:
            kind, value = "map_value", keyed_map(df, "body_style", "ethnicity", "v")
        columns = [(F.col("v") if k == kind else F.lit(None)).cast(t).alias(k) for k, t in kinds.items()]
        parts.append(value.select(F.lit(name).alias("analysis"), *columns))
    return reduce(DataFrame.unionByName, parts)
