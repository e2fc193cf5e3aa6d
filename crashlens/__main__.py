"""Command line: run the fixed-question batch, or any single question, as a Spark application.

    spark-submit --py-files crashlens.zip crashlens/__main__.py batch \\
        --inputs /data/crash --input-format csv --output /data/answers

    spark-submit --py-files crashlens.zip crashlens/__main__.py query speeding_makes --inputs /data/crash

``--inputs`` is a folder holding one ``<table>.<format>`` per table (or a folder per table for
CSV extracts written by Spark). ``batch`` writes each answer to ``<output>/<question>`` and
prints the rows written; ``query`` prints the answer.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from crashlens import jobs
from crashlens.plans.report import run_fixed_questions
from crashlens.sources.tables import BATCH_INPUTS, folder_paths


def _questions() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch", help="compute the ten fixed answers and write each to its folder")
    batch.add_argument("--inputs", required=True)
    batch.add_argument("--input-format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    batch.add_argument("--output", required=True)
    batch.add_argument("--output-format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    one = sub.add_parser("query", help="print one question's answer")
    one.add_argument("name", choices=_questions())
    one.add_argument("--inputs", required=True)
    one.add_argument("--rows", type=int, default=100, help="rows to print")
    one.add_argument("--output", help="write the whole answer to this new folder instead of printing rows")
    one.add_argument("--output-format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    args = parser.parse_args(argv)

    owned = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName(f"crashlens-{args.command}").getOrCreate()
    try:
        if args.command == "batch":
            paths = folder_paths(args.inputs, BATCH_INPUTS, args.input_format)
            run_fixed_questions(spark, paths, args.output, args.input_format, args.output_format).show(truncate=False)
        else:
            answer = getattr(jobs, args.name)(spark, args.inputs)
            if args.output:
                answer.write.format(args.output_format).option("header", True).save(args.output)
            else:
                answer.show(args.rows, truncate=False)
    finally:
        if owned:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
