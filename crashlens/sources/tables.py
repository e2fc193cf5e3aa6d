"""Reading the crash tables by column name and checking the columns each question needs.

Columns are matched by header name, never by position: extra columns and any column order
are accepted. Values stay as read, so sentinel text such as ``NA`` stays distinct from NULL
and leading zeros of codes survive. CSV input is read with every field as text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The six inputs of the fixed-question batch, plus the crash report table.
BATCH_INPUTS = ("units", "primary_person", "charges", "damages", "endorsements", "restrictions")
ALL_TABLES = ("crashes",) + BATCH_INPUTS

# Columns each input must carry for the fixed questions; other columns pass through.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "units": (
        "CRASH_ID", "VIN", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID",
        "VEH_LIC_STATE_ID", "VEH_HNR_FL", "DEATH_CNT", "TOT_INJRY_CNT",
        "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "VEH_DMAG_SCL_1_ID",
        "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID",
    ),
    "primary_person": (
        "CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT", "PRSN_AIRBAG_ID", "DRVR_LIC_TYPE_ID",
        "PRSN_ETHNICITY_ID", "PRSN_ALC_RSLT_ID", "DRVR_ZIP",
    ),
    "charges": ("CRASH_ID", "CHARGE"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY"),
    "endorsements": ("CRASH_ID",),
    "restrictions": ("CRASH_ID",),
    "crashes": ("CRASH_ID", "RPT_VERSION", "CRASH_TS", "SUBMIT_TS", "CNTY_NAME"),
}

FORMATS = ("parquet", "csv", "json", "orc")


class InputError(ValueError):
    """An input is missing, unreadable or lacks a required column."""


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    name: str | None = None,
    required: Iterable[str] = (),
    multi_line: bool = False,
    malformed: str | None = None,
) -> DataFrame:
    """Read one table and check that the ``required`` columns are present by name.

    CSV is read with its header, every field as nullable text and no type inference, in
    permissive mode: an empty field becomes NULL, short rows are padded with NULL and long
    rows are cut to the header's width. With ``malformed``, a column of that name holds the
    raw text of such rows. A large file is read by many tasks, each from a line's start on, so
    values must not hold line breaks unless ``multi_line`` gives each file to one task.
    """
    label = name or path
    if fmt not in FORMATS:
        raise InputError(f"unsupported format {fmt!r} for input {label!r}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = (
            reader.option("header", True)
            .option("inferSchema", False)
            .option("mode", "PERMISSIVE")
            .option("multiLine", multi_line)
            .option("escape", '"')
        )
    try:
        df = reader.load(path)
    except AnalysisException as exc:
        raise InputError(f"input {label!r} cannot be read from {path}: {exc}") from exc
    if fmt == "csv" and malformed:
        columns = df.schema.add(malformed, "string")
        df = reader.option("columnNameOfCorruptRecord", malformed).schema(columns).load(path)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise InputError(f"input {label!r} lacks required column(s) {', '.join(missing)}")
    return df


def read_inputs(
    spark: SparkSession,
    paths: Mapping[str, str],
    fmt: str = "parquet",
    names: Iterable[str] = BATCH_INPUTS,
    required: Mapping[str, Iterable[str]] = REQUIRED_COLUMNS,
) -> dict[str, DataFrame]:
    """Open every named input; any missing name, file or required column is an error."""
    tables = {}
    for name in names:
        if name not in paths:
            raise InputError(f"no location given for input {name!r}")
        tables[name] = read_table(spark, paths[name], fmt, name, required.get(name, ()))
    return tables


def folder_paths(folder: str, names: Iterable[str] = ALL_TABLES, fmt: str = "parquet") -> dict[str, str]:
    """Locations ``<folder>/<name>.<fmt>`` for tables stored side by side in one folder."""
    base = folder.rstrip("/")
    return {name: f"{base}/{name}.{fmt}" for name in names}


class CrashTables:
    """Lazily opened crash tables stored side by side in one folder as ``<name>.<fmt>``.

    Each table is read on first use, so a question touching two tables opens two files.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._paths = folder_paths(folder, ALL_TABLES, fmt)
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self._paths[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(
                self.spark, self._paths[name], self.fmt, name, REQUIRED_COLUMNS.get(name, ())
            )
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return self[name]
        raise AttributeError(name)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (repeated rows included).

    Built as a union of one global count per table, so the counts run as one Spark job.
    """
    from pyspark.sql import functions as F

    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect, tables as views under their own names): the row counts.
LOAD_CRASH_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in BATCH_INPUTS
)
