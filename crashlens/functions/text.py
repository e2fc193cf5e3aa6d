"""Normalising free text written by officers (charges, damaged property).

Charge text arrives in mixed case with doubled or trailing spaces, non-breaking spaces and
typographic dashes. Normalised text is the Unicode compatibility form (NFKC), every dash
character as ``-``, every run of white space as one space, trimmed and upper-cased; empty
text becomes NULL.

Spark has no Unicode normalisation function, so NFKC alone runs as an Arrow-batched pandas
UDF that leaves pure-ASCII text (already in NFKC form) untouched; the remaining steps are
built-in JVM expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dash punctuation (Unicode category Pd) and the minus sign.
_DASHES = r"[\p{Pd}\x{2212}]"
# Any run of Unicode white space, no-break spaces included.
_SPACES = r"[\p{IsWhite_Space}\x{00A0}\x{2007}\x{202F}]+"


def nfkc_udf():
    """A pandas UDF giving the Unicode NFKC form of each text; NULL stays NULL.

    Built inside a function so that it is serialised by value and executors need only
    pandas, not this package.
    """

    def one(value: str) -> str:
        return value if value.isascii() else unicodedata.normalize("NFKC", value)

    @F.pandas_udf(T.StringType())
    def nfkc(texts: pd.Series) -> pd.Series:
        return texts.map(one, na_action="ignore")

    # The result depends only on the input; the flag stops the optimizer from copying the
    # Python call into pushed-down filters, so each row crosses to Python once.
    return nfkc.asNondeterministic()


def collapse_spaces(col: Column) -> Column:
    """Runs of white space as one space, trimmed."""
    return F.trim(F.regexp_replace(col, _SPACES, " "))


def normalise_text(col: Column | str, compatibility: bool = True) -> Column:
    """Normalised free text as described in the module docstring; NULL when empty.

    Used inside one expression the UDF may be evaluated more than once per row; prefer
    :func:`with_normalised_text`, which evaluates it once.
    """
    c = F.col(col) if isinstance(col, str) else col
    if compatibility:
        c = nfkc_udf()(c)
    return _finish(c)


def _finish(c: Column) -> Column:
    c = F.upper(collapse_spaces(F.regexp_replace(c, _DASHES, "-")))
    return F.when(c != "", c)


def with_normalised_text(df: DataFrame, col: str, name: str) -> DataFrame:
    """``df`` with column ``name``: the normalised text of ``col``.

    Pure-ASCII text (nearly all of it) is already in NFKC form. Such rows are normalised
    entirely in the JVM, and the Python UDF gets NULL for them, so the input is read once.
    """
    other = F.when(F.col(col).rlike(r"[^\x00-\x7F]"), F.col(col))
    compatible = df.withColumn("_nfkc", nfkc_udf()(other))
    return compatible.withColumn(name, _finish(F.coalesce("_nfkc", F.col(col)))).drop("_nfkc")


def normalise_spacing(col: Column | str) -> Column:
    """White-space runs as one space, trimmed, upper-cased; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(collapse_spaces(c))
