"""Column builders for the raw text values of the crash tables.

Counts arrive as text (``' 1'``, ``NA``, ``1.0``, NULL). A count text has a value only when,
without surrounding white space, it is an optional minus sign followed by digits that fit
in 64 bits; everything else has no value. These builders stay inside the JVM, so they
compile into whole-stage code and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_WHOLE = r"^\s*(-?[0-9]+)\s*$"
_DIGITS = r"^\s*([0-9]+)\s*$"


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def whole_number(col: ColumnOrName) -> Column:
    """The count text as ``bigint``, or NULL when it is not an optional minus and digits."""
    digits = F.regexp_extract(_c(col), _WHOLE, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def unsigned_number(col: ColumnOrName) -> Column:
    """Digits only (no sign), trimmed, as ``bigint``; NULL otherwise."""
    digits = F.regexp_extract(_c(col), _DIGITS, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def driving_age_band(col: ColumnOrName) -> Column:
    """``14-20``, ``21-34``, ``35-54`` or ``55+`` for trimmed digits in that range, else ``unknown``."""
    years = F.regexp_extract(_c(col), _DIGITS, 1).try_cast("double")  # digits of any length
    bands = F.when(years.between(14, 20), "14-20").when(years.between(21, 34), "21-34").when(years.between(35, 54), "35-54")
    return bands.when(years >= 55, "55+").otherwise("unknown")


def count_or_zero(col: ColumnOrName) -> Column:
    """The count value, with unreadable text and NULL adding 0."""
    return F.coalesce(whole_number(col), F.lit(0).cast("bigint"))


def is_integer_text(col: ColumnOrName) -> Column:
    """True when the trimmed text is an optional minus and digits; NULL text is not."""
    return F.coalesce(_c(col).rlike(_WHOLE), F.lit(False))


def unreadable_count(col: ColumnOrName) -> Column:
    """True when a non-NULL count text has no value (``NA``, ``1.0``, empty, overflow)."""
    c = _c(col)
    return c.isNotNull() & whole_number(c).isNull()


def above_zero(col: ColumnOrName) -> Column:
    """True when the count text reads as a whole number above 0; never NULL."""
    return F.coalesce(whole_number(col) > 0, F.lit(False))


def upper_trim(col: ColumnOrName) -> Column:
    """Surrounding white space removed and upper-cased; NULL stays NULL."""
    return F.upper(F.regexp_replace(_c(col), r"^\s+|\s+$", ""))


def is_valid_zip(col: ColumnOrName) -> Column:
    """Exactly five ASCII digits and not ``00000``; NULL is not valid."""
    c = _c(col)
    return F.coalesce(c.rlike(r"^[0-9]{5}\z") & (c != "00000"), F.lit(False))


def clean_vin(col: ColumnOrName) -> Column:
    """VIN trimmed and upper-cased; NULL when empty or made only of the digit 0."""
    v = upper_trim(col)
    return F.when((v != "") & ~v.rlike(r"^0+$"), v)


def share(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole`` as a double, NULL when ``whole`` is 0."""
    w = _c(whole)
    return F.when(w != 0, _c(part).cast("double") / w.cast("double"))


def local_micros(col: ColumnOrName) -> Column:
    """Microseconds from 1970 on the clock of a local time, whatever zone the session is in."""
    c = _c(col)
    seconds = F.datediff(c, F.lit("1970-01-01").cast("date")).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
