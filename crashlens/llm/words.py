"""Splitting text into words with Spark's own functions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: every ASCII character but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other characters as they are."""
    # lower() is much faster, and changes the same letters where the text is all ASCII.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_list(text: Column) -> Column:
    """The lower-cased words of ``text`` in order; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def gram_hashes(words: Column, n: int) -> Column:
    """One hash for each run of ``n`` words, in order; none where there are fewer words."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1)))
    hashed = F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(n)]))
    return F.coalesce(hashed, F.array().cast("array<bigint>"))
