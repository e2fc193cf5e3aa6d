"""Secrets in documents, by patterns behind an inverted index of trigrams.

A pattern can match only where the trigrams of its fixed parts occur. The index lists, for
each such trigram, the documents that hold it; intersecting the lists leaves few documents to
search for a pattern. Patterns without fixed parts search every document.
"""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import kept, read


class Rule(NamedTuple):
    """A kind of secret: its pattern, and how long the whole match or a group of it must be."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=18),
    # Runs of at least 16 digits, so that shorter ones, which any text is full of, cost nothing.
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("private-key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
#: The kinds whose spans are reported on their own, in this order.
BASE = ("assign", "access", "hex")


def trigram_query(pattern: str) -> list[set[str]]:
    """The lower-case trigrams that a match must have: all of one of the sets.

    An empty set means that a match may have none.
    """

    def texts(parts) -> list[tuple[str, ...]]:
        """For each way to match ``parts``, its runs of fixed characters."""
        ways: list[tuple[str, ...]] = [("",)]
        for op, value in parts:
            op = str(op)
            if op == "LITERAL":
                options = [(chr(value).lower(),)]
            elif op == "BRANCH":
                options = [way for branch in value[1] for way in texts(branch)]
            elif op == "SUBPATTERN":
                options = texts(value[-1])
            elif op == "MAX_REPEAT" and tuple(value[:2]) == (0, 1) and len(value[2]) == 1 and str(value[2][0][0]) == "LITERAL":
                options = [("",), *texts(value[2])]
            else:  # a set or a repeat: what stands before and after isn't joined
                options = [("", "")]
            ways = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(ways, options)]
        return ways

    parsed = re._parser.parse(pattern)
    return [{run[i : i + 3] for run in way for i in range(len(run) - 2)} for way in texts(parsed)]


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc, kinds``: the rules that may match in a document, by its trigrams.

    ``docs`` has ``doc`` and ``text``. Rules that every document must be searched for are left out.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    queries = {kind: ways for kind, ways in queries.items() if all(ways)}
    trigrams = sorted({t for ways in queries.values() for way in ways for t in way})
    lower = docs.select("doc", F.lower("text").alias("text"))
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("text", t))
    index = kept(lower.select(F.explode(present).alias("trigram"), "doc"), "secret-trigrams")

    def holds(ways: list[set[str]]) -> Column:
        all_of = [F.size(F.array_intersect("trigrams", F.array(*map(F.lit, sorted(way))))) == len(way) for way in ways]
        return F.array_max(F.array(*all_of))

    kinds = F.array_compact(F.array(*[F.when(holds(ways), F.lit(kind)) for kind, ways in queries.items()]))
    found = index.groupBy("doc").agg(F.collect_set("trigram").alias("trigrams")).select("doc", kinds.alias("kinds"))
    return kept(found.where(F.size("kinds") > 0), "secret-candidates")


def matches(text: Column, rule: Rule) -> Column:
    """``start, end`` of each match of ``rule`` in ``text``, in code points, the end exclusive."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    # What lies between matches tells where they are.
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("found"), judged.alias("judged"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["found"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        good = F.char_length(part["judged"]) >= max(1, rule.shortest)
        return F.struct(end.alias("at"), F.when(good, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.when(F.rlike(text, pattern), F.aggregate(parts, nothing, add, lambda done: done["spans"]))


def secret_spans(docs: DataFrame, id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``id`` and ``spans`` for each row of ``docs``.

    Spans have ``start``, ``rule`` (its place in ``rules``), ``kind`` and ``end``, sorted in
    this order; positions are code points and ends exclusive. Matches of one rule don't
    overlap, those of different rules may. Null and empty texts have none. Repeated rows keep
    a row each; other columns are ignored.
    """
    # The hash stands in for the id, as an id can be null; every candidate is searched.
    source = docs.select(F.xxhash64(id).alias("doc"), F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = source.join(candidates(source, rules), "doc", "left")

    def spans(place: int, rule: Rule) -> Column:
        found = matches(F.col("text"), rule)
        if all(trigram_query(rule.pattern)):
            found = F.when(F.array_contains("kinds", rule.kind), found)
        about = F.lit(place).alias("rule"), F.lit(rule.kind).alias("kind")
        named = F.transform(found, lambda s: F.struct(s["start"].alias("start"), *about, s["end"].alias("end")))
        return F.coalesce(named, F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>"))

    every = F.concat(*[spans(i, rule) for i, rule in enumerate(rules)])
    return rows.select(F.col("id").alias(id), F.array_sort(every).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind a document holds, and where."""
    found = secret_spans(read(spark, folder, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE],
        F.sha2(written(of(*BASE)).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
