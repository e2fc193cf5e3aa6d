"""Merkle manifests against a plain recursive version, with nulls, repeats and odd tree sizes."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from crashlens.llm.manifest import check_documents, folded, manifest
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree_id int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc: tuple, text: str | None) -> str:
    values = [doc[0], doc[3], doc[2], doc[4], text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, for each leaf, what stands before and after it at each level."""
    if not digests:
        return "", []
    proofs, where = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + 8] for i in range(0, len(digests), 8)]
        for steps, at in zip(proofs, where):
            run = runs[at // 8]
            steps.append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        digests, where = [sha("".join(run)) for run in runs], [at // 8 for at in where]
    return digests[0], proofs


def expected(docs: list[tuple]) -> list[tuple]:
    langs = sorted({d[2] for d in docs}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((d for d in docs if d[2] == lang), key=lambda d: (d[0] is not None, d[0] or 0, leaf(d, d[1]))) for lang in langs]
    trees = [tree([leaf(d, d[1]) for d in group]) for group in groups]
    root, crown = tree([subroot for subroot, _ in trees])
    rows = []
    for group, (subroot, proofs), top in zip(groups, trees, crown):
        for d, proof in zip(group, proofs):
            text = d[1]
            if text is not None and d[0] is not None and zlib.crc32(str(d[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            now = leaf(d, text)
            for before, after in proof + top:
                now = sha(before + now + after)
            siblings = sha("".join(before + after for before, after in proof + top))
            rows.append((d[0], leaf(d, d[1]), subroot, root, siblings, now, now == root))
    return sorted(rows, key=repr)


def documents() -> list[tuple]:
    """Made-up documents: 8, 9, 65 and 130 in a language, a single one, nulls and repeated rows."""
    docs = []
    for lang, count in (("en", 130), ("de", 65), ("fr", 9), ("é", 8), ("x", 1), (None, 3)):
        docs += [(len(docs) + i, f"Text {i} Über {lang}", lang, f"src{i % 3}", i, i) for i in range(count)]
    docs += [docs[0], docs[0], (None, None, "en", None, None, None), (500, "", "en", "", 0, 1), (501, "ABC " * 5000, "en", "s", 1, 2)]
    return docs


def test_documents_like_a_plain_version(spark, scratch):
    docs = documents()
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = [tuple(r) for r in check_documents(spark, scratch).collect()]
    assert sorted(got, key=repr) == expected(docs)
    assert {r[6] for r in got} == {True, False}


@pytest.mark.parametrize("count", [0, 1])
def test_no_rows_and_one_row(spark, scratch, count):
    docs = documents()[:count]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert [tuple(r) for r in check_documents(spark, scratch).collect()] == expected(docs)


def test_two_children_and_clashing_names(spark):
    rows = spark.range(11).select(F.col("id").alias("first"), F.lit(1).alias("tree"), F.lit("v").alias("digest"))
    found = manifest(rows, ["first", "digest"], "tree", "first", {"root": F.col("first"), "tree": F.col("tree")}, children=2)
    found = found.withColumn("again", folded(F.col("leaf"), F.col("proof")))
    assert found.where("again = root").count() == 11
    assert found.select("entry.root").distinct().count() == 11
    assert {r[0] for r in found.select(F.size("proof")).collect()} == {4}
