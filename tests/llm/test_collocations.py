"""Phrase counts, cuts and containment against a plain version that lists every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from crashlens.llm.collocations import collocations, leading_collocations, phrase_counts

SCHEMA = "doc_id bigint, text string, lang string, w1 int, n string"


def plain(docs: list[tuple], least: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for _, text, lang, *_ in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            seen = counts.setdefault(lang or "und", Counter())
            seen.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, seen in counts.items():
        often = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in often.items():
            for part in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                inside[part] = max(inside[part], a)
        for p, a in often.items():
            cuts = [(2000000 * a // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min(cuts)
            if 100 * inside[p] < 80 * a:
                rows.append((lang, " ".join(p), a, l, r, totals[lang], score))
    return sorted(rows)


def documents(seed: int, count: int, words: str) -> list[tuple]:
    """Made-up texts with fixed phrases, odd white space, and nulls, empty and repeated rows."""
    rng = random.Random(seed)
    phrases = ["in the long run", "New  York", "as well\tas", "a a a a a", "ça va bien"]
    docs = []
    for i in range(count):
        parts = [rng.choice(phrases) if rng.random() < 0.2 else rng.choice(words.split(",")) for _ in range(rng.randint(0, 60))]
        docs.append((i, "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", " x "]) for p in parts), rng.choice(["en", "de", None]), i, "x"))
    return docs + [docs[0], (None, None, "en", None, None), (7, "", "fr", 1, ""), (8, "Lone", "es", 1, "")]


def test_collocations_like_a_plain_version(spark):
    docs = documents(5, 120, "red,Green,blue,the,of,run,york,é")
    for least in (2, 9):
        found = collocations(phrase_counts(spark.createDataFrame(docs, SCHEMA).repartition(5), least))
        assert sorted(tuple(r) for r in found.collect()) == plain(docs, least)


def test_leading_collocations(spark, scratch):
    docs = documents(6, 300, "red,Green,blue,the,of,run,york,é")
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = [tuple(r) for r in leading_collocations(spark, scratch).collect()]
    want = sorted(plain(docs, 30), key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    places = Counter()
    ranked = [(r[0], places.update([r[0]]) or places[r[0]], *r[1:]) for r in want]
    assert len(want) > 20 and sorted(got) == sorted(ranked)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert leading_collocations(spark, scratch).count() == 0
