"""Token counts and base scores against a plain version; the model's chances add up and help."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from crashlens.llm.scoring import Numbers, Vocabulary, WIDTH, chances, common_tokens, count_tokens, histories, learned, log_chance
from crashlens.llm.scoring import log_chances, score_documents

SCHEMA = "doc_id bigint, text string, lang string, at int, word string"


def documents(count: int) -> list[tuple]:
    """Made-up texts in two word orders, with nulls, empty, long, and repeated ones."""
    rng = random.Random(2)
    docs = []
    for i in range(count):
        words = ["Sun", "moon", "stär", "sky,"] if i % 2 else ["one", "two", "three", "four"]
        text = " ".join(words[k % 4] if rng.random() < 0.9 else f"rare{rng.randint(0, 400)}" for k in range(rng.randint(0, 80)))
        docs.append((i, text.replace("two", "two\t\n"), "en", i, "x"))
    return docs + [docs[3], (None, None, None, None, None), (9001, "", "", 0, ""), (9002, "new words only " * 3000, "", 0, "")]


def test_scores_of_documents(spark, scratch):
    docs = documents(400)
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")), "\n"]
    apart = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    seen = Counter(t for d in docs if not apart(d[0]) for t in tokens(d[1]))
    total, types = sum(seen.values()), len(seen)
    want = []
    for d in docs:
        own = tokens(d[1])
        base = sum(math.log10((seen[t] + 1) / (total + types + 1)) for t in own)
        want.append((d[0], apart(d[0]), len(own), sum(seen[t] > 0 for t in own), total, round(base, 5)))
    rows = score_documents(spark, scratch).collect()
    assert sorted(((*r[:5], round(r[5], 5)) for r in rows), key=repr) == sorted(want, key=repr)
    new = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in new) > sum(r["base_score"] for r in new) + 100
    assert all(r["score"] < 0 for r in rows)


def test_small_vocabularies_leave_scores_as_they_are(spark):
    """Tokens beyond the vocabulary get the same base score through the join."""
    docs = spark.createDataFrame(documents(60), SCHEMA)
    counts = count_tokens(docs, most=5)
    scores = []
    for most in (4, 100_000):
        vocabulary = common_tokens(counts, most)
        found = log_chances(docs, counts, vocabulary, learned(docs, vocabulary), "doc_id")
        scores.append(sorted(((r["doc_id"], r["n_known"], round(r["base_score"], 6)) for r in found.collect()), key=repr))
    assert scores[0] == scores[1]


@pytest.mark.parametrize("size", [3, WIDTH * WIDTH + 40])
def test_chances_of_all_tokens_add_up_to_one(spark, size):
    counts = np.append(np.arange(size, 0, -1), np.zeros(max(0, WIDTH * WIDTH - size) + 1, int))
    vocabulary = Vocabulary([f"w{i}" for i in range(size)], counts, int(counts.sum()), size)
    docs = spark.createDataFrame([(" ".join(f"w{i * k % size}" for i in range(500)),) for k in range(1, 5)], "text string")
    weights = learned(docs, vocabulary, rounds=1)
    past = [np.repeat(p[-1:], size) for p in histories(np.array([1, 2, 0]), np.array([0]), len(counts))]
    of_class, _, classes, common, _, places = chances(np.arange(size), past, weights)
    inner = np.log(counts[:size] + 1) - np.log(vocabulary.others)
    inner[common] = log_chance(places, common % WIDTH)
    new = log_chance(classes, np.full(size, WIDTH))[0] - np.log(vocabulary.others)
    assert abs(np.exp(log_chance(classes, of_class) + inner).sum() + np.exp(new) - 1) < 1e-3
    assert np.abs(weights.classes).max() > 0


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert score_documents(spark, scratch).count() == 0
    assert Numbers(Vocabulary([], np.zeros(WIDTH * WIDTH + 1, int), 0, 0))["any"] == WIDTH * WIDTH
