"""The corpus pipeline on made-up documents: each stage's decisions, and the whole run."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"


def documents() -> list[tuple]:
    """Clean documents 0 to 299 in two languages, then copies, benchmark passages, and texts in no language."""
    rng = random.Random(12)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(3, 8)))
    words = {"en": [word("abeilmnop") for _ in range(300)], "de": [word("achkrstuz") for _ in range(300)]}
    prose = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    docs = [(i, prose(lang, 60), lang, f"s{i % 5}") for i, lang in enumerate(["en", "de"] * 150)]
    docs += [(400 + i, docs[i % 2][1], docs[i % 2][2], "hot") for i in range(40)]
    docs += [(500 + i, f"{prose('en', 200)} {ITEM} {prose('en', 200)}", "en", None) for i in range(5)]
    docs += [(600, None, "en", "a"), (601, "", None, None), (602, "12 34", "de", "a"), (603, " ".join(word("qvwxy") for _ in range(50)), None, "a")]
    return [(i, text, lang, source, len(text or "")) for i, text, lang, source in docs]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(documents(), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should(spark, folder):
    docs, left = spark.createDataFrame(documents(), SCHEMA), {}
    for name, stage in pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema
        left[name] = Counter(r["doc_id"] for r in kept.collect())
        docs = spark.createDataFrame(kept.collect(), SCHEMA)
    clean, copies, passages = Counter(range(300)), Counter(range(400, 440)), Counter(range(500, 505))
    assert left["language"] == clean + copies + passages
    assert left["near copies"].total() == 305 and set(range(2, 300)) < set(left["near copies"])
    assert left["benchmark passages"] == left["near copies"] - passages


def test_a_run_gives_whole_documents_in_even_shards(spark, folder):
    rows = pipeline.run(spark, folder).collect()
    texts = {(i, text, lang, source, n) for i, text, lang, source, n in documents()}
    assert rows and {tuple(r)[:5] for r in rows} <= texts
    assert not {r["doc_id"] for r in rows} & {*range(500, 604)}
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += len(r["text"]) + 1
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) < 2000


def test_tables_without_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
