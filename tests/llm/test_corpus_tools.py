"""Shards, mixes, archives and the two learned models on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm.language import in_known_language, learn_languages, least_known_share, with_language
from crashlens.llm.mixing import mixed
from crashlens.llm.sharding import cheapest_transfers, documents_in_shards, read_shards, reshard_files, write_shards
from crashlens.llm.simhash import without_near_copies
from crashlens.llm.toxicity import chain_marginals, learn_toxicity, with_toxicity
from crashlens.llm.warc import parse_records, read_bundles, read_frame, read_seek_table, write_bundles

DOCS = "doc_id long, text string, lang string, source string, shard string, tokens int"


def test_transfers_move_the_fewest_bytes():
    flow = cheapest_transfers({0: 9, 1: 1, 2: 5}, {0: 5, 1: 5, 2: 5}, lambda i, j: int(i != j))
    assert flow == {(0, 0): 5, (0, 1): 4, (1, 1): 1, (2, 2): 5}
    with pytest.raises(ValueError):
        cheapest_transfers({0: 2}, {0: 1}, lambda i, j: 0)


def test_shards_hold_equal_bytes_and_every_row(spark):
    rows = [(i, "x" * (i % 50), "en", "a" if i % 3 else None, "old", 1) for i in range(400)] + [(1, "x", "en", "b", "old", 1), (None, None, None, None, None, None)]
    got = documents_in_shards(spark.createDataFrame(rows, DOCS), shards=4).collect()
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in got) == sorted((r[0] or -1, r[1] or "") for r in rows)
    for shard in range(4):
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in got)))
    sizes = [sum(len(r["text"] or "") + 1 for r in got if r["shard"] == shard) for shard in range(4)]
    assert max(sizes) - min(sizes) <= 100
    assert documents_in_shards(spark.createDataFrame([], DOCS), shards=4).count() == 0


def test_only_changed_shards_are_written_again(spark, scratch):
    # Shard 0 is far too large, shard 1 has room, shards 2 and 3 are full.
    texts = [(i, "x" * 99, shard) for i, shard in enumerate([0] * 60 + [1] * 20 + [2] * 40 + [3] * 40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, shard int")
    write_shards(docs, f"{scratch}/first", "doc_id")
    first, size = dict.fromkeys(range(4), f"{scratch}/first"), F.octet_length("text") + 1
    files = reshard_files(spark, first, docs.schema, f"{scratch}/second", size, "doc_id", 4, slack=0.05)
    assert files == {0: f"{scratch}/second", 1: f"{scratch}/second", 2: f"{scratch}/first", 3: f"{scratch}/first"}
    got = read_shards(spark, files, docs.schema).collect()
    assert sorted((r["doc_id"], r["text"]) for r in got) == [t[:2] for t in texts]
    assert all(r["shard"] == texts[r["doc_id"]][2] for r in got if r["doc_id"] >= 60)
    for shard, least in enumerate([38, 38, 40, 40]):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots))) and least <= len(slots) <= 42

    # Two shards fewer, then nothing to do.
    fewer = reshard_files(spark, files, docs.schema, f"{scratch}/third", size, "doc_id", 2, slack=0.05)
    assert set(fewer) == {0, 1} and read_shards(spark, fewer, docs.schema).count() == len(texts)
    assert reshard_files(spark, fewer, docs.schema, f"{scratch}/fourth", size, "doc_id", 2, slack=0.2) == fewer


def test_shortages_go_to_siblings_first(spark):
    # Web has ten tokens of English news and plenty else; books have plenty.
    rows = [(i, "one two", "en", "news", "", 0) for i in range(5)] + [(10 + i, "a b", "en", "blog", "", 0) for i in range(500)]
    rows += [(1000 + i, "c d", "de", "book", "", 0) for i in range(500)] + [(5000, None, "en", "news", "", 0), (5001, "", None, None, "", 0)]
    domain = F.when(F.col("source") == "book", "books").otherwise("web")
    drawn = mixed(spark.createDataFrame(rows, DOCS), domain, {"web/en/news": 1.0}, budget=800, epochs=2)
    tokens = {r["origin"]: r["n"] for r in drawn.groupBy("origin").agg(F.sum("tokens").alias("n")).collect()}
    assert tokens == {"news": 20, "blog": 380, "book": 400}
    assert drawn.where("origin = 'news'").groupBy("row.doc_id").count().where("count <> 2").count() == 0
    assert mixed(spark.createDataFrame([], DOCS), domain, {}).count() == 0


def test_archives_give_back_every_page(spark, scratch):
    html = {1: "short", 2: "short", 3: "é" * 80, 4: "é" * 80, 5: None, 6: "\r\n\r\nx" * 50, 7: "long" * 3000}
    pages = spark.createDataFrame([(i, f"http://x/{i} é" if i != 5 else None, h) for i, h in html.items()], "page_id long, url string, html string")
    index = write_bundles(pages, f"{scratch}/warc", frame_bytes=500)
    got = {r["page_id"]: r for r in read_bundles(index).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items() if r["refers_to"]} == {4: ("revisit", 3)}
    for i, h in html.items():
        payload = (h or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[i]["payload"] == (None if i == 4 else payload)
    assert read_bundles(write_bundles(pages.limit(0), f"{scratch}/none")).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["ba", "lo", "mi"], "bb": ["kur", "zag", "tsch"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(40))
    docs = spark.createDataFrame([(i, text(lang), lang) for i in range(60) for lang in parts], "doc_id long, text string, lang string")
    model = learn_languages(docs)
    new = [(i, text(lang)) for i, lang in enumerate(["aa", "bb"] * 10)] + [(90, None), (91, "12 ...")]
    got = {r["doc_id"]: r["lang_pred"] for r in with_language(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert got == {i: ["aa", "bb"][i % 2] for i in range(20)} | {90: "und", 91: "und"}
    assert learn_languages(docs.limit(0)).languages == []


def test_texts_in_no_learned_language_go(spark):
    # Made-up languages of 300 words each, and texts of random letters.
    rng = random.Random(7)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(3, 8)))
    words = {"aa": [word("abeilmno") for _ in range(300)], "bb": [word("achkrstuz") for _ in range(300)]}
    text = lambda lang: " ".join(rng.choices(words[lang], k=40))
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)], schema)
    model = learn_languages(docs.where("doc_id < 90"))
    least = least_known_share(docs.where("doc_id >= 90"), model)
    junk = [(200 + i, " ".join(word("abcdefghijklmnopqrstuvwxyz") for _ in range(40)), "aa") for i in range(50)]
    mixed_in = docs.union(spark.createDataFrame([*junk, (300, None, "aa"), (301, "12", "aa")], schema))
    assert {r["doc_id"] for r in in_known_language(mixed_in, model, least).collect()} == set(range(120))
    assert least_known_share(docs.limit(0), model) == 0


def test_languages_are_learned_and_measured_on_all_documents(spark):
    # Made-up words, one for each document, that no other document has.
    own = F.translate(F.format_string("%05d", F.col("id")), "0123456789", "abcdefghij")
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), own.alias("text"), F.lit("aa").alias("lang"))
    model = learn_languages(docs)
    assert len(model.words) == 12_000
    # Of 4000 texts, 40 have from 1 to 40 unknown words beside a known one.
    unknown = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.col("doc_id") + 1), lambda i: F.concat(F.lit("z"), F.translate(i.cast("string"), "0123456789", "abcdefghij"))))
    text = F.when(F.col("doc_id") < 40, F.concat_ws(" ", "text", unknown)).otherwise(F.col("text"))
    assert least_known_share(docs.where("doc_id < 4000").withColumn("text", text), model) == 3 / 4 / 2


def test_chain_marginals_equal_those_of_all_taggings():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(1, 7)), rng.normal(size=(2, 2))
    total, toxic = 0.0, np.zeros(7)
    for tags in product((0, 1), repeat=7):
        weight = np.exp(scores[0] @ tags + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
        total, toxic = total + weight, toxic + weight * np.array(tags)
    assert np.allclose(chain_marginals(scores, moves)[0][0], toxic / total)
    padded = np.append(scores, rng.normal(size=(1, 3)), axis=1)
    assert np.allclose(chain_marginals(padded, moves, np.arange(10)[None] < 7)[0][0, :7], toxic / total)


def test_toxic_words_of_held_out_texts(spark):
    rng = random.Random(5)

    def text(bad: bool) -> str:
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(50)]
        return " ".join(words[:20] + ["grumbler"] * 2 * bad + words[20:])  # stands in for an insult

    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(200)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = learn_toxicity(docs, labels)
    new = spark.createDataFrame([(i, text(i % 2 == 0)) for i in range(10)] + [(10, None), (11, "")], "doc_id long, text string")
    for r in with_toxicity(new, model).collect():
        toxic = r["doc_id"] < 10 and r["doc_id"] % 2 == 0
        assert (r["score"] >= 0.5) == toxic and len(r["spans"]) == 2 * toxic


def test_toxicity_is_learned_from_short_comments(spark):
    rng = random.Random(9)

    def text(bad: bool) -> str:
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randint(5, 14))]
        return " ".join([*words, *["grumbler"] * bad])  # stands in for an insult

    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(200)], "doc_id long, text string")
    model = learn_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    new = spark.createDataFrame([(i, text(i % 2 == 0)) for i in range(40)], "doc_id long, text string")
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in with_toxicity(new, model).collect())


def test_a_rare_language_keeps_its_words(spark):
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choices(letters, k=6))
    common = [(i, " ".join(word("abcdefgh") for _ in range(40)), "aa") for i in range(300)]
    rare = [(1000 + i, "oxu zyx wuz", "bb") for i in range(5)]
    model = learn_languages(spark.createDataFrame(common + rare, "doc_id long, text string, lang string"), vocabulary=50)
    assert model.languages == ["aa", "bb"] and {"oxu", "zyx", "wuz"} <= set(model.words) and len(model.words) == 50


def test_pages_that_share_an_id_keep_their_texts(spark, scratch):
    one, two = "first " * 40, "second " * 40
    pages = spark.createDataFrame([(1, "a", one), (2, "b", one), (2, "c", two), (3, "d", two), (3, "d", two)], "page_id long, url string, html string")
    got = read_bundles(write_bundles(pages, f"{scratch}/warc")).collect()
    assert sorted((r["page_id"], r["url"], r["refers_to"] or 0, (r["payload"] or b"").decode()) for r in got) == [
        (1, "a", 0, one), (2, "b", 1, ""), (2, "c", 0, two), (3, "d", 2, ""), (3, "d", 2, ""),
    ]


def test_single_records_are_read_through_the_index(spark, scratch):
    html = {i: f"page {i} " * (i + 1) for i in range(60)}
    pages = spark.createDataFrame([(i, "u", h) for i, h in html.items()], "page_id long, url string, html string")
    for r in write_bundles(pages, f"{scratch}/warc", frame_bytes=900).collect():
        offset, size = read_seek_table(r["file"])[r["frame"]]
        record = read_frame(r["file"], offset, size)[r["offset"] : r["offset"] + r["length"]]
        (found,) = parse_records(record)
        assert (found["page_id"], found["payload"].decode()) == (r["page_id"], html[r["page_id"]])


def test_columns_with_the_names_of_intermediate_ones_survive(spark):
    columns = ["part", "of", "at", "shift", "row", "size", "tie", "n", "doc", "slot"]
    rows = [(i, f"text {i} " * 9, "s", *[i] * len(columns)) for i in range(30)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(f'`{c}` int' for c in columns)}")
    got = documents_in_shards(docs, shards=3).collect()
    assert sorted(tuple(r[c] for c in columns[:-1]) for r in got) == [(i,) * 9 for i in range(30)]
    assert sorted(map(tuple, without_near_copies(docs, most_bits=0).collect())) == rows


def test_near_copies_with_null_and_repeated_ids(spark):
    copy, clean = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(1, copy), (1, copy), (2, copy), (2, clean), (None, copy), (None, "thirteen fourteen fifteen sixteen")]
    left = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert [tuple(r) for r in left.collect()] == [(1, copy), (2, clean), (None, rows[5][1])]
