"""The language of a text, word by word.

A known word counts with its log frequency in each language. An unknown one counts with the
mean log frequency of its character n-grams, the longest kind of which any is known.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.samples import held_out
from crashlens.llm.tables import read

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4


class LanguageModel(NamedTuple):
    """``words`` and ``grams`` (between spaces at a word's ends) lead to rows of ``logs``.

    ``seen`` tells for each word in which languages it was found.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    logs: np.ndarray
    seen: np.ndarray


def learn_languages(docs: DataFrame, vocabulary: int = 100_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all ``docs``.

    Rows without a text or language are ignored. The model holds the commonest words of each
    language, and their n-grams: an equal share of ``vocabulary`` pairs of word and language
    for each, and what some languages leave for the others.
    """
    labelled = docs.where("lang is not null and text is not null")
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    ranked = labelled.select("lang", words.alias("word")).groupBy("lang", "word").count()
    # The commonest words of each part of a language come first, so no task ranks all its words.
    for part in (["lang", F.pmod(F.xxhash64("word"), F.lit(32))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*part).orderBy(F.desc("count"), "word"))
        ranked = ranked.withColumn("rank", rank).where(F.col("rank") <= vocabulary)
    common = ranked.orderBy("rank", "lang").limit(vocabulary).select("lang", "word", "count").collect()

    languages = sorted({r["lang"] for r in common})
    place = {language: i for i, language in enumerate(languages)}
    of_words, of_grams = defaultdict(lambda: np.zeros(len(languages))), defaultdict(lambda: np.zeros(len(languages)))
    for lang, word, n in common:
        of_words[word][place[lang]] += n
        for gram in grams_of(word):
            of_grams[gram][place[lang]] += 1

    def logs(counts: dict[str, np.ndarray], kind: dict[str, int]) -> np.ndarray:
        """Log frequencies among the entries of the same kind, half a count added to each."""
        table, kinds = np.array([*counts.values()]).reshape(len(counts), len(languages)) + 0.5, np.array([kind[k] for k in counts], int)
        totals = np.array([table[kinds == k].sum(0) for k in range(LONGEST_GRAM + 1)])
        return np.log(table / totals[kinds])

    both = np.concatenate([logs(of_words, dict.fromkeys(of_words, 0)), logs(of_grams, {g: len(g) for g in of_grams})])
    known = {word: i for i, word in enumerate(of_words)}
    seen = np.array([*of_words.values()]).reshape(len(known), len(languages)) > 0
    return LanguageModel(languages, known, {g: len(known) + i for i, g in enumerate(of_grams)}, both.astype(np.float32), seen)


def grams_of(word: str) -> Counter:
    """The character n-grams of a word and of the spaces around it."""
    text = f" {word} "
    return Counter(text[i : i + n] for n in range(1, LONGEST_GRAM + 1) for i in range(len(text) - n + 1))


def identify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language of ``text`` and its probability; ``und`` without letters."""
    words = WORD.findall((text or "").lower())
    if not model.languages or not any(map(str.isalpha, words)):
        return "und", 0.0
    rows, unseen = [], []
    find = model.grams.get
    for word, row in zip(words, map(model.words.get, words)):
        if row is not None:
            rows.append(row)
            continue
        padded = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            known = [g for i in range(len(padded) - n + 1) if (g := find(padded[i : i + n])) is not None]
            if known:
                unseen.append(known)
                break
    total = model.logs[rows].sum(0, dtype=np.float64)
    if unseen:
        each = np.repeat([1 / len(known) for known in unseen], [len(known) for known in unseen])
        total += each @ model.logs[[g for known in unseen for g in known]]
    odds = np.exp(total - total.max())
    best = int(odds.argmax())
    return model.languages[best], float(odds[best] / odds.sum())


def with_language(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` for each row of ``docs``.

    ``lang_pred`` is a learned language, or ``und`` (score 0) for a text that is null or has
    no letter, or if nothing was learned. Repeated rows each give a row.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify(t.as_py(), model) for t in batch["text"]]
            columns = [batch["id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [id, "lang_pred", "score"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(score, f"`{id}` {kind}, lang_pred string, score double")


def known_share(text: str, language: str, model: LanguageModel) -> float:
    """The share of the different words of ``text`` that were found in ``language``.

    Two known words are added, as two or three unknown ones alone say little.
    """
    words = set(WORD.findall(text.lower()))
    rows = [row for row in map(model.words.get, words) if row is not None]
    return float(model.seen[rows, model.languages.index(language)].sum() + 2) / (len(words) + 2)


def least_known_share(docs: DataFrame, model: LanguageModel) -> float:
    """Half the known share that 99 % of labelled ``docs`` reach; 0 if there are none.

    ``docs`` should not be those that ``model`` was learned from. All of them are measured.
    """
    labelled = docs.where(F.col("lang").isin(model.languages) & F.col("text").isNotNull())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["text"].to_pylist(), batch["lang"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([known_share(*pair, model) for pair in pairs], pa.float64())], ["share"])

    shares = labelled.select("text", "lang").mapInArrow(measure, "share double")
    return (shares.agg(F.percentile_approx("share", 0.01)).first()[0] or 0.0) / 2


def in_known_language(docs: DataFrame, model: LanguageModel, least_known: float, least_score: float = 0.5) -> DataFrame:
    """``docs`` whose text is in a learned language with a probability of ``least_score`` or more.

    The probability only compares learned languages, so at least the share ``least_known`` of
    the words must be known too. Other languages and strings of letters fail that, unless they
    have only a few words.
    """
    names = docs.columns

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = ((text, *identify(text, model)) for text in texts)
            fits = [lang != "und" and score >= least_score and known_share(text, lang, model) >= least_known for text, lang, score in found]
            yield batch.filter(pa.array(fits, pa.bool_()))

    return docs.select(names).mapInArrow(choose, docs.schema)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the documents that aren't held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
