"""Toxic spans and documents by a linear-chain conditional random field.

The field tags each word of a document as toxic or not, from the word and its first letters
and from its neighbours' tags. People mark whole documents, so the words to learn from are
labelled first: those whose features explain the marked documents and hardly occur in others.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.samples import held_out, sample_ids
from crashlens.llm.tables import read

WORD = re.compile(r"\w+")


class ToxicityModel(NamedTuple):
    """A chain of two tags, 0 for clean and 1 for toxic, and how tags make a document's score.

    ``weights`` and ``bias`` speak for tag 1; ``moves[a, b]`` for tag ``b`` after ``a``. The
    document's score is the logistic function of ``slope`` times its expected toxic words
    (up to ``MOST_WORDS``) plus ``offset``.
    """

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    slope: float
    offset: float


MOST_WORDS = 5.0


def features(word: str) -> tuple[str, ...]:
    """The word itself and its first letters, which inflected forms share."""
    return f"={word}", word[:4], word[:5]


def telling_features(texts: list[list[str]], toxic: list[bool], purity: float = 0.95, least: int = 3) -> set[str]:
    """Features that together explain the toxic documents.

    Each time, the one is taken that occurs in most toxic documents not yet explained, of
    those whose documents are toxic by ``purity`` or more; the last ones explain ``least``.
    """
    def of_document(words: list[str]) -> set[str]:
        return {f for word in set(words) for f in features(word)}

    everywhere, in_toxic = Counter(), Counter()
    for words, bad in zip(texts, toxic):
        everywhere.update(found := of_document(words))
        if bad:
            in_toxic.update(found)
    pure = {f: set() for f, n in in_toxic.items() if n >= least and n >= purity * everywhere[f]}
    del everywhere, in_toxic  # they hold every word; the documents are listed for the few pure features
    for i, words in enumerate(texts):
        if toxic[i]:
            for f in of_document(words) & pure.keys():
                pure[f].add(i)
    chosen, times = set(), Counter()
    while pure:
        # A document counts until two of its features are known, as it may hold several kinds.
        best = max(pure, key=lambda f: (len(pure[f]), -len(f), f))
        if len(pure[best]) < least:
            break
        chosen.add(best)
        times.update(docs := pure.pop(best))
        done = {i for i in docs if times[i] >= 2}
        pure = {f: left for f, docs in pure.items() if len(left := docs - done) >= least} if done else pure
    return chosen


def chain_marginals(scores: np.ndarray, moves: np.ndarray, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For many chains, the chance of tag 1 at each word and of each move between tags.

    ``scores[chain, word]`` speaks for tag 1. Shorter chains are padded at their ends, where
    ``inside`` is False; what stands there says nothing about the words before it. Forward
    and backward messages are normalised.
    """
    n, length = scores.shape
    step, emit = np.exp(moves), np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=2)
    ahead, back = np.empty((n, length, 2)), np.ones((n, length, 2))
    ahead[:, 0] = emit[:, 0]
    for t in range(length):
        if t:
            ahead[:, t] = (ahead[:, t - 1] @ step) * emit[:, t]
        ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        back[:, t] = (back[:, t + 1] * emit[:, t + 1]) @ step.T
        if inside is not None:
            back[~inside[:, t + 1], t] = 1
        back[:, t] /= back[:, t].sum(1, keepdims=True)
    both = ahead * back
    pairs = ahead[:, :-1, :, None] * step * (back * emit)[:, 1:, None, :]
    return (both / both.sum(2, keepdims=True))[:, :, 1], pairs / pairs.sum((2, 3), keepdims=True)


def fit_chain(
    texts: list[list[str]], tagged: list[list[bool]], length: int = 16, most_pieces: int = 5000, rounds: int = 100
) -> tuple[dict[str, float], float, np.ndarray]:
    """Weights, bias and moves that make the given tags likely, on pieces of up to ``length`` words.

    Only features of toxic words get weights; other words have the bias alone. It learns from
    up to ``most_pieces`` pieces with such features and as many without.
    """
    known = {f: i for i, f in enumerate(sorted({f for ws, ts in zip(texts, tagged) for w, t in zip(ws, ts) if t for f in features(w)}))}
    none = len(known)
    rows = {w: row for w in set().union(*texts) if min(row := [known.get(f, none) for f in features(w)]) < none}
    # Pieces are places until they are chosen: as lists of words, those of all texts would take much memory.
    places = np.array([(i, at) for i, words in enumerate(texts) for at in range(0, len(words), length)])
    if not known or not len(places):
        return {}, -20.0, np.zeros((2, 2))
    hot = np.array([not rows.keys().isdisjoint(texts[i][at : at + length]) for i, at in places])
    spread = [same[:: len(same) // most_pieces + 1] for same in (np.flatnonzero(hot), np.flatnonzero(~hot))]
    pieces = [(texts[i][at : at + length], tagged[i][at : at + length]) for i, at in places[np.concatenate(spread)]]
    plain = [none] * len(features(""))
    x = np.array([[rows.get(w, plain) for w in words] + [plain] * (length - len(words)) for words, _ in pieces])
    y = np.array([marks + [False] * (length - len(marks)) for _, marks in pieces], float)
    inside = np.arange(length) < np.array([[len(words)] for words, _ in pieces])
    old = np.stack([1 - y, y], axis=2) * inside[:, :, None]
    seen = np.einsum("nta,ntb->ab", old[:, :-1], old[:, 1:])
    params = np.concatenate([np.zeros(none + 1), [-4.0], np.zeros(4)])  # one for each feature, none, bias, moves
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for k in range(1, rounds + 1):
        params[none] = 0
        chance, pairs = chain_marginals(params[:none + 1][x].sum(2) + params[none + 1], params[none + 2 :].reshape(2, 2), inside)
        error, pairs = (y - chance) * inside, pairs * inside[:, 1:, None, None]
        slope = np.concatenate([
            np.bincount(x.ravel(), np.repeat(error.ravel(), x.shape[2]), none + 1), [error.sum()], (seen - pairs.sum((0, 1))).ravel()
        ]) - 0.1 * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2  # Adam
        params += 0.2 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    weights = {f: float(params[i]) for f, i in known.items() if abs(params[i]) > 0.01}
    return weights, float(params[none + 1]), params[none + 2 :].reshape(2, 2)


def weighty_stems(model: ToxicityModel) -> set[str]:
    """The first four letters of all words that have a weight."""
    return {feature.removeprefix("=")[:4] for feature in model.weights}


def toxic_words(words: list[str], model: ToxicityModel, stems: set[str]) -> tuple[list[int], np.ndarray]:
    """The places of words that may have a weight, and the chance that each is toxic.

    Words between them all score the bias, so a power of one matrix leads over each gap.
    """
    places = [i for i, word in enumerate(words) if word[:4] in stems]
    if not places:
        return places, np.zeros(0)
    plain = np.exp(model.moves) * np.exp([0.0, model.bias])
    weights = [sum(model.weights.get(f, 0.0) for f in features(words[i])) for i in places]
    emits = [np.array([1.0, np.exp(min(30.0, model.bias + weight))]) for weight in weights]

    def over(gap: int) -> np.ndarray:
        """The messages' way over ``gap`` plain words, on a scale of its own."""
        result, power = np.eye(2), plain / plain.max()
        while gap:
            if gap & 1:
                result = result @ power
                result /= result.max()
            power = power @ power
            power /= power.max()
            gap >>= 1
        return result

    step = np.exp(model.moves)
    start = np.array([1.0, np.exp(model.bias)]) @ over(places[0] - 1) @ step if places[0] else np.ones(2)
    links = [over(b - a - 1) @ step for a, b in zip(places, places[1:])]
    ahead = [start * emits[0]]
    for link, emit in zip(links, emits[1:]):
        ahead.append((ahead[-1] / ahead[-1].sum()) @ link * emit)
    back = [over(len(words) - 1 - places[-1]) @ np.ones(2)]
    for link, emit in zip(links[::-1], emits[:0:-1]):
        back.append(link @ (emit * back[-1] / back[-1].sum()))
    both = np.array(ahead) * np.array(back[::-1])
    return places, both[:, 1] / both.sum(1)


def document_score(chances: np.ndarray, model: ToxicityModel) -> float:
    """The chance that a document is toxic, from those of its words."""
    return float(1 / (1 + np.exp(-(model.slope * min(MOST_WORDS, chances.sum()) + model.offset))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = 2500) -> ToxicityModel:
    """Learn from about ``training_docs`` documents marked toxic and as many others.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic`` (rows with a null are ignored).
    """
    marks = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    ids = sample_ids(marks.where("toxic in (0, 1)").distinct(), "toxic", training_docs)
    rows = docs.select("doc_id", "text").join(ids, "doc_id").where("text is not null").collect()
    rows = sorted({(r["text"], r["toxic"]) for r in rows})  # copies say nothing new
    toxic = [mark == 1 for _, mark in rows]
    texts = [[sys.intern(word) for word in WORD.findall(text.lower())] for text, _ in rows]
    telling = telling_features(texts, toxic)
    tagged = [[bad and not telling.isdisjoint(features(w)) for w in words] for words, bad in zip(texts, toxic)]
    model = ToxicityModel(*fit_chain(texts, tagged), 1.0, 0.0)

    # How many toxic words make a toxic document: a logistic regression in one variable.
    stems = weighty_stems(model)
    found = np.array([min(MOST_WORDS, toxic_words(words, model, stems)[1].sum()) for words in texts] or [0.0])
    x, y, w = np.stack([found, np.ones_like(found)]), np.array(toxic or [False], float), np.array([1.0, -1.0])
    for _ in range(30):  # Newton's steps, held back so that separable labels give finite weights
        p = 1 / (1 + np.exp(-(w @ x)))
        w += np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.1 * np.eye(2), x @ (y - p) - 0.1 * w)
    return model._replace(slope=float(w[0]), offset=float(w[1]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``score`` and ``spans`` for each row of ``docs``.

    ``spans`` are the places of words that are likelier toxic than not, in code points, the
    end exclusive. Null and empty texts have none and the score of a text without toxic
    words. Repeated rows each give a row.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def tag(value: str | None, stems: set[str]) -> tuple[float, list[dict]]:
        value = (value or "").lower()
        places, chances = toxic_words(WORD.findall(value), model, stems)
        bad = {i for i, chance in zip(places, chances) if chance > 0.5}
        spans = [{"start": m.start(), "end": m.end()} for i, m in enumerate(WORD.finditer(value)) if i in bad] if bad else []
        return document_score(chances, model), spans

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems = weighty_stems(model)
        for batch in batches:
            found = [tag(t.as_py(), stems) for t in batch["text"]]
            columns = [batch["id"], pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], span)]
            yield pa.RecordBatch.from_arrays(columns, [id, "score", "spans"])

    kind = docs.schema[id].dataType.simpleString()
    schema = f"`{id}` {kind}, score double, spans array<struct<start:int,end:int>>"
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(score, schema)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from the labels of documents that aren't held out."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    found = with_toxicity(docs, model)
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )
