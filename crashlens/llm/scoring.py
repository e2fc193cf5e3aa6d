"""How likely each text is, by a hashed maximum-entropy language model.

A token's chance depends on the two before it. Features of this history (the last token, the
last two, and the one before last alone) are hashed to rows of weights. The softmax has two
steps: first the token's class, then the token within its class. The commonest tokens have
such classes; all others share one, where their counts decide.

The model learns in rounds. In each, every task takes gradient steps on its own texts,
starting from the same weights, and the tasks' changes are averaged. Word counts are exact and
cover all training texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import kept, read

#: The token after the last word of each text; no word holds a line feed.
END = "\n"
#: Other white space than blanks, which becomes blanks.
BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)
#: Classes of common tokens and tokens in each; one more class holds all other tokens.
WIDTH = 32
#: Rows of weights for classes and for tokens within their class, powers of two.
ROWS = 1 << 13, 1 << 14
#: Tokens that are scored or learned from at a time.
BLOCK = 1 << 14


class Vocabulary(NamedTuple):
    """The commonest tokens by falling count, and totals over all training tokens.

    ``counts`` ends in zeros; the last is for tokens that are not among the commonest.
    """

    words: list[str]
    counts: np.ndarray
    tokens: int
    types: int

    @property
    def others(self) -> int:
        """The weight of the last class: the counts of its tokens, each plus 1, and 1 for whatever is new."""
        common = self.counts[: WIDTH * WIDTH]
        return self.tokens - int(common.sum()) + self.types - np.count_nonzero(common) + 1


class Weights(NamedTuple):
    """``classes[row]`` has a weight for each class, ``within[row]`` for each place in a class."""

    classes: np.ndarray
    within: np.ndarray
    class_bias: np.ndarray
    place_bias: np.ndarray


def first_weights(vocabulary: Vocabulary) -> Weights:
    """Weights by which each token has the chance that its count alone gives it."""
    common = vocabulary.counts[: WIDTH * WIDTH]
    places = np.where(common > 0, common + 1, 0).reshape(WIDTH, WIDTH)
    bias = [np.log(np.maximum(n, 1e-300)).astype(np.float32) for n in (np.append(places.sum(1), vocabulary.others), places)]
    return Weights(np.zeros((ROWS[0], WIDTH + 1), np.float32), np.zeros((ROWS[1], WIDTH), np.float32), *bias)


def tokens_of(text: str | None) -> list[str]:
    """The words of a text with A to Z in lower case, and the end."""
    words = (text or "").encode().lower().translate(BLANKS).decode().split(" ")
    return [*filter(None, words), END]


def count_tokens(docs: DataFrame, text: str = "text", most: int = 300_000) -> DataFrame:
    """``word`` and count ``c`` of each token; a task hands on its counts when it holds ``most`` words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "c"])

        found: Counter = Counter()
        for batch in batches:
            for value in batch["text"].to_pylist():
                found.update(tokens_of(value))
                if len(found) >= most:
                    yield counted()
                    found.clear()
        yield counted()

    words = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, c bigint")
    return kept(words.groupBy("word").agg(F.sum("c").alias("c")), "token-counts")


def common_tokens(counts: DataFrame, most: int = 100_000) -> Vocabulary:
    """The commonest tokens, at most ``most``; of those with equal counts all are taken or none."""
    tokens, types = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    upto = F.sum("n").over(Window.orderBy(F.desc("c")))  # over the few counts that occur, not the tokens
    enough = counts.groupBy("c").agg(F.count("*").alias("n")).withColumn("upto", upto).where(F.col("upto") <= most)
    least = enough.agg(F.min("c")).first()[0]
    rows = sorted(counts.where(F.col("c") >= F.lit(least)).collect(), key=lambda r: (-r["c"], r["word"]))
    padded = np.zeros(max(len(rows), WIDTH * WIDTH) + 1, np.int64)
    padded[: len(rows)] = [r["c"] for r in rows]
    return Vocabulary([r["word"] for r in rows], padded, tokens, types)


class Numbers(dict):
    """The place of each token in the vocabulary's counts; that of unknown ones is the last."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__((word, i) for i, word in enumerate(vocabulary.words))
        self.unknown = len(vocabulary.counts) - 1

    def __missing__(self, word: str) -> int:
        return self.unknown


def histories(ids: np.ndarray, starts: np.ndarray, before: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed history of each token, once for each feature; ``before`` stands before each text."""
    one = np.append(before, ids[:-1])
    one[starts] = before
    two = np.append(before, one[:-1])
    two[starts] = before
    mixed = one * 0x9E3779B1 + 1, (one * 0x85EBCA77 + two * 0xC2B2AE3D) + 2, two * 0x27D4EB2F + 3
    return tuple((m ^ (m >> 15)) * 0x2C1B3C6D & 0x7FFFFFFF for m in mixed)


def rows_of(history: np.ndarray, of_class: np.ndarray | int, rows: int) -> np.ndarray:
    return (((history + of_class * 0x165667B1) >> 7) & (rows - 1)).astype(np.uint16)


def summed(table: np.ndarray, rows: list[np.ndarray], bias: np.ndarray) -> np.ndarray:
    """The logits of each token: its bias and the weights of its features."""
    logits = table.take(rows[0], axis=0)
    for more in rows[1:]:
        logits += table.take(more, axis=0)
    logits += bias
    return logits


def softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances up to a factor, and that factor for each row. Biases are log counts, which don't overflow."""
    odds = np.exp(np.minimum(logits, 80, out=logits), out=logits)
    return odds, 1 / (odds @ np.ones(odds.shape[1], odds.dtype))


def log_chance(found: tuple[np.ndarray, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The log chance of the entry ``at`` in each row of a ``softmax``."""
    odds, factor = found
    return np.log(np.maximum(odds[np.arange(len(at)), at] * factor, 1e-37))


def chances(ids: np.ndarray, past: tuple[np.ndarray, ...], weights: Weights) -> tuple:
    """For a block of tokens the odds of classes and, for common tokens, of places, with their rows."""
    of_class = np.minimum(ids // WIDTH, WIDTH)
    rows = [rows_of(p, 0, ROWS[0]) for p in past]
    classes = softmax(summed(weights.classes, rows, weights.class_bias))
    common = np.flatnonzero(of_class < WIDTH)
    inner = [rows_of(p[common], of_class[common] + 1, ROWS[1]) for p in past]
    places = softmax(summed(weights.within, inner, weights.place_bias.take(of_class[common], axis=0)))
    return of_class, rows, classes, common, inner, places


def move(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
    """A gradient step on the rows of ``table``, smaller where a row has moved a lot (AdaGrad)."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    if len(rows):
        total, own = np.add.reduceat(slopes.take(order, axis=0), starts, axis=0), ordered[starts]
        squares[own] += np.einsum("ij,ij->i", total, total) / total.shape[1]
        table[own] += total * (rate / np.sqrt(squares[own] + 1.0)).astype(np.float32)[:, None]


def learn(ids: np.ndarray, past: tuple[np.ndarray, ...], weights: Weights, squares: tuple, rate: float) -> None:
    """A gradient step on a block of tokens; changes ``weights``."""
    of_class, rows, classes, common, inner, places = chances(ids, past, weights)
    slopes, deeper = (odds * -factor[:, None] for odds, factor in (classes, places))
    slopes[np.arange(len(ids)), of_class] += 1
    deeper[np.arange(len(common)), ids[common] % WIDTH] += 1
    for r, i in zip(rows, inner):
        move(weights.classes, squares[0], r, slopes, rate)
        move(weights.within, squares[1], i, deeper, rate)


class Texts(NamedTuple):
    """Some whole texts of a batch as token numbers, and their histories."""

    rows: pa.RecordBatch
    ids: np.ndarray
    past: tuple[np.ndarray, ...]
    starts: np.ndarray
    unknown: list[Counter]

    def blocks(self) -> Iterator[tuple[slice, np.ndarray, tuple[np.ndarray, ...]]]:
        for at in range(0, len(self.ids), BLOCK):
            part = slice(at, at + BLOCK)
            yield part, self.ids[part], tuple(p[part] for p in self.past)


def texts_of(batches: Iterator[pa.RecordBatch], numbers: Numbers) -> Iterator[Texts]:
    """The texts in the column ``text``, about sixteen blocks or a single text at a time."""
    for batch in batches:
        first, size, ids, unknown = 0, 0, [], []
        for at, text in enumerate(batch["text"].to_pylist(), 1):
            tokens = tokens_of(text)
            ids.append(np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens)))
            unknown.append(Counter(tokens[i] for i in np.flatnonzero(ids[-1] == numbers.unknown)))
            size += len(tokens)
            if size >= 16 * BLOCK or at == len(batch):
                starts, joined = np.cumsum([0, *[len(t) for t in ids[:-1]]]), np.concatenate(ids)
                past = histories(joined, starts, numbers.unknown + 1)
                yield Texts(batch.slice(first, at - first), joined, past, starts, unknown)
                first, size, ids, unknown = at, 0, [], []


def learned(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", rounds: int = 2, rate: float = 0.2) -> Weights:
    """The weights after ``rounds`` rounds; each text is learned from in one of them, by its hash."""
    context, weights, pieces = docs.sparkSession.sparkContext, first_weights(vocabulary), 16
    texts = docs.select(F.col(text).alias("text")).where("text is not null")

    def changes(batches: Iterator[pa.RecordBatch], known: Broadcast) -> Iterator[pa.RecordBatch]:
        vocabulary, old = known.value
        new = Weights(*[table.copy() for table in old])
        squares, tokens = tuple(np.zeros(rows) for rows in ROWS), 0
        for some in texts_of(batches, Numbers(vocabulary)):
            for _, ids, past in some.blocks():
                learn(ids, past, new, squares, rate)
                tokens += len(ids)
        moved = np.concatenate([(a - b).ravel() for a, b in zip(new[:2], old[:2])]) * np.float32(tokens)
        parts = [part.tobytes() for part in np.array_split(moved, pieces)] if tokens else []
        columns = [pa.array(range(len(parts)), pa.int32()), pa.array([tokens] * len(parts), pa.int64()), pa.array(parts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["piece", "tokens", "change"])

    def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                total = totals.setdefault(row["piece"], [0, 0])
                total[0] += row["tokens"]
                total[1] = total[1] + np.frombuffer(row["change"], np.float32).astype(np.float64)
        columns = [list(totals), [t[0] for t in totals.values()], [t[1].astype(np.float32).tobytes() for t in totals.values()]]
        kinds = pa.int32(), pa.int64(), pa.binary()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["piece", "tokens", "change"])

    schema = "piece int, tokens bigint, change binary"
    for part in range(rounds):
        known = context.broadcast((vocabulary, weights))
        now = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == part)
        moves = now.mapInArrow(lambda batches, known=known: changes(batches, known), schema)
        rows = sorted(moves.repartition("piece").mapInArrow(added_up, schema).collect())
        if rows:
            change = np.concatenate([np.frombuffer(r["change"], np.float32) / np.float32(r["tokens"]) for r in rows])
            classes, within = np.split(change, [weights.classes.size])
            weights = weights._replace(
                classes=weights.classes + classes.reshape(weights.classes.shape), within=weights.within + within.reshape(weights.within.shape)
            )
    return weights


def log_chances(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: Weights, id: str, text: str = "text") -> DataFrame:
    """``id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

    Both scores are log10 of a text's chance: by counts alone, each plus 1, and by the model.
    Null and empty texts have the end as their only token. Repeated rows each give a row.
    """
    known = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = known.value
        numbers, plain = Numbers(vocabulary), np.log(vocabulary.counts + 1.0)
        for some in texts_of(batches, numbers):
            logs = np.empty(len(some.ids))
            for part, ids, past in some.blocks():
                of_class, _, classes, common, _, places = chances(ids, past, weights)
                inner = plain[ids] - np.log(vocabulary.others)
                inner[common] = log_chance(places, ids[common] % WIDTH)
                logs[part] = log_chance(classes, of_class) + inner
            sums = [np.add.reduceat(v, some.starts) for v in (np.ones(len(logs), int), vocabulary.counts[some.ids] > 0, plain[some.ids], logs)]
            new = pa.array([list(c.items()) for c in some.unknown], pa.map_(pa.string(), pa.int64()))
            columns = [some.rows["id"], pa.array(sums[0]), pa.array(sums[1].astype(int)), pa.array(sums[2]), pa.array(sums[3]), new]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_known", "plain", "model", "unknown"])

    kind = docs.schema[id].dataType.simpleString()
    schema = f"id {kind}, n_tokens bigint, n_known bigint, plain double, model double, unknown map<string,bigint>"
    scored = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(score, schema)
    stored = kept(scored.withColumn("at", F.monotonically_increasing_id()), "scored-texts")

    # Tokens beyond the vocabulary get their counts by a join.
    rare = stored.select("at", F.explode("unknown").alias("word", "times")).join(counts, "word")
    more = rare.groupBy("at").agg(F.sum("times").alias("times"), F.sum(F.col("times") * F.log(F.col("c") + F.lit(1.0))).alias("logs"))
    times, logs = F.coalesce("times", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    base = F.col("plain") + logs - F.col("n_tokens") * float(np.log(vocabulary.tokens + vocabulary.types + 1))
    return stored.join(more, "at", "left").select(
        F.col("id").alias(id),
        "n_tokens",
        (F.col("n_known") + times).alias("n_known"),
        (base / float(np.log(10))).alias("base_score"),
        ((F.col("model") + logs) / float(np.log(10))).alias("score"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log chance of each document by a model of those that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    training = docs.where(~apart)
    counts = count_tokens(training)
    vocabulary = common_tokens(counts)
    found = log_chances(docs, counts, vocabulary, learned(training, vocabulary), "doc_id")
    return found.select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
