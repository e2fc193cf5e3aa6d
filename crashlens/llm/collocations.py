"""Phrases whose words stand together far more often than apart, for each language.

Every word of a text opens one window: itself and the words that follow it, padded with null
where the piece of text ends. Only whole windows are counted. Summing their counts over the
last column, then over the last two, and so on (a ROLLUP) gives the counts of all shorter
phrases, since each place of a phrase begins exactly one window.

Most windows occur once and say nothing about frequent phrases. So runs of two words are
counted first, by hash, then runs of three whose parts are frequent, and a window is also
padded from where it can no longer be frequent. Occurrences of frequent phrases are never
cut, so their counts stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import kept, read

#: Texts are cut into pieces at these characters; no phrase reaches over them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: What texts go through as UTF-8: ends of pieces become line feeds, and tabs blanks.
CLEAN = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")
#: Size of a filter of frequent runs, in bits. A fuller filter only lets more runs through.
FILTER_BITS = 1 << 27
#: Tokens that are worked on at a time.
CHUNK = 1 << 20


class Numbers(dict):
    """Numbers words in the order in which they are looked up; 0 ends a piece, and -1 is no word."""

    def __init__(self):
        super().__init__({"\n": 0})
        self.hashes = [0]

    def __missing__(self, word: str) -> int:
        if not word:
            return -1
        self[word] = number = len(self)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return number


class Chunk(NamedTuple):
    """Some whole texts as word numbers, each with the number of its language."""

    ids: np.ndarray
    langs: np.ndarray
    words: list[str]
    hashes: np.ndarray
    names: list[str]


def word_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """The words of ``text`` with A to Z in lower case, in chunks of bounded size but for single texts."""
    def chunk() -> Chunk:
        langs = np.repeat(np.array(of), [len(t) for t in texts])
        return Chunk(np.concatenate(texts), langs, list(numbers), np.array(numbers.hashes, np.uint64), list(names))

    numbers, names, texts, of, size = Numbers(), {}, [], [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            # Bytes know only ASCII letters as letters.
            words = text.encode().lower().translate(CLEAN).replace(b"\n", b" \n ").decode().split(" ")
            ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            texts.append(np.append(ids[ids >= 0], 0))
            of.append(names.setdefault(lang, len(names)))
            size += len(words)
            if size >= CHUNK:
                yield chunk()
                numbers, names, texts, of, size = Numbers(), {}, [], [], 0
    if texts:
        yield chunk()


def runs(chunk: Chunk, filters: list[np.ndarray], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... ``longest`` words: whether the run from each word on can be frequent, and its place in a filter.

    ``filters`` are those for two words, three, and so on, as far as they are known.
    """
    def moved(values: np.ndarray, by: int) -> np.ndarray:
        return np.append(values[by:], np.zeros(min(by, len(values)), values.dtype))

    own = chunk.hashes[chunk.ids]
    seeds = np.array([xxhash.xxh64_intdigest(name) for name in chunk.names], np.uint64)
    mixed, fine = own + seeds[chunk.langs], chunk.ids > 0
    yield fine, chunk.ids
    for size in range(2, longest + 1):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + moved(own, size - 1)
        places = ((mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(37)).astype(np.int64)
        fine = fine & moved(fine, 1)
        if size - 2 < len(filters):
            fine = fine & ((filters[size - 2][places >> 3] >> (places & 7)) & 1).astype(bool)
        yield fine, places


def frequent_runs(texts: DataFrame, least: int, filters: list[np.ndarray]) -> np.ndarray:
    """The next filter: a bit for each place on which ``least`` runs or more fall.

    Only runs that pass ``filters`` in all their parts are counted.
    """
    known = texts.sparkSession.sparkContext.broadcast(filters)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in word_chunks(batches):
            *_, (fine, at) = runs(chunk, known.value, len(known.value) + 2)
            found, counts = np.unique(at[fine], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["place", "n"])

    often = texts.mapInArrow(places, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    place = F.col("place") + 1  # the bitmap functions number bits from 1
    parts = often.where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(place).alias("part"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect():
        start = (row["part"] - 1) * len(row["bits"])
        bits[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits


def phrase_counts(docs: DataFrame, least: int, longest: int = 4, lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang``, ``phrase`` (its words apart by blanks), ``size`` in words, count ``a``, and ``n``.

    Holds all phrases of up to ``longest`` words with ``a`` of ``least`` or more; ``n`` is
    the number of words in the language. A null language is ``und``; null texts have no words.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    columns = [f"w{i}" for i in range(1, longest + 1)]
    filters: list[np.ndarray] = []
    for _ in range(2, longest):
        filters.append(frequent_runs(texts, least, filters))
    known = docs.sparkSession.sparkContext.broadcast(filters)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in word_chunks(batches):
            length = sum(fine.astype(np.int64) for fine, _ in runs(chunk, known.value, longest))
            # Words alone in their window are counted here, the others one by one.
            size, at = len(chunk.words), np.flatnonzero(length > 1)
            alone = length == 1
            single, counts = np.unique(chunk.langs[alone] * size + chunk.ids[alone], return_counts=True)
            lead = [np.where(length[at] > k, chunk.ids[np.minimum(at + k, len(length) - 1)], 0) for k in range(longest)]
            lead = [np.append(column, single % size if k == 0 else single * 0) for k, column in enumerate(lead)]
            words, names = pa.array(chunk.words, pa.string()), pa.array(chunk.names, pa.string())
            taken = [words.take(pa.array(column, mask=column == 0)) for column in lead]
            of = names.take(pa.array(np.append(chunk.langs[at], single // size)))
            times = pa.array(np.append(np.ones(len(at), np.int64), counts))
            yield pa.RecordBatch.from_arrays([of, *taken, times], ["lang", *columns, "n"])

    schema = ", ".join(["lang string", *[f"{c} string" for c in columns], "n bigint"])
    counted = texts.mapInArrow(windows, schema).groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    summed = counted.rollup("lang", *columns).agg(F.sum("n").alias("a"), F.grouping_id().alias("summed"))
    # grouping_id has a bit for each column summed over. A window that ends before the last other column is padded there.
    size = longest - F.bit_count("summed")
    last = F.coalesce(*[F.when(size == i, F.col(c).isNotNull()) for i, c in enumerate(columns, 1)], F.lit(True))
    often = summed.where((size >= 0) & last & ((F.col("a") >= least) | (size == 0)))
    stored = kept(often.select("lang", F.concat_ws(" ", *columns).alias("phrase"), size.alias("size"), "a"), "phrases")
    totals = kept(stored.where("size = 0").select("lang", F.col("a").alias("n")), "language-sizes")
    return stored.where("size > 0").join(totals, "lang")


def part_of(phrase: Column, first: Column, size: Column) -> Column:
    """``size`` words of ``phrase`` from word ``first``, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def collocations(phrases: DataFrame, contained: int = 80) -> DataFrame:
    """Phrases of two words or more, each with its weakest cut's ``l``, ``r`` and ``score``.

    A cut after the first words gives the counts ``l`` and ``r`` of both parts. The score is
    two millionths of ``a`` against their sum, so a phrase whose parts never stand apart has
    a million. Of equal cuts the earliest counts. Phrases are left out if a longer one holds
    them in at least ``contained`` percent of their places.
    """
    several = phrases.where("size >= 2")
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "size", "a", "n", "k",
        part_of(F.col("phrase"), F.lit(1), F.col("k")).alias("head"),
        part_of(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"),
    )
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    ratio = "cast(2000000 * cast(a as decimal(20, 0)) as decimal(38, 0)) div (cast(l as decimal(20, 0)) + r)"
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", F.expr(ratio))
    weakest = scored.groupBy("lang", "phrase", "size", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = several.where("size > 2").withColumn("of", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("from", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("of") + 1)))
    inside = inner.groupBy("lang", part_of(F.col("phrase"), F.col("from"), F.col("of")).alias("phrase"))
    left = weakest.join(inside.agg(F.max("a").alias("longer")), ["lang", "phrase"], "left")
    held = "100 * cast(longer as decimal(20, 0)) >= {} * cast(a as decimal(20, 0))".format(contained)
    own = left.where(~F.coalesce(F.expr(held), F.lit(False)))
    return own.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def leading_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    found = collocations(phrase_counts(read(spark, folder, "documents"), least=30))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where("rank <= 2000")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
