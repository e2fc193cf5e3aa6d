"""Near-duplicate documents by SimHash, found through Golay-code keys.

A fingerprint is cut into three segments. With few differing bits between two fingerprints,
the pigeonhole principle leaves only a few ways to spread them over the segments, and in each
way two segments (or one) are equal or one bit apart. The perfect binary Golay code turns
"one bit apart" into equality: every 23-bit word lies within three bits of exactly one code
word, and a word decodes, with its one-bit neighbours, to at most six of them. Two words one
bit apart therefore share a code word, and an equality join finds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crashlens.llm.components import components
from crashlens.llm.tables import kept, read

#: The generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101
#: Bits of the three segments of a fingerprint, from the lowest bit.
SEGMENTS = (23, 23, 18)
#: The most differing bits that the segments' keys are sure to find.
MOST_BITS = 3


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles, as a signed integer; 0 without words.

    A to Z count as lower case and words are what ASCII white space separates.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle, len(words))
    spans = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
    # Eight counters of eight bits in each integer; sums of 255 rows can't overflow one.
    lanes = (hashes[:, None] >> np.arange(8, dtype=np.uint64)) & np.uint64(0x0101010101010101)
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    ones = sums.astype("<u8").view(np.uint8).reshape(-1, 8, 8).sum(0, dtype=np.int64)  # [bit in byte, byte]
    bits = 2 * ones.T.ravel() > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def golay_patterns() -> np.ndarray:
    """For each syndrome, the flips that lead from a word to the code words near it.

    The first flip leads to the closest code word, all of them to the closest ones of the
    word and of its one-bit neighbours. Shorter rows repeat their first flip.
    """
    closest = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            closest[syndromes(np.array([word]))[0]] = word
    rows = []
    for s in range(2048):
        near = [int(closest[s ^ syndromes(np.array([1 << b]))[0]]) ^ (1 << b) for b in range(23)]
        rows.append(list(dict.fromkeys([int(closest[s]), *near])))
    width = max(map(len, rows))
    return np.array([row + row[:1] * (width - len(row)) for row in rows])


def syndromes(words: np.ndarray) -> np.ndarray:
    """The remainders of 23-bit words by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def golay_keys(words: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """The indices, from 0 to 4095, of the code words near each word, closest first."""
    return (words[:, None] ^ patterns[syndromes(words)]) >> 11


def key_frame(prints: pd.DataFrame, patterns: np.ndarray, near: bool) -> pd.DataFrame:
    """The join keys of fingerprints: those of near code words, or only of the closest one.

    Of two fingerprints at most three bits apart, each one's keys from ``near=True`` hold
    one of the other's from ``near=False``.
    """
    value = prints["fingerprint"].to_numpy().view(np.uint64)
    low, middle = ((value >> np.uint64(s) & np.uint64(0x7FFFFF)).astype(np.int64) for s in (0, SEGMENTS[0]))
    high = (value >> np.uint64(SEGMENTS[0] + SEGMENTS[1])).astype(np.int64)
    width = patterns.shape[1] if near else 1
    low_keys, middle_keys = (golay_keys(x, patterns)[:, :width] for x in (low, middle))
    keys = np.concatenate(
        [
            low[:, None],
            middle[:, None] | 1 << 40,
            high[:, None] << 12 | low_keys | 2 << 40,
            high[:, None] << 12 | middle_keys | 3 << 40,
            (low_keys[:, :, None] << 12 | middle_keys[:, None, :]).reshape(len(value), -1) | 4 << 40,
        ],
        axis=1,
    )
    row = np.repeat(np.arange(len(value)), keys.shape[1])
    out = pd.DataFrame({"key": keys.ravel(), "row": row}).drop_duplicates()
    return prints.iloc[out["row"]].assign(key=out["key"].to_numpy())


def near_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Pairs ``a, b`` of the ids of distinct fingerprints at most ``most_bits`` apart."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"fingerprints can be linked at 0 to {MOST_BITS} differing bits, not {most_bits}")
    patterns = golay_patterns()

    def keyed(near: bool, name: str) -> DataFrame:
        def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), 5000):
                    yield key_frame(batch.iloc[start : start + 5000], patterns, near)

        found = prints.mapInPandas(keys, "id bigint, fingerprint bigint, key bigint")
        return found.select("key", F.col("id").alias(name), F.col("fingerprint").alias(f"{name}_print"))

    differing = F.col("a_print").bitwiseXOR(F.col("b_print"))
    low = differing.bitwiseAND(0x7FFFFF) != 0
    middle = F.shiftright(differing, 23).bitwiseAND(0x7FFFFF)
    # A pair meets under several keys; only its first kind of key counts.
    first = (
        F.when(~low, 0)
        .when(middle == 0, 1)
        .when((F.shiftrightunsigned(differing, 46) == 0) & (F.bit_count(differing.bitwiseAND(0x7FFFFF)) == 1), 2)
        .when(F.shiftrightunsigned(differing, 46) == 0, 3)
        .otherwise(4)
    )
    close = (F.bit_count(differing) <= most_bits) & (F.col("a_print") < F.col("b_print"))
    a, b = keyed(True, "a"), keyed(False, "b")
    return a.join(b, (a["key"] == b["key"]) & close & (F.shiftright(a["key"], 40) == first)).select("a", "b")


def simhash_groups(docs: DataFrame, shingle: int, most_bits: int, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``most_bits`` bits;
    ``component_id`` is the smallest id that links lead to. Null and wordless texts have
    fingerprint 0 and are linked like others. Repeated rows each give a row; a row without
    an id joins a group but never names it. Other columns of ``docs`` are ignored.
    """

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array((fingerprint(t.as_py(), shingle) for t in batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], ["doc_id", "fingerprint"])

    source = docs.select(F.col(doc).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    prints = kept(source.mapInArrow(prints_of, "doc_id bigint, fingerprint bigint"), "simhash-prints")
    distinct = kept(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash-distinct")
    groups = components(near_links(distinct.where("id is not null").select("id", "fingerprint"), most_bits), "a", "b")
    labels = distinct.join(groups, "id", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
    return prints.join(kept(labels, "simhash-labels"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """One document of each group of near copies: the first in the order of the table.

    Rows are numbered, so their ids may be null or repeated. All null and wordless texts are
    one group. Columns may have any names; the group is found by ``text``.
    """
    numbered = kept(docs.select(F.monotonically_increasing_id().alias("n"), F.struct("*").alias("doc")), "simhash-documents")
    groups = simhash_groups(numbered, shingle, most_bits, doc="n", text="doc.text")
    extra = kept(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("n")), "simhash-copies")
    return numbered.join(extra, "n", "left_anti").select("doc.*")


def hex_digits(value: Column) -> Column:
    """A 64-bit integer as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-copy group of each document, by shingles of three words."""
    groups = simhash_groups(read(spark, folder, "documents"), shingle=3, most_bits=3)
    return groups.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")
