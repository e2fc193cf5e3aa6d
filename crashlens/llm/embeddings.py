"""Near-duplicate vectors, by sorted projection passes and an exact search for the rest.

Each pass sorts all vectors by random hashes of their own, joined into one key, so that near
vectors mostly stand close together, and compares each vector with the ``WINDOW`` next ones.
A pair is counted by the first pass that brings it into a window. Links of all passes are
joined into groups.

Some near vectors never meet in a window, for instance the thousands of copies of one vector
that lie on all sides of it. To find them, vectors of one label are sorted by their nearest
pivot, one of a few vectors of the table, and cut into blocks. Near vectors have nearly the
same angle to every pivot, so two blocks whose angles to a pivot lie too far apart hold no
near vectors. All other pairs of blocks are compared in full, each by one task, leaving out
pairs that met in a window. Where vectors have no groups, that is nearly all pairs of a
label, and the work grows with the square of its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.components import components, spanning_stars
from crashlens.llm.tables import kept, part_starts, placed, read

#: Times that vectors are sorted, and the next vectors that each is compared with.
PASSES = 4
WINDOW = 32
#: Random hashes in a sort key, each a bit: the side of a random plane that a vector lies on.
HASHES = 63
PIVOTS = 16
#: Blocks that a table is cut into, unless they would hold more than ``BLOCK_NUMBERS`` numbers.
BLOCKS = 32
BLOCK_NUMBERS = 1 << 21
#: Vectors of each side that are compared at once.
TILE = 1024


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of extreme values would overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sort_keys(rows: np.ndarray) -> np.ndarray:
    """For each row one sort key a pass: ``HASHES`` random hashes, the first one leading."""
    planes = np.random.default_rng(rows.shape[1]).standard_normal((PASSES, rows.shape[1], HASHES))
    bits = 1 << np.arange(HASHES - 1, -1, -1, dtype=np.int64)
    return np.stack([(rows @ plane > 0) @ bits for plane in planes], axis=1)


def with_keys(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``keys``, one for each pass, and ``angles`` to each pivot.

    Angles to pivots of another length are 0.
    """
    chosen = vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = [unit_rows(pd.Series([np.array(r["vector"])]))[0] for r in chosen]
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["vector"].map(len)):
                angles, rows = np.zeros((len(same), PIVOTS)), unit_rows(same["vector"])
                for i, pivot in enumerate(pivots):
                    if len(pivot) == length:
                        angles[:, i] = np.arccos(np.clip(rows @ pivot, -1, 1))
                yield same.assign(keys=list(sort_keys(rows)), angles=list(angles))

    return vectors.mapInPandas(measure, ", ".join([*fields, "keys array<bigint>", "angles array<double>"]))


def in_order(rows: DataFrame, order: list, name: str) -> DataFrame:
    """``rows`` kept with ``place``, their number from 0 in the order of ``order``."""
    rows = placed(rows, order, name)
    starts = F.broadcast(part_starts(rows, before=F.count("*")))  # a row for each task of the sort
    return rows.join(starts, "part").withColumn("place", F.col("before") + F.col("row")).drop("part", "row", "before")


def links_of(ids: np.ndarray, counts: np.ndarray, links: list[np.ndarray]) -> pd.DataFrame:
    """``id, n_links, parent`` of the linked ``ids``; ``parent`` is the smallest id that ``links`` lead to."""
    pairs = pd.DataFrame(np.concatenate([np.empty((0, 2), np.int64), *links]), columns=["child", "parent"])
    stars = next(spanning_stars(iter([pairs])))
    found = pd.DataFrame({"id": ids, "n_links": counts.astype(np.int64)})
    found = found[found["n_links"] > 0]
    above = dict(zip(stars["child"].tolist(), stars["parent"].tolist()))
    return found.assign(parent=[above.get(i, i) for i in found["id"].tolist()])


def near_in_windows(run: pd.DataFrame, number: int, start: int, least_cosine: float) -> pd.DataFrame:
    """``id, n_links, parent`` of near vectors in one window of pass ``number``.

    ``run`` holds vectors of one label and length that follow one another in that pass. Pairs
    that met in an earlier pass, or that end before place ``start``, are counted elsewhere.
    """
    run = run.iloc[np.argsort(run["places"].str[number].to_numpy())]
    ids, copies = run["id"].to_numpy(), run["copies"].to_numpy(np.float64)
    places, units = np.stack(run["places"].to_numpy()), unit_rows(run["vector"])
    counts, links = np.zeros(len(run)), []
    for step in range(1, min(WINDOW, len(run) - 1) + 1):
        near = np.einsum("ij,ij->i", units[:-step], units[step:]) >= least_cosine
        near &= places[step:, number] >= start
        near &= (np.abs(places[step:, :number] - places[:-step, :number]) > WINDOW).all(axis=1)
        i = np.flatnonzero(near)
        counts[i] += copies[i + step]
        counts[i + step] += copies[i]
        links.append(np.stack([ids[i], ids[i + step]], axis=1))
    return links_of(ids, counts, links)


def links_in_passes(rows: DataFrame, size: int, least_cosine: float) -> DataFrame:
    """``id, n_links, parent`` of the near vectors that meet in a window of any pass.

    ``rows`` has ``places``, those of a vector in each pass. Each pass is cut into runs of
    ``size`` vectors, which also get the last ``WINDOW`` ones of the run before.
    """
    size = max(size, WINDOW)
    runs = F.flatten(F.transform("places", lambda place, number: F.transform(
        F.array_distinct(F.array(F.floor(place / size), F.floor((place + WINDOW) / size))),
        lambda run: F.struct(number.alias("number"), run.alias("run")),
    )))

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        number, start = int(batch["number"].iat[0]), int(batch["run"].iat[0]) * size
        same = batch.groupby(["label", batch["vector"].map(len)])
        return pd.concat([near_in_windows(run, number, start, least_cosine) for _, run in same])

    rows = rows.select("id", "copies", "label", "vector", "places", F.inline(runs))
    return rows.groupBy("number", "run").applyInPandas(compare, "id bigint, n_links bigint, parent bigint")


def block_pairs(rows: DataFrame, least_cosine: float) -> DataFrame:
    """``a, b``: the pairs of blocks, each with itself too, that may hold near vectors."""
    kind = F.struct("label", F.size("vector").alias("length"))
    ends = [f(F.col("angles")[i]).alias(f"{name}{i}") for i in range(PIVOTS) for f, name in ((F.min, "low"), (F.max, "high"))]
    bounds = kept(rows.groupBy("block").agg(F.min(kind).alias("first"), F.max(kind).alias("last"), *ends), "vector-blocks")
    a, b = bounds.alias("a"), bounds.alias("b")
    reach = float(np.arccos(np.clip(least_cosine, -1, 1))) + 1e-6  # more than angles are rounded by
    apart = [F.col(f"{x}.low{i}") - F.col(f"{y}.high{i}") <= reach for i in range(PIVOTS) for x, y in ("ab", "ba")]
    met = (F.col("a.block") <= F.col("b.block")) & (F.col("a.last") >= F.col("b.first"))
    return kept(a.join(b, reduce(and_, apart, met)).select(F.col("a.block").alias("a"), F.col("b.block").alias("b")), "vector-pairs")


def connecting_links(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Rows of two ids that connect all ids of ``left`` and ``right`` that ``near`` connects."""
    if np.count_nonzero(near) <= sum(near.shape):
        i, j = np.nonzero(near)
        return np.stack([left[i], right[j]], axis=1)
    found, rows, columns = [], near.any(axis=1), near.any(axis=0)
    while rows.any():
        first, new = rows.argmax(), rows.argmax(keepdims=True)
        while len(new):
            rows[new] = False
            over = np.flatnonzero(near[new].any(axis=0) & columns)
            columns[over] = False
            ids = np.concatenate([left[new], right[over]])
            found.append(np.stack([ids, np.full(len(ids), left[first])], axis=1))
            new = np.flatnonzero(near[:, over].any(axis=1) & rows)
    return np.concatenate(found)


def near_in_blocks(left: pd.DataFrame, right: pd.DataFrame | None, least_cosine: float) -> pd.DataFrame:
    """``id, n_links, parent`` of the near vectors between two blocks, or within ``left``.

    All have one label and length. Pairs that met in a window of any pass are left out.
    """
    sides = [left] if right is None else [left, right]
    units, ids = [unit_rows(x["vector"]) for x in sides], [x["id"].to_numpy() for x in sides]
    copies, counts = [x["copies"].to_numpy(np.float64) for x in sides], [np.zeros(len(x)) for x in sides]
    places, links = [np.stack(x["places"].to_numpy()) for x in sides], []
    for i in range(0, len(left), TILE):
        for j in range(i if right is None else 0, len(sides[-1]), TILE):
            rows, columns = slice(i, i + TILE), slice(j, j + TILE)
            near = units[0][rows] @ units[-1][columns].T >= least_cosine
            once = right is None and i == j
            if once:
                np.fill_diagonal(near, False)
            a, b = np.nonzero(near)
            met = (np.abs(places[0][rows][a] - places[-1][columns][b]) <= WINDOW).any(axis=1)
            near[a[met], b[met]] = False
            if near.any():
                counts[0][rows] += near @ copies[-1][columns]
                if not once:
                    counts[-1][columns] += copies[0][rows] @ near
                links.append(connecting_links(near, ids[0][rows], ids[-1][columns]))
    return links_of(np.concatenate(ids), np.concatenate(counts), links)


def near_links(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """``id, n_links, parent`` for each vector and run or pair of blocks with vectors near it.

    ``vectors`` has ``id, copies, label, vector`` without nulls. The sum of ``n_links`` counts
    the near rows of the same label, and the links to ``parent`` connect all near vectors.
    """
    n, longest = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    size = max(1, min(-(-n // BLOCKS), BLOCK_NUMBERS // (longest or 1)))
    rows = with_keys(vectors).withColumn("places", F.array().cast("array<bigint>"))
    for number in range(PASSES):
        rows = in_order(rows, ["label", F.size("vector"), F.col("keys")[number], "id"], "vector-pass")
        rows = rows.withColumn("places", F.array_append("places", F.col("place"))).drop("place")
    met = kept(links_in_passes(rows, size, least_cosine), "vector-windows")

    nearest = F.array_min("angles")
    order = ["label", F.size("vector"), F.array_position("angles", nearest), nearest, "id"]
    rows = in_order(rows.drop("keys"), order, "vector-order").withColumn("block", F.floor(F.col("place") / size))
    pairs = block_pairs(rows, least_cosine)
    pairs = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": [], "n_links": [], "parent": []}, dtype="int64")]
        for _, same in batch.groupby(["label", batch["vector"].map(len)]):
            left, right = same[same["block"] == same["a"]], same[same["block"] != same["a"]]
            if same["a"].iat[0] == same["b"].iat[0]:
                found.append(near_in_blocks(left, None, least_cosine))
            elif len(left) and len(right):
                found.append(near_in_blocks(left, right, least_cosine))
        return pd.concat(found)

    rows = rows.select("id", "copies", "label", "vector", "places", "block").join(pairs, "block")
    rest = rows.groupBy("a", "b").applyInPandas(compare, "id bigint, n_links bigint, parent bigint")
    return met.union(kept(rest, "vector-near"))


def near_vectors(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """``vec_id, n_links, component_id`` for each row of ``vec_id, embedding, label``.

    Vectors of one label are linked at a cosine of ``least_cosine`` or more. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id that links lead
    to. A null label, and a vector that is null, empty, all zero or has a null or non-finite
    component, is linked to nothing. Equal vectors are compared once and all counted.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    key = F.xxhash64("embedding", "label")
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"), key.alias("key"))
    same = rows.where("usable").groupBy("key", "label", "vector")
    distinct = kept(same.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")

    near = near_links(distinct.select("id", "copies", "label", "vector"), least_cosine)
    groups = kept(components(near, "id", "parent"), "vector-components")
    counts = near.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    found = distinct.join(groups, "id", "left").join(counts, "id", "left").select(
        "key", "label", "vector", F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    found = kept(found, "vector-links").withColumn("usable", F.lit(True))
    return rows.join(found, ["key", "label", "vector", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The near copies of each vector with the same label, at a cosine of 0.98 or more."""
    found = near_vectors(read(spark, folder, "embeddings"), least_cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
