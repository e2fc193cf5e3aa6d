"""Near-copy groups and links, compared with comparing everything to everything."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from crashlens.llm.components import components
from crashlens.llm.embeddings import PASSES, links_in_passes, near_vectors, sort_keys, unit_rows
from crashlens.llm.simhash import fingerprint, simhash_groups, without_near_copies


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            low = min([label[i], *(label[j] for j in ids if linked(i, j))])
            changed |= low < label[i]
            label[i] = low
    return label


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert got == dict.fromkeys(range(61), 0) | dict.fromkeys(range(100, 160), 100)
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_simhash_groups(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(400)) for _ in range(6)]
    texts = {10 * i + k: f"{text} {'tail ' * k}" for i, text in enumerate(base) for k in range(4)}
    texts |= {900: None, 901: "", 902: "Two words", 903: "two  WORDS"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, fingerprint int")
    prints = {i: fingerprint((t or "").encode(), 3) for i, t in texts.items()}
    near = lambda i, j: ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 3
    want = smallest_reachable(list(texts), near)
    assert {r["doc_id"]: r["component_id"] for r in simhash_groups(docs, 3, 3).collect()} == want
    left = without_near_copies(docs)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == set(want.values())
    assert simhash_groups(docs.limit(0), 3, 3).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 16))
    rows = [(i, (centres[i % 8] + rng.normal(size=16) * 0.08).tolist(), i % 2) for i in range(160)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i <= 200}
    label = {i: l for i, _, l in rows}
    linked = lambda i, j: i != j and i in unit and j in unit and label[i] == label[j] and unit[i] @ unit[j] >= 0.98
    groups = smallest_reachable([r[0] for r in rows], linked)
    want = {i: (sum(linked(i, j) for j in groups), groups[i]) for i in groups}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(frame, 0.98).collect()} == want


def test_copies_near_their_original_only(spark):
    # Each copy is at 0.981 to the original, in a direction of its own.
    rng = np.random.default_rng(6)
    hub = np.eye(64)[0]
    aside = rng.normal(size=(4000, 64)) * (1 - hub)
    copies = 0.981 * hub + np.sqrt(1 - 0.981**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.concatenate([hub[None], copies, rng.normal(size=(1000, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    counts = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(frame, 0.98).collect()}
    assert counts[0] == 4000 and got == {i: (n, 0 if i <= 4000 else i) for i, n in enumerate(counts.tolist())}


def test_sorted_passes_meet_most_pairs_and_count_each_once(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1000, 32))
    vectors = np.concatenate([vectors, vectors + rng.normal(size=vectors.shape) * 0.15])
    unit = unit_rows(pd.Series(list(vectors)))
    keys = sort_keys(unit)
    places = np.stack([np.argsort(np.argsort(keys[:, i])) for i in range(PASSES)], axis=1)
    rows = [(i, 1, "a", vectors[i].tolist(), places[i].tolist()) for i in range(2000)]
    frame = spark.createDataFrame(rows, "id long, copies long, label string, vector array<double>, places array<long>")
    found = links_in_passes(frame, 300, 0.98).groupBy("id").sum("n_links").collect()
    near = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert all(n <= near[i] for i, n in found)
    assert sum(n for _, n in found) >= 0.9 * near.sum() > 900
