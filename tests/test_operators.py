"""Operators checked against brute force on made-up inputs, including skewed ones."""

from __future__ import annotations

import pytest

import collections
import random
import unicodedata

from pyspark.sql import functions as F

from crashlens.functions.text import normalise_text
from crashlens.functions.values import whole_number
from crashlens.operators.components import bipartite_components
from crashlens.operators.pairs import crash_counts, joined_row_counts
from crashlens.operators.ranking import competition_rank
from crashlens.operators.versions import latest_reports
from crashlens.plans.free_text import approx_top_charge_texts
from crashlens.plans.persons import approx_age_quantiles_by_severity
from crashlens.plans.vehicles import approx_distinct_vins_by_make
from tests.tables import table


def test_whole_number_reads_only_integers(spark):
    texts = ["1", " 2 ", "-3", "1.0", "NA", "", None, "+4", "99999999999999999999", "0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(whole_number("t")).collect()] == [1, 2, -3, None, None, None, None, None, None, 0]


def test_pair_counts_equal_the_join(spark):
    rng = random.Random(3)
    left = [(rng.randint(1, 6), rng.choice("ABC")) for _ in range(200)]
    right = [(rng.randint(1, 6), rng.choice("xy")) for _ in range(150)]
    ldf = spark.createDataFrame(left, "CRASH_ID long, a string")
    rdf = spark.createDataFrame(right, "CRASH_ID long, b string")
    got = {(r["a"], r["b"]): r["match_count"] for r in joined_row_counts(
        [crash_counts(ldf, by=["a"]), crash_counts(rdf, by=["b"])], by=["a", "b"]).collect()}
    want = collections.Counter((a, b) for c1, a in left for c2, b in right if c1 == c2)
    assert got == dict(want)


def test_latest_version_wins_whatever_the_order(spark):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, "x"), (2, 1, "x")]
    df = spark.createDataFrame(rows, "CRASH_ID long, RPT_VERSION int, v string")
    got = {r["CRASH_ID"]: (r["v"], r["n_versions"]) for r in latest_reports(df, ["v"], count_versions=True).collect()}
    assert got == {1: ("c", 3), 2: ("x", 1)}


def test_competition_rank(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 1)], "k string, m long")
    assert {r["k"]: r["rank"] for r in competition_rank(df, "m").collect()} == {"a": 1, "b": 1, "c": 3, "d": 4}
    assert {r["k"]: r["rank"] for r in competition_rank(df, "m", dense=True).collect()} == {"a": 1, "b": 1, "c": 2, "d": 3}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    # A made-up graph: one key shared by a third of the items, plus random short links.
    edges = [("HOT", i) for i in range(0, 300, 3)] + [(f"K{rng.randint(0, 120)}", rng.randint(0, 299)) for _ in range(250)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = collections.defaultdict(list)
    for k, i in edges:
        by_key[k].append(i)
    for items in by_key.values():
        for i in items:
            parent.setdefault(i, i)
        for i in items[1:]:
            a, b = find(items[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(set)
    for i in parent:
        groups[find(i)].add(i)
    want = {i: (min(g), len(g)) for g in groups.values() for i in g}
    df = spark.createDataFrame(edges, "k string, item long")
    got = {r["item"]: (r["component_id"], r["component_size"]) for r in bipartite_components(df, "k", "item").collect()}
    assert got == want


def test_top_charge_texts_on_skewed_input(spark):
    # Made-up charge texts: one in a third of the rows, and far more rare ones than are tracked.
    rng = random.Random(7)
    values = ["HOT"] * 10000 + [f"W{rng.randint(0, 9)}" for _ in range(10000)] + [f"U{i}" for i in range(10000)]
    rng.shuffle(values)
    charges = spark.createDataFrame([(v,) for v in values] + [(None,), (" ",)], "CHARGE string").repartition(4)
    tracked = 2000
    got = {r["charge"]: r["count_estimate"] for r in approx_top_charge_texts(charges, 20, tracked).collect()}
    true = collections.Counter(values)
    assert {"HOT", *(f"W{i}" for i in range(10))} <= set(got) <= set(true)
    assert all(abs(estimate - true[text]) <= 3.5 / tracked * len(values) for text, estimate in got.items())


def test_top_charge_texts_meet_their_guarantee(spark):
    # Made-up charge texts with case, spacing and dash variants.
    rng = random.Random(11)
    base = ["SPEEDING", "UNSAFE SPEED", "NO INSURANCE", "RAN RED LIGHT"] + [f"RARE {i}" for i in range(400)]
    weights = [40, 20, 10, 5] + [0.1] * 400
    texts = []
    for _ in range(5000):
        t = rng.choices(base, weights)[0]
        texts.append(rng.choice([t, t.lower(), f"  {t} ", t.replace(" ", " "), t.replace("-", "–")]))
    c = table(spark, "charges", [{"CRASH_ID": i, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": t} for i, t in enumerate(texts)])
    got = {r["charge"]: r["count_estimate"] for r in approx_top_charge_texts(c).collect()}
    norm = collections.Counter(" ".join(unicodedata.normalize("NFKC", t).split()).upper() for t in texts)
    n = sum(norm.values())
    for text, count in norm.items():
        if count > n / 20:
            assert text in got
    for text, est in got.items():
        assert abs(est - norm[text]) <= 0.001 * n


def test_normalise_text(spark):
    df = spark.createDataFrame([("  speeding  – 10%  ",), ("ＳPEED",), ("   ",), (None,)], "t string")
    assert [r[0] for r in df.select(normalise_text("t")).collect()] == ["SPEEDING - 10%", "SPEED", None, None]


def test_approx_distinct_vins_within_five_percent(spark, data_root):
    units = spark.read.parquet(str(data_root / "sf0.01" / "units.parquet"))
    est = {r["make"]: r["vin_estimate"] for r in approx_distinct_vins_by_make(units).collect()}
    vin = F.upper(F.trim("VIN"))
    exact = {
        r[0]: r[1]
        for r in units.where(vin.isNotNull() & (vin != "") & ~vin.rlike("^0+$"))
        .groupBy("VEH_MAKE_ID").agg(F.count_distinct(vin)).collect()
    }
    assert set(est) == set(exact)
    for make, n in exact.items():
        assert abs(est[make] - n) <= 0.05 * n


def test_approx_age_quartiles_within_one_percent_of_rank(spark, data_root):
    persons = spark.read.parquet(str(data_root / "sf0.01" / "primary_person.parquet"))
    got = {r["severity"]: r for r in approx_age_quantiles_by_severity(persons).collect()}
    ages = collections.defaultdict(list)
    for r in persons.select("PRSN_INJRY_SEV_ID", "PRSN_AGE").collect():
        t = (r[1] or "").strip()
        if t.isdigit() and 1 <= int(t) <= 120:
            ages[r[0]].append(int(t))
    for sev, values in ages.items():
        values.sort()
        n = len(values)
        assert got[sev]["persons"] == n
        for q, col in ((0.25, "age_q1"), (0.5, "age_median"), (0.75, "age_q3")):
            v = got[sev][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v) - 1
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_hot_crash_pairs_are_counted_not_built(spark):
    # One made-up pile-up holds most rows: 3,000 units and 2,000 persons, 6 million pairs.
    units = spark.range(3000).select(F.lit(7).cast("long").alias("CRASH_ID"), (F.col("id") % 3).cast("string").alias("make"))
    persons = spark.range(2000).select(F.lit(7).cast("long").alias("CRASH_ID"))
    others = spark.range(10).select((F.col("id") + 100).alias("CRASH_ID"), F.lit("0").alias("make"))
    sides = [crash_counts(units.unionByName(others), by=["make"]), crash_counts(persons)]
    got = {r["make"]: r["match_count"] for r in joined_row_counts(sides, by=["make"]).collect()}
    assert got == {"0": 1000 * 2000, "1": 1000 * 2000, "2": 1000 * 2000}
    plan = joined_row_counts(sides, by=["make"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and plan.index("Aggregate") < plan.index("Join Inner")


def test_current_version_of_a_crash_with_many_copies(spark):
    rows = [(1, 1, "old")] * 500 + [(1, 2, "new")] * 500 + [(2, 1, "only")]
    df = spark.createDataFrame(rows, "CRASH_ID long, RPT_VERSION int, v string").repartition(8)
    got = sorted(tuple(r) for r in latest_reports(df, ["v"], count_versions=True).collect())
    assert got == [(1, 2, "new", 2), (2, 1, "only", 1)]


def test_exact_percentile_matches_brute_force(spark):
    from crashlens.operators.quantiles import exact_percentile

    # Made-up values: a hot group holding 40% of rows, a NULL group, ties, values below 0 and tiny groups.
    rng = random.Random(1)
    rows = [("HOT" if rng.random() < 0.4 else rng.choice(["A", "B", None]),
             rng.choice([rng.randint(-20_000, 90_000), rng.randint(-2, 5)])) for _ in range(20000)]
    rows += [("ONE", 3), ("TWO", 1), ("TWO", 2), ("EMPTY", None)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(7)
    values = collections.defaultdict(list)
    for g, v in rows:
        if v is not None:
            values[g].append(v)
    for p in (0.0, 0.5, 0.9, 1.0):
        for widths in ((1,), (3600, 60, 1)):
            got = dict(tuple(r) for r in exact_percentile(df, "g", "v", p, "q", widths).collect())
            assert set(got) == set(values)
            for g, vs in values.items():
                vs.sort()
                pos = p * (len(vs) - 1)
                i = int(pos)
                want = vs[i] + (pos - i) * (vs[min(i + 1, len(vs) - 1)] - vs[i])
                assert abs(got[g] - want) < 1e-6


def test_components_settle_fast_on_a_long_chain(spark):
    # A made-up chain: item i and item i + 1 share key i, so all 300 items form one component.
    edges = [(f"K{i}", i) for i in range(300)] + [(f"K{i}", i + 1) for i in range(299)]
    df = spark.createDataFrame(edges, "k string, item long")
    got = {r["item"]: (r["component_id"], r["component_size"]) for r in bipartite_components(df, "k", "item").collect()}
    assert got == {i: (0, 300) for i in range(300)}


def test_a_postal_code_ends_with_its_last_digit(spark):
    from crashlens.functions.values import is_valid_zip

    df = spark.createDataFrame([("12345",), ("12345\n",), ("00000",), ("1234",), (None,)], "z string")
    assert [r[0] for r in df.select(is_valid_zip("z")).collect()] == [True, False, False, False, False]


def test_a_session_without_a_shared_folder_is_refused():
    from types import SimpleNamespace

    from crashlens.session import shared_folder

    unset = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default: default), sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(unset)
