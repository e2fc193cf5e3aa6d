"""Queries without a fixed answer: checked by held-out accuracy or against brute force."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from crashlens.plans.free_text import approx_top_charge_texts, charge_text_frequency
from crashlens.plans.vehicles import unit_sample_by_body_style


def auc(scored, labels, score_col):
    joined = scored.join(labels, [c for c in scored.columns if c in labels.columns])
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label").evaluate(joined)


def test_unit_sample_is_reproducible_and_stratified(spark, data_root):
    units = spark.read.parquet(str(data_root / "sf0.01" / "units.parquet"))
    a = unit_sample_by_body_style(units, per_style=5)
    b = unit_sample_by_body_style(units.repartition(13), per_style=5)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    per_style = units.groupBy("VEH_BODY_STYL_ID").agg(F.count_distinct("CRASH_ID", "UNIT_NBR").alias("n")).collect()
    want = sum(min(5, r["n"]) for r in per_style)
    assert len(rows_a) == want
    assert a.join(units.select("CRASH_ID", "UNIT_NBR"), ["CRASH_ID", "UNIT_NBR"], "left_anti").count() == 0


def test_top_charge_texts_against_exact_counts(spark, data_root):
    charges = spark.read.parquet(str(data_root / "sf0.01" / "charges.parquet"))
    exact = {r["charge"]: r["charge_count"] for r in charge_text_frequency(charges).collect()}
    n = sum(exact.values())
    got = {r["charge"]: r["count_estimate"] for r in approx_top_charge_texts(charges).collect()}
    assert len(got) <= 20
    twentieth = sorted(exact.values(), reverse=True)[19]
    for text, count in exact.items():
        if count > n / 20:
            assert text in got
    for text, est in got.items():
        assert abs(est - exact[text]) <= 0.001 * n
        assert exact[text] >= twentieth - 0.002 * n
