"""Level shifts against trying every division, and forecasts that later crashes leave alone."""

from __future__ import annotations

import datetime
import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from crashlens.plans.counties import best_levels, county_crash_forecast, county_level_shifts

SCHEMA = "CRASH_ID bigint, RPT_VERSION int, CRASH_TS timestamp_ntz, CNTY_NAME string"


def test_levels_like_every_division():
    rng = random.Random(8)
    for _ in range(60):
        length, shortest, price = rng.randint(1, 11), rng.randint(1, 4), rng.choice([0.5, 2.0])
        counts, days = [rng.choice([0, 3, 3, 20]) for _ in range(length)], [30] * length
        scored = []
        for levels in range(length):
            for cuts in combinations(range(1, length), levels):
                starts = [0, *cuts]
                parts = list(zip(starts, [*cuts, length]))
                if levels and any(b - a < shortest for a, b in parts):
                    continue
                sums = [(sum(counts[a:b]), 30 * (b - a)) for a, b in parts]
                score = sum(s * math.log(s / d) for s, d in sums if s) - price * levels
                scored.append((round(score, 7), -levels, -starts[1] if levels else 0, starts))
        best = max(scored, key=lambda s: s[:3])
        ends = [*best_levels(counts, days, shortest, price), length]
        found = sum(s * math.log(s / d) for a, b in zip(ends, ends[1:]) if (s := sum(counts[a:b])) for d in [30 * (b - a)]) - price * (len(ends) - 2)
        assert abs(found - best[0]) < 1e-5 and len(ends) - 2 == -best[1]


def monthly(spark, levels: dict[str, list[int]]):
    """Crashes made up for the test: for each county its number in each month from 2020 on."""
    rows, start = [], datetime.datetime(2020, 1, 1, 8)
    for county, counts in levels.items():
        for i, n in enumerate(counts):
            month = start.replace(year=2020 + i // 12, month=i % 12 + 1)
            rows += [(len(rows) + k, 1, month + datetime.timedelta(hours=k), county) for k in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_planted_shift_is_found_and_steady_counties_have_none(spark):
    crashes = monthly(spark, {" ada": [20] * 36, "BO": [10] * 15 + [30] * 21, "CY": [0] * 20 + [3]})
    got = [tuple(r) for r in county_level_shifts(crashes).orderBy("county", "first_month").collect()]
    day = datetime.date
    assert [r[:4] for r in got] == [
        ("ADA", day(2020, 1, 1), day(2022, 12, 1), 720),
        ("BO", day(2020, 1, 1), day(2021, 3, 1), 150),
        ("BO", day(2021, 4, 1), day(2022, 12, 1), 630),
        ("CY", day(2020, 1, 1), day(2022, 12, 1), 3),
    ]
    assert abs(got[1][4] - 150 / 456) < 1e-9


def test_forecast_uses_earlier_crashes_only(spark):
    winter = [30 if i % 12 in (0, 11) else 10 for i in range(48)]
    crashes = monthly(spark, {"ADA": winter, "BO": [0] * 30 + [2] * 18, "LATE": [0] * 40 + [5] * 8})
    rows = county_crash_forecast(crashes, 2023).collect()
    again = county_crash_forecast(crashes.where(F.col("CRASH_TS") < F.lit("2023-01-01").cast("timestamp_ntz")), 2023).collect()
    plain = lambda found: sorted((r["county"], r["month"], round(r["crash_forecast"], 6)) for r in found)
    assert plain(rows) == plain(again) and {r["county"] for r in rows} == {"ADA", "BO"} and len(rows) == 24
    ada = {r["month"].month: r["crash_forecast"] for r in rows if r["county"] == "ADA"}
    assert abs(ada[1] - 30) < 4 and abs(ada[6] - 10) < 2
    assert county_crash_forecast(crashes.limit(0), 2023).count() == 0
