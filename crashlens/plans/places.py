"""Crashes near one another: those that follow an earlier one, areas where they cluster, and posts close to many."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.values import local_micros
from crashlens.operators.versions import latest_reports

#: Radius of the sphere on which distances are measured.
EARTH_KM = 6371.0


def captured(lat: str = "LATITUDE", lon: str = "LONGITUDE") -> Column:
    """True where a location was captured: neither coordinate is NULL, nor are both 0."""
    return F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~((F.col(lat) == 0) & (F.col(lon) == 0))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The great-circle distance, by the haversine formula, which stays exact for near points."""
    across = F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.sin(F.radians(other_lon - lon) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), F.sin(F.radians(other_lat - lat) / 2) ** 2 + across)))


def secondary_crashes(crashes: DataFrame, hours: float = 2.0, km: float = 3.0) -> DataFrame:
    """``CRASH_ID, primary_crash_id, minutes_after, distance_km`` of crashes soon after and close to another.

    The primary crash is the latest of those that happened up to ``hours`` before and within
    ``km``; ties go to the nearest, then to the smallest number. Crashes at the same time are
    not secondary to each other.

    Crashes meet in cells of space and time. A cell is a cube around the globe's surface, so
    no pole or date line needs care, and each earlier crash is copied to the cells that its
    surroundings touch. A later one stays in its own cell, so each pair meets once.
    """
    span, side = int(hours * 3_600_000_000), 2 * km
    cols = ["LATITUDE", "LONGITUDE", "CRASH_TS"]
    current = latest_reports(crashes.select("CRASH_ID", "RPT_VERSION", *cols), cols).where(captured())
    lat, lon = F.radians("LATITUDE"), F.radians("LONGITUDE")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    at = current.select("CRASH_ID", "LATITUDE", "LONGITUDE", local_micros("CRASH_TS").alias("t"), *[(v * EARTH_KM).alias(a) for a, v in axes.items()])

    later = at.select("*", F.expr(f"t div {span}").alias("slot"), *[F.floor(F.col(a) / side).alias(f"cell_{a}") for a in axes])
    earlier = at.select(
        F.col("CRASH_ID").alias("first_id"), F.col("LATITUDE").alias("first_lat"), F.col("LONGITUDE").alias("first_lon"),
        F.col("t").alias("first_t"), *axes, F.explode(F.array(F.expr(f"t div {span}"), F.expr(f"t div {span} + 1"))).alias("slot"),
    )
    for a in axes:
        touched = F.sequence(F.floor((F.col(a) - km) / side), F.floor((F.col(a) + km) / side))
        earlier = earlier.withColumn(f"cell_{a}", F.explode(touched))
    # Compressed files look small to Spark, which would then send all crashes to every machine.
    pairs = later.join(earlier.drop(*axes).hint("merge"), ["slot", *[f"cell_{a}" for a in axes]])
    gap, apart = F.col("t") - F.col("first_t"), distance_km(*map(F.col, ("LATITUDE", "LONGITUDE", "first_lat", "first_lon")))
    near = pairs.where((gap > 0) & (gap <= span)).withColumn("km", apart).where(F.col("km") <= km)
    primary = near.groupBy("CRASH_ID").agg(F.min(F.struct(gap.alias("gap"), "km", "first_id")).alias("p"))
    minutes = F.expr("cast(p.gap div 60000000 as int)").alias("minutes_after")
    return primary.select("CRASH_ID", F.col("p.first_id").alias("primary_crash_id"), minutes, F.col("p.km").alias("distance_km"))


def significant_hot_spots(crashes: DataFrame, least_z: float = 2.58, cells_per_degree: int = 10) -> DataFrame:
    """``lat_cell, lon_cell, crash_count, z_score`` of map cells with more crashes around them than chance explains.

    The Getis-Ord statistic: a cell and those of its eight neighbours that have crashes,
    against the mean and spread over all cells with crashes.
    """
    cols = ["LATITUDE", "LONGITUDE"]
    current = latest_reports(crashes.select("CRASH_ID", "RPT_VERSION", *cols), cols).where(captured())
    # NaN sorts above all numbers, so it fails the test as well.
    on_map = current.where((F.abs("LATITUDE") <= 90) & (F.abs("LONGITUDE") <= 180))
    cell = [F.floor(F.col(c) * cells_per_degree).cast("int").alias(n) for c, n in (("LATITUDE", "lat_cell"), ("LONGITUDE", "lon_cell"))]
    counts = on_map.groupBy(*cell).agg(F.count("*").alias("crash_count"))

    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    spread = counts.withColumn("i", F.explode(steps)).withColumn("j", F.explode(steps))
    around = spread.groupBy((F.col("lat_cell") + F.col("i")).alias("lat_cell"), (F.col("lon_cell") + F.col("j")).alias("lon_cell")).agg(
        F.sum("crash_count").alias("x"), F.count("*").alias("k"), F.sum(F.when((F.col("i") == 0) & (F.col("j") == 0), F.col("crash_count"))).alias("crash_count")
    )
    whole = counts.agg(F.struct(F.count("*").alias("n"), F.avg("crash_count").alias("m"), F.stddev_pop("crash_count").alias("s"))).scalar()
    known = around.where("crash_count is not null").withColumn("all", whole)
    divisor = F.expr("all.s * sqrt(try_divide(all.n * k - k * k, all.n - 1))")
    scored = known.withColumn("z_score", F.try_divide(F.col("x") - F.col("k") * F.col("all.m"), divisor))
    return scored.where(F.col("z_score") >= least_z).select("lat_cell", "lon_cell", "crash_count", "z_score")


def sites_in_reach(crashes: DataFrame, km: float, cells_per_degree: int) -> DataFrame:
    """``n, sites`` for each place with serious crashes: their number, and the cells whose centre is within ``km``.

    Sites are the map cells with a serious crash. Places meet them by cell: each place looks
    at the cells around it, all round the globe if it is near a pole.
    """
    cols = ["LATITUDE", "LONGITUDE", "CRASH_SEV_ID"]
    current = latest_reports(crashes.select("CRASH_ID", "RPT_VERSION", *cols), cols).where(captured())
    serious = current.where(F.col("CRASH_SEV_ID").isin("FATAL", "INCAPACITATING INJURY"))
    # NaN sorts above all numbers, so it fails the test as well.
    on_map = serious.where((F.abs("LATITUDE") <= 90) & (F.abs("LONGITUDE") <= 180))
    places = on_map.groupBy(F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon")).agg(F.count("*").alias("n"))

    cell = [F.floor(F.col(c) * cells_per_degree).cast("int").alias(f"{c}_cell") for c in ("lat", "lon")]
    around = 360 * cells_per_degree
    sites = places.select(*cell).distinct().withColumn("meridian", F.pmod("lon_cell", F.lit(around)))
    reach = math.degrees(km / EARTH_KM)
    near_pole = F.abs("lat") + 2 * reach + 1 / cells_per_degree >= 90
    width = F.when(~near_pole, F.degrees(F.asin(F.sin(F.radians(F.lit(reach))) / F.cos(F.radians("lat")))))
    cells = lambda c, by: F.sequence(F.floor((F.col(c) - by) * cells_per_degree).cast("int"), F.floor((F.col(c) + by) * cells_per_degree).cast("int"))
    meridians = F.when(near_pole, F.sequence(F.lit(0), F.lit(around - 1))).otherwise(
        F.array_distinct(F.transform(cells("lon", width), lambda x: F.pmod(x, F.lit(around))))
    )
    looking = places.withColumn("lat_cell", F.explode(cells("lat", F.lit(reach)))).withColumn("meridian", F.explode(meridians))
    met = looking.join(sites, ["lat_cell", "meridian"])
    centre = [(F.col(c) + 0.5) / cells_per_degree for c in ("lat_cell", "lon_cell")]
    covered = met.where(distance_km(F.col("lat"), F.col("lon"), *centre) <= km)
    return covered.groupBy("lat", "lon").agg(F.first("n").alias("n"), F.collect_list(F.struct("lat_cell", "lon_cell")).alias("sites")).select("n", "sites")


def ambulance_post_sites(crashes: DataFrame, posts: int = 20, km: float = 20.0, cells_per_degree: int = 10) -> DataFrame:
    """``rank, lat_cell, lon_cell, new_crashes, covered_share`` of the places for ambulance posts.

    Each post stands where it covers most serious crashes that no earlier one covers; ties go
    to the smallest cell. A crash is covered by a post at most ``km`` away. There are fewer
    than ``posts`` where these cover all crashes. ``km`` must reach from a cell's centre to its
    corners, so that every crash can be covered.
    """
    open_places = sites_in_reach(crashes, km, cells_per_degree).checkpoint()
    total = open_places.agg(F.sum("n")).first()[0]
    chosen: list[tuple[int, int, int]] = []
    for _ in range(posts):
        gains = open_places.select("n", F.inline("sites")).groupBy("lat_cell", "lon_cell").agg(F.sum("n").alias("new_crashes"))
        best = gains.orderBy(F.desc("new_crashes"), "lat_cell", "lon_cell").first()
        if best is None:
            break
        chosen.append(tuple(best))
        site = F.struct(F.lit(best["lat_cell"]).alias("lat_cell"), F.lit(best["lon_cell"]).alias("lon_cell"))
        open_places = open_places.where(~F.array_contains("sites", site))
    rows = [(i + 1, *post) for i, post in enumerate(chosen)]
    found = crashes.sparkSession.createDataFrame(rows, "rank bigint, lat_cell int, lon_cell int, new_crashes bigint")
    so_far = F.sum("new_crashes").over(Window.orderBy("rank"))  # one row per post
    return found.withColumn("covered_share", so_far / F.lit(total))


# Reference SQL (DuckDB dialect, tables as views under their own names); the tests compare
# the Spark plans above with it.
_CURRENT = "(SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1)"
_CAPTURED = "LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0 AND LONGITUDE = 0)"

SECONDARY_CRASHES_SQL = f"""
WITH c AS (SELECT CRASH_ID, CRASH_TS, LATITUDE AS la, LONGITUDE AS lo FROM {_CURRENT} WHERE {_CAPTURED}),
p AS (SELECT b.CRASH_ID, a.CRASH_ID AS primary_crash_id, b.CRASH_TS - a.CRASH_TS AS gap,
             2 * 6371 * asin(sqrt(sin(radians(b.la - a.la) / 2) ** 2
               + cos(radians(a.la)) * cos(radians(b.la)) * sin(radians(b.lo - a.lo) / 2) ** 2)) AS km
      FROM c a JOIN c b ON a.CRASH_TS < b.CRASH_TS AND a.CRASH_TS >= b.CRASH_TS - INTERVAL 2 HOUR)
SELECT CRASH_ID, primary_crash_id, CAST(floor(epoch(gap) / 60) AS INT) AS minutes_after, km AS distance_km
FROM p WHERE km <= 3 QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY gap, km, primary_crash_id) = 1
"""

SIGNIFICANT_HOT_SPOTS_SQL = f"""
WITH g AS (SELECT CAST(floor(LATITUDE * 10) AS INT) AS lat_cell, CAST(floor(LONGITUDE * 10) AS INT) AS lon_cell,
                  count(*)::BIGINT AS crash_count
           FROM {_CURRENT} WHERE {_CAPTURED} AND abs(LATITUDE) <= 90 AND abs(LONGITUDE) <= 180 GROUP BY 1, 2),
w AS (SELECT count(*)::DOUBLE AS n, avg(crash_count) AS m, stddev_pop(crash_count) AS s FROM g),
x AS (SELECT a.lat_cell, a.lon_cell, a.crash_count, count(*)::DOUBLE AS k, sum(b.crash_count)::DOUBLE AS x
      FROM g a JOIN g b ON abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) <= 1 GROUP BY 1, 2, 3)
SELECT lat_cell, lon_cell, crash_count, (x - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) AS z_score
FROM x, w WHERE n > 1 AND s > 0 AND n > k AND (x - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) >= 2.58
"""
