"""Grid joins against brute force, including the poles and the antimeridian."""

import random

from vetsift.functions.geo import haversine_miles
from vetsift.operators import geo
from pyspark.sql import functions as F


def _frames(spark, seed=7):
    rnd = random.Random(seed)
    centres = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(40)]
    centres += [(100, 89.95, 10.0), (101, -89.9, -170.0), (102, 10.0, 179.9), (103, 10.0, -179.95), (104, None, 5.0)]
    places = []
    for cid, (e, lat, lng) in enumerate(c for c in centres if c[1] is not None):
        for j in range(6):
            places.append((cid, j, f"p{cid}-{j}", max(-90.0, min(90.0, lat + rnd.uniform(-0.4, 0.4))),
                           ((lng + rnd.uniform(-0.6, 0.6) + 180) % 360) - 180, None))
    places += [(999, 0, "north pole", 90.0, 0.0, None), (999, 1, "east edge", 10.0, 180.0, None)]
    c = spark.createDataFrame(centres, "entry_id bigint, lat double, lng double")
    p = spark.createDataFrame(places, "capture_id bigint, pos int, name string, lat double, lng double, distance double")
    return c, p


def test_radius_search_equals_brute_force(spark):
    c, p = _frames(spark)
    got = sorted((r.entry_id, r.capture_id, r.pos) for r in geo.radius_search(c, p).collect())
    cc = geo.located_centres(c)
    brute = cc.crossJoin(p).withColumn("miles", haversine_miles(F.col("c_lat"), F.col("c_lng"), F.col("lat"), F.col("lng")))
    want = sorted((r.entry_id, r.capture_id, r.pos) for r in brute.filter("miles <= 20").collect())
    assert got == want
    assert any(e == 103 for e, _, _ in got) and any(e == 100 for e, _, _ in got)


def _assert_nearest(c, p):
    got = sorted((r.entry_id, r.rank, r.name) for r in geo.nearest_hospitals(c, p).collect())
    brute = geo.located_centres(c).crossJoin(geo.hospitals(p)).withColumn(
        "miles", haversine_miles(F.col("c_lat"), F.col("c_lng"), F.col("lat"), F.col("lng"))
    )
    rows = {}
    for r in brute.collect():
        rows.setdefault(r.entry_id, []).append((r.miles, r.name, r.lat, r.lng))
    want = sorted((e, i + 1, v[1]) for e, vs in rows.items() for i, v in enumerate(sorted(vs)[:5]))
    assert got == want


def test_nearest_equals_brute_force(spark):
    c, p = _frames(spark, seed=11)
    _assert_nearest(c, p.filter("capture_id % 3 = 0"))


def test_nearest_with_fewer_places_than_asked_for(spark):
    c, p = _frames(spark, seed=12)
    _assert_nearest(c, p.filter("name like 'p1-%' and pos < 3"))
    assert geo.nearest_hospitals(c, p.limit(0)).count() == 0


def test_nearest_with_many_names_at_one_spot_and_a_latitude_beyond_the_pole(spark):
    c, p = _frames(spark, seed=13)
    rows = [(5000 + i, 0, f"clinic {i:03}", 10.0, 179.95, None) for i in range(60)] + [(6000, 0, "beyond", 95.0, 20.0, None)]
    _assert_nearest(c, p.unionByName(spark.createDataFrame(rows, p.schema)))


def test_remote_centre_meets_few_places(spark):
    """A city across the ocean is compared with the near edge of a crowded region, not with all of it."""
    town = spark.range(40_000).select(
        F.concat(F.lit("h"), "id").alias("name"), (F.lit(40.0) + (F.col("id") % 200) / 40).alias("lat"),
        (F.lit(-100.0) + F.floor(F.col("id") / 200) / 40).alias("lng"),
    )
    centres = spark.createDataFrame([(1, -35.0, 75.0), (2, 42.0, -98.0)], "entry_id bigint, c_lat double, c_lng double")
    met = {r.entry_id: r["count"] for r in geo.nearest_candidates(centres, town, 5).groupBy("entry_id").count().collect()}
    assert all(5 <= n < 400 for n in met.values()), met
