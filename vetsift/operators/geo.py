"""Distance queries between city centres and captured hospital locations.

Catalyst has no range join, so "within r miles" is a grid join: every place falls in one grid
cell; every centre is expanded to the cells its search circle can touch (all longitudes when the
circle holds a pole, wrapping at the antimeridian); the two meet on an equi-join over the cell
and an exact haversine filter keeps the true matches. No centre is ever paired with every place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetsift.functions import sql as _S
from vetsift.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from vetsift.session import materialise

SEARCH_MILES = 20.0
# Grid widths in degrees: each divides 180, so cells tile both latitude and the 360 degrees of
# longitude exactly and wrap cleanly at the antimeridian.
GRID_WIDTHS = (0.5, 1, 2, 3, 4, 5, 6, 9, 10, 12, 15, 18, 20, 30, 36, 45, 60, 90, 180)

# Cells of the search for nearest places: degrees of the largest ones, the number of levels, and how much finer each is.
NEAREST_WIDTH = 22.5
NEAREST_LEVELS = 4
FINER = 8
# More than the rounding error of a distance.
ROUNDING_MILES = 0.001


def grid_for(miles: float) -> float:
    """The narrowest grid width at least as wide as a circle of ``miles`` (in latitude)."""
    theta = math.degrees(miles / EARTH_RADIUS_MILES)
    return next((g for g in GRID_WIDTHS if g >= theta), GRID_WIDTHS[-1])


def _cells_around(lat: Column, lng: Column, miles: float, grid: float) -> Column:
    """Array of (cell_lat, cell_lng) cells a circle of ``miles`` around the point can reach."""
    theta = math.degrees(miles / EARTH_RADIUS_MILES)
    n_lat = int(round(180 / grid))
    n_lng = int(round(360 / grid))
    lo = F.greatest(F.floor((lat - theta + 90) / grid), F.lit(0))
    hi = F.least(F.floor((lat + theta + 90) / grid), F.lit(n_lat - 1))
    polar = (lat + theta >= 90) | (lat - theta <= -90) | F.lit(theta >= 90)
    ratio = F.lit(math.sin(math.radians(theta))) / F.cos(F.radians(lat))
    dlng = F.when(polar | (ratio >= 1), F.lit(360.0)).otherwise(F.degrees(F.asin(ratio)))
    lng0 = F.pmod(lng + 180, F.lit(360.0))
    first = F.floor((lng0 - dlng) / grid)
    last = F.floor((lng0 + dlng) / grid)
    every = (last - first + 1) >= n_lng
    lng_cells = F.when(every, F.sequence(F.lit(0).cast("long"), F.lit(n_lng - 1).cast("long"))).otherwise(
        F.transform(F.sequence(first, last), lambda c: F.pmod(c, F.lit(n_lng)))
    )
    return F.flatten(
        F.transform(
            F.sequence(lo, hi),
            lambda a: F.transform(F.array_distinct(lng_cells), lambda b: F.struct(a.alias("cell_lat"), b.alias("cell_lng"))),
        )
    )


def _cell_of(lat: Column, lng: Column, grid: float) -> list[Column]:
    n_lat = int(round(180 / grid))
    return [
        F.least(F.floor((lat + 90) / grid), F.lit(n_lat - 1)).alias("cell_lat"),
        F.least(F.floor(F.pmod(lng + 180, F.lit(360.0)) / grid), F.lit(int(round(360 / grid)) - 1)).alias("cell_lng"),
    ]


def within(centres: DataFrame, points: DataFrame, miles: float, grid: float | None = None) -> DataFrame:
    """Pairs of a centre (entry_id, c_lat, c_lng) and a point (lat, lng, ...) at most ``miles``
    apart, with ``miles`` the distance. The grid is at least as wide as the radius."""
    g = grid or grid_for(miles)
    c = centres.select("*", F.explode(_cells_around(F.col("c_lat"), F.col("c_lng"), miles, g)).alias("cell"))
    c = c.select("*", "cell.cell_lat", "cell.cell_lng").drop("cell")
    p = points.select("*", *_cell_of(F.col("lat"), F.col("lng"), g))
    joined = p.join(c, ["cell_lat", "cell_lng"]).drop("cell_lat", "cell_lng")
    dist = haversine_miles(F.col("c_lat"), F.col("c_lng"), F.col("lat"), F.col("lng"))
    return joined.withColumn("miles", dist).filter(F.col("miles") <= miles)


def located_centres(centers: DataFrame) -> DataFrame:
    """City centres with both coordinates, as entry_id, c_lat, c_lng."""
    return centers.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "entry_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")
    )


def radius_search(centers: DataFrame, places: DataFrame, miles: float = SEARCH_MILES) -> DataFrame:
    """Every place within ``miles`` of each located centre, with its distance."""
    pts = places.select("capture_id", "pos", "name", "lat", "lng")
    return within(located_centres(centers), pts, miles).select("entry_id", "capture_id", "pos", "name", "miles")


def cities_without_nearby_hospital(ledger: DataFrame, centers: DataFrame, places: DataFrame,
                                   miles: float = SEARCH_MILES) -> DataFrame:
    """Ledger rows whose located centre has no place within ``miles``."""
    pts = places.select("lat", "lng").distinct()
    centres = located_centres(centers)
    near = within(centres, pts, miles).select("entry_id").distinct()
    gaps = centres.join(near, "entry_id", "left_anti")
    return ledger.join(gaps.select("entry_id"), "entry_id", "left_semi").select("entry_id", "country", "city", "state")


def distance_consistency(centers: DataFrame, places: DataFrame) -> DataFrame:
    """Stated against computed distance (centre to place) for places with a stated distance."""
    centres = located_centres(centers)
    df = places.filter(F.col("distance").isNotNull()).join(centres, "entry_id")
    computed = haversine_miles(F.col("c_lat"), F.col("c_lng"), F.col("lat"), F.col("lng"))
    return df.select(
        "capture_id", "pos", "entry_id", F.col("distance").alias("stated_miles"), computed.alias("computed_miles")
    ).withColumn("gap", F.col("stated_miles") - F.col("computed_miles"))


def hospitals(places: DataFrame) -> DataFrame:
    """Distinct (name, lat, lng) hospitals."""
    return places.select("name", "lat", "lng").distinct()


def hospitals_per_grid_cell(places: DataFrame) -> DataFrame:
    """Distinct hospitals per tenth-of-a-degree cell."""
    df = hospitals(places).select(
        F.floor(F.col("lat") * 10).cast("int").alias("cell_lat"),
        F.floor(F.col("lng") * 10).cast("int").alias("cell_lng"),
    )
    return df.groupBy("cell_lat", "cell_lng").agg(F.count("*").alias("hospitals"))


def _on_globe(lat: Column, lng: Column) -> list[Column]:
    """The latitude and longitude of a point whose latitude may run past a pole."""
    return [
        F.when(F.abs(lat) <= 90, lat).otherwise(F.degrees(F.asin(F.sin(F.radians(lat))))),
        F.when((F.abs(lat) <= 90) | (F.cos(F.radians(lat)) >= 0), lng).otherwise(lng + 180),
    ]


def _counted_cells(finest: DataFrame, level: int) -> DataFrame:
    """The cells of one level that hold places: parent_lat, parent_lng, cell_lat, cell_lng, places, the middle (m_lat, m_lng)
    and the distance from there to the farthest corner."""
    shrink, width = FINER ** (NEAREST_LEVELS - 1 - level), NEAREST_WIDTH / FINER**level
    cells = finest.groupBy(
        F.floor(F.col("cell_lat") / shrink).alias("cell_lat"), F.floor(F.col("cell_lng") / shrink).alias("cell_lng")
    ).agg(F.sum("places").alias("places"))
    south = F.col("cell_lat") * width - 90
    m_lat, m_lng = south + width / 2, (F.col("cell_lng") + 0.5) * width - 180
    corners = [haversine_miles(m_lat, m_lng, lat, m_lng + width / 2) for lat in (south, south + width)]
    return cells.select(
        F.floor(F.col("cell_lat") / FINER).alias("parent_lat"), F.floor(F.col("cell_lng") / FINER).alias("parent_lng"),
        "cell_lat", "cell_lng", "places", m_lat.alias("m_lat"), m_lng.alias("m_lng"), F.greatest(*corners).alias("corner"),
    )


def _cells_in_reach(cells: DataFrame, k: int) -> DataFrame:
    """Per centre, the cells that may hold one of its ``k`` nearest places: cells that surely lie nearer hold fewer than ``k``."""
    middle = haversine_miles(F.col("c_lat"), F.col("c_lng"), F.col("m_lat"), F.col("m_lng"))
    of_centre = Window.partitionBy("entry_id")
    cells = cells.withColumn("_nearest", middle - F.col("corner") - ROUNDING_MILES)
    cells = cells.withColumn("_farthest", middle + F.col("corner") + ROUNDING_MILES)
    cells = cells.withColumn("_within", F.sum("places").over(of_centre.orderBy("_farthest")))
    cells = cells.withColumn("_reach", F.min(F.when(F.col("_within") >= k, F.col("_farthest"))).over(of_centre))
    kept = cells.filter(F.col("_reach").isNull() | (F.col("_nearest") <= F.col("_reach")))
    return kept.select("entry_id", "c_lat", "c_lng", "cell_lat", "cell_lng")


def nearest_candidates(centres: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """Pairs of a centre and a place (name, lat, lng) that include each centre's ``k`` nearest.

    The globe is cut into cells, each of these into 64 smaller ones, and so on; only cells with places exist, and each knows how
    many it holds. A centre starts with the largest cells. From their counts follows a distance within which it surely has
    ``k`` places; cells beyond are given up and the others replaced by their parts. Only the places in the smallest
    cells left are compared with it: those about as far away as its ``k``-th nearest or nearer, however remote
    the centre or crowded the region. Places at one spot count as ``k`` at most, since their names decide between them.
    """
    spot = Window.partitionBy("lat", "lng").orderBy("name")
    places = places.withColumn("_nth", F.row_number().over(spot)).filter(F.col("_nth") <= k).drop("_nth")
    width = NEAREST_WIDTH / FINER ** (NEAREST_LEVELS - 1)
    places = materialise(places.select("name", "lat", "lng", *_cell_of(*_on_globe(F.col("lat"), F.col("lng")), width)))
    finest = materialise(places.groupBy("cell_lat", "cell_lng").agg(F.count("*").alias("places")))
    # every centre starts at the one cell above the first level
    left = centres.withColumns({"cell_lat": F.lit(0).cast("long"), "cell_lng": F.lit(0).cast("long")})
    for level in range(NEAREST_LEVELS):
        cells = _counted_cells(finest, level)
        if level == 0:
            cells = cells.withColumns({"parent_lat": F.lit(0).cast("long"), "parent_lng": F.lit(0).cast("long")})
        left = left.withColumnsRenamed({"cell_lat": "parent_lat", "cell_lng": "parent_lng"})
        if level < 2:  # at most 128 and 8,192 cells cover the globe
            cells = F.broadcast(cells)
        left = _cells_in_reach(left.join(cells, ["parent_lat", "parent_lng"]), k)
    return left.join(places, ["cell_lat", "cell_lng"]).drop("cell_lat", "cell_lng")


def nearest_hospitals(centers: DataFrame, places: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest distinct hospitals of every located centre, ties broken by name, lat, lng. Centres whose
    coordinates are not finite numbers have none."""
    centres = located_centres(centers).filter(F.abs("c_lat") + F.abs("c_lng") < float("inf"))
    pairs = nearest_candidates(centres, hospitals(places), k)
    pairs = pairs.withColumn("miles", haversine_miles(F.col("c_lat"), F.col("c_lng"), F.col("lat"), F.col("lng")))
    order = Window.partitionBy("entry_id").orderBy("miles", "name", "lat", "lng")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("entry_id", F.col("rank").cast("int").alias("rank"), "name", "lat", "lng", "miles")


# Reference SQL (DuckDB): distinct hospitals per tenth-of-a-degree cell.
HOSPITALS_PER_GRID_CELL_SQL = "WITH " + _S.PLACES_CTE + """,
h AS (SELECT DISTINCT name, lat, lng FROM pl)
SELECT CAST(floor(lat * 10) AS INTEGER) AS cell_lat, CAST(floor(lng * 10) AS INTEGER) AS cell_lng, count(*) AS hospitals
FROM h GROUP BY ALL
"""

# Reference SQL (DuckDB): every place within 20 miles of each located centre (brute force).
RADIUS_SEARCH_SQL = "WITH " + _S.PLACES_CTE + f""",
m AS (SELECT c.entry_id, capture_id, pos, name, {_S.haversine("c.lat", "c.lng", "pl.lat", "pl.lng")} AS miles
      FROM centers c, pl WHERE c.lat IS NOT NULL AND c.lng IS NOT NULL)
SELECT entry_id, capture_id, CAST(pos AS INTEGER) AS pos, name, miles FROM m WHERE miles <= 20
"""

# Reference SQL (DuckDB): stated against computed distance per place.
DISTANCE_CONSISTENCY_SQL = "WITH " + _S.PLACES_CTE + f"""
SELECT capture_id, CAST(pos AS INTEGER) AS pos, pl.entry_id, distance AS stated_miles,
       {_S.haversine("c.lat", "c.lng", "pl.lat", "pl.lng")} AS computed_miles,
       distance - {_S.haversine("c.lat", "c.lng", "pl.lat", "pl.lng")} AS gap
FROM pl JOIN centers c ON c.entry_id = pl.entry_id
WHERE isfinite(distance) AND c.lat IS NOT NULL AND c.lng IS NOT NULL
"""

# Reference SQL (DuckDB): located ledger cities with no place within 20 miles (brute force).
CITIES_WITHOUT_NEARBY_HOSPITAL_SQL = "WITH " + _S.PLACES_CTE + f"""
SELECT l.entry_id, l.country, l.city, l.state FROM ledger l JOIN centers c USING (entry_id)
WHERE c.lat IS NOT NULL AND c.lng IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pl WHERE {_S.haversine("c.lat", "c.lng", "pl.lat", "pl.lng")} <= 20)
"""

# Reference SQL (DuckDB): five nearest distinct hospitals per located centre (brute force).
NEAREST_HOSPITALS_TOP5_SQL = "WITH " + _S.PLACES_CTE + f""",
h AS (SELECT DISTINCT name, lat, lng FROM pl),
d AS (SELECT c.entry_id, h.name, h.lat, h.lng, {_S.haversine("c.lat", "c.lng", "h.lat", "h.lng")} AS miles
      FROM centers c, h WHERE c.lat IS NOT NULL AND c.lng IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY miles, name, lat, lng) AS rank FROM d)
SELECT entry_id, CAST(rank AS INTEGER) AS rank, name, lat, lng, miles FROM r WHERE rank <= 5
"""
