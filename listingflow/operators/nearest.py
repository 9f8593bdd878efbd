"""Exact k nearest neighbours within groups, by great-circle distance,
without comparing every pair of a group.

Positions are points on the unit sphere in three dimensions, where the
straight line between two points grows with their great-circle distance. So
swapped or zero coordinates need no special case. Space is cut into cubic
cells at many levels, each half as wide as those of the level above.

1. Each place looks into the smallest of its cells that holds enough points.
   The k-th nearest there bounds how far away the answer can be.
2. It then looks into the 3 x 3 x 3 cells around it on the finest level whose
   cells are at least that wide, which hold the answer.

Dense places so search small cells and lonely ones large cells, and the pairs
compared grow in line with the points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.operators.materialize import shared

EARTH_RADIUS_KM = 6371.0088
#: The finest cells are about 80 centimetres wide.
LEVELS = 24
_CELL = ["cell_x", "cell_y", "cell_z"]


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _with_cell(placed: DataFrame) -> DataFrame:
    """`placed` (x, y, z, level) with the cell of its level that holds it."""
    return placed.withColumns({name: F.floor((F.col(axis) + 1) / 2 * F.pow(F.lit(2.0), F.col("level")))
                               for name, axis in zip(_CELL, "xyz")})


def _first(pairs: DataFrame, key: list[str], n: int) -> DataFrame:
    """The `n` nearest of each key's pairs, with their `rank`."""
    nearest_first = Window.partitionBy(*key).orderBy("distance_km", "comp_id")
    return pairs.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= n)


def candidate_pairs(points: DataFrame, group: list[str], k: int) -> DataFrame:
    """For each distinct place (`group`, lat, lon) of `points`, candidates
    (comp_id, distance_km) that include its `k` + 1 nearest points, those at
    the place itself among them. Of the points at one place only the `k` + 1
    with the smallest ids can matter."""
    place = [*group, "lat", "lon"]
    phi, lam = F.radians("lat"), F.radians("lon")
    by_id = Window.partitionBy(*place).orderBy("id")
    few = shared(points.select("id", *place, F.row_number().over(by_id).alias("nth")).where(F.col("nth") <= k + 1)
                 .withColumns({"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}))
    on_levels = _with_cell(few.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))))
    cell = [*group, "level", *_CELL]
    others = on_levels.select(*cell, F.col("id").alias("comp_id"), F.col("lat").alias("comp_lat"), F.col("lon").alias("comp_lon"))
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("comp_lat"), F.col("comp_lon")).alias("distance_km")

    sparse = on_levels.groupBy(*cell).agg(F.count("*").alias("held")).where(F.col("held") <= k)
    first_sparse = F.min(F.when(F.col("held").isNotNull(), F.col("level")))
    axes = ["x", "y", "z"]
    own = (on_levels.where("nth = 1").join(sparse, cell, "left").groupBy(*place, *axes)
           .agg(F.greatest(F.coalesce(first_sparse, F.lit(LEVELS + 1)) - 1, F.lit(0)).alias("level")))
    inside = _with_cell(own).join(others, cell).select(*place, *axes, "comp_id", distance)
    # A little more than the distance, so that rounding cannot lose a neighbour.
    reach = F.max(F.when(F.col("rank") == k + 1, F.col("distance_km"))) / EARTH_RADIUS_KM * (1 + 1e-6) + 1e-12
    finest = F.coalesce(F.floor(1 - F.log2(reach)), F.lit(0))
    searches = (_first(inside, place, k + 1).groupBy(*place, *axes)
                .agg(F.greatest(F.least(finest, F.lit(LEVELS)), F.lit(0)).cast("int").alias("level")))

    around = _with_cell(searches).select(*place, "level", *_CELL)
    for name in _CELL:
        around = around.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
    return around.join(others, cell).select(*place, "comp_id", distance)


def k_nearest(points: DataFrame, group: list[str], k: int = 5) -> DataFrame:
    """For each row of `points` (id, lat, lon and the `group` columns, none of
    them null, ids unique), its `k` nearest other points of the same group:
    id, rank, comp_id, distance_km, ordered by distance then comp_id. A group
    with fewer others gives all of them."""
    place = [*group, "lat", "lon"]
    nearest = _first(candidate_pairs(points, group, k), place, k + 1).drop("rank")
    pairs = points.select("id", *place).join(nearest, place).where("id != comp_id")
    return _first(pairs, ["id"], k).select("id", "rank", "comp_id", "distance_km")
