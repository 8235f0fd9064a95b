"""Exact geospatial k-nearest-neighbour search, without comparing all pairs.

Locations are indexed in a hierarchical 3D grid of cubes, which needs no special handling for the
date line or the poles. The smallest cube around a location that contains enough points bounds the
search radius, and only cubes within that radius are searched. The search therefore adapts to the
local point density.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    collect_list,
    cos,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    radians,
    sequence,
    sin,
    size,
    sqrt,
    struct,
)

from playmart import scratch
from playmart.operators.joins import skew_join, splittable_join
from playmart.operators.ranking import top_per_group

EARTH_RADIUS_M = 6_371_000

# A cube at level n has sides of 2^n metres; a top-level cube contains the whole globe.
_TOP_LEVEL = 24
# Distances are compared in whole metres, so a tie can fall just outside the search radius.
_MARGIN_M = 2
_AXES = ("x", "y", "z")
_CUBE_KEYS = ["level", *(f"cube_{axis}" for axis in _AXES)]
_COORDINATE_COLUMNS = ["latitude", "longitude"]
# Each location fans out to one row per level and many candidates, which Spark's estimates miss.
_LOCATIONS_PER_TASK = 10_000


def _with_cartesian_coordinates(locations: DataFrame) -> DataFrame:
    lat, lon = map(radians, _COORDINATE_COLUMNS)
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return locations.withColumns(
        {axis: (coord + 1) * EARTH_RADIUS_M for axis, coord in zip(_AXES, unit_vector)}
    )


def _cube_index(coordinate: Column) -> Column:
    return floor(coordinate / F.pow(2, "level"))


def _with_cubes_per_level(locations: DataFrame) -> DataFrame:
    levels = locations.withColumn("level", explode(sequence(lit(1), lit(_TOP_LEVEL))))
    return levels.withColumns(
        {f"cube_{axis}": _cube_index(col(axis)) for axis in _AXES}
    )


def _cubes_to_search(locations: DataFrame, k: int) -> DataFrame:
    """Return the radius (``reach``) and up to 27 cubes covering each location's ``k`` nearest points."""
    indexed = _with_cubes_per_level(locations)
    bounding_box = [
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in _AXES
        for agg in ("min", "max")
    ]
    max_offsets = (
        expr(f"greatest({axis} - min_{axis}, max_{axis} - {axis})") for axis in _AXES
    )
    max_distance = sqrt(sum(offset**2 for offset in max_offsets))
    eligible_cubes = (
        indexed.groupBy(*_CUBE_KEYS)
        .agg(F.sum(size("ids")).alias("points"), *bounding_box)
        .filter((col("points") >= k) | (col("level") == _TOP_LEVEL))
    )
    searches = (
        splittable_join(indexed.drop("ids"), eligible_cubes.hint("merge"), _CUBE_KEYS)
        .groupBy(*_COORDINATE_COLUMNS, *_AXES)
        .agg((F.min(max_distance) + _MARGIN_M).alias("reach"))
        .withColumn("level", least(ceil(log2("reach")), lit(_TOP_LEVEL)).cast("int"))
    )
    for axis in _AXES:
        bounds = (_cube_index(col(axis) + sign * col("reach")) for sign in (-1, 1))
        searches = searches.withColumn(f"cube_{axis}", explode(sequence(*bounds)))
    return searches.select(*_COORDINATE_COLUMNS, "reach", *_CUBE_KEYS)


def _haversine_metres() -> Column:
    lat = radians("latitude")
    other_lat = radians("other.latitude")
    delta_lon = radians(col("other.longitude") - col("longitude"))
    lon_term = cos(lat) * cos(other_lat) * sin(delta_lon / 2) ** 2
    haversine = sin((other_lat - lat) / 2) ** 2 + lon_term
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def find_nearest_neighbours(points: DataFrame, count: int) -> DataFrame:
    """Find the ``count`` nearest neighbours of each ``(id, latitude, longitude)`` point.

    Returns ``(id, position, other_id, metres)``. Distances are compared in whole metres, with ties
    broken by the smallest id. Points at the same location share one search, and only the first few
    of them by id are candidate neighbours.
    """
    # Search for one extra neighbour, since each point also matches itself.
    k = count + 1
    top_points = top_per_group(points, _COORDINATE_COLUMNS, ["id"], k)
    locations = scratch.materialize(
        _with_cartesian_coordinates(
            top_points.groupBy(*_COORDINATE_COLUMNS).agg(
                collect_list("id").alias("ids")
            )
        )
    )
    cores = locations.sparkSession.sparkContext.defaultParallelism
    locations = locations.repartition(
        max(cores, locations.count() // _LOCATIONS_PER_TASK), *_COORDINATE_COLUMNS
    )
    grid_index = _with_cubes_per_level(locations).select(
        *_CUBE_KEYS, struct(*_COORDINATE_COLUMNS, "ids").alias("other")
    )
    chord_length = 2 * EARTH_RADIUS_M * sin(col("metres") / (2 * EARTH_RADIUS_M))
    candidates = (
        splittable_join(
            _cubes_to_search(locations, k), grid_index.hint("merge"), _CUBE_KEYS
        )
        .withColumn("metres", _haversine_metres())
        .filter(chord_length <= col("reach"))
        .select(*_COORDINATE_COLUMNS, "metres", explode("other.ids").alias("other_id"))
    )
    order = [F.round("metres"), "other_id"]
    nearest = top_per_group(candidates, _COORDINATE_COLUMNS, order, k).drop("position")
    neighbours = skew_join(points, nearest, _COORDINATE_COLUMNS).filter(
        "id != other_id"
    )
    ranked = top_per_group(neighbours, ["id"], order, count)
    return ranked.select("id", "position", "other_id", "metres")
