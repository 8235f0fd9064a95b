"""Reconcile conflicting artist records in the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from playmart import scratch
from playmart.functions.aggregates import first_by
from playmart.functions.numbers import parse_degrees
from playmart.operators.components import connected_components
from playmart.operators.joins import skew_join
from playmart.operators.nearest import find_nearest_neighbours


def one_row_per_artist(catalogue: DataFrame) -> DataFrame:
    """Deduplicate artists, keeping the most frequent name, location and coordinates of each.

    Each value is counted once per song, and ties go to the smallest value. All attributes are
    counted in one pass, along with a placeholder attribute on every song that gives the song count.
    """
    with_coordinates = catalogue.withColumns(
        {
            "latitude": parse_degrees(col("artist_latitude"), 90),
            "longitude": parse_degrees(col("artist_longitude"), 180),
        }
    )
    unpivoted = with_coordinates.selectExpr(
        "artist_id",
        "song_id",
        """stack(4, 'name', artist_name, NULL, NULL,
                    'location', artist_location, NULL, NULL,
                    'coordinates', NULL, latitude, longitude,
                    'song', NULL, NULL, NULL) AS (subject, text, north, east)""",
    ).filter("subject = 'song' OR text != '' OR north + east IS NOT NULL")
    value_counts = unpivoted.groupBy(
        "artist_id", "subject", "text", "north", "east"
    ).agg(count_distinct("song_id").alias("votes"))

    def get_most_frequent(attribute: str, value: Column | str) -> Column:
        return first_by(value, -col("votes"), where=col("subject") == attribute)

    coordinates = get_most_frequent("coordinates", struct("north", "east"))
    return value_counts.groupBy("artist_id").agg(
        get_most_frequent("name", "text").alias("name"),
        get_most_frequent("location", "text").alias("location"),
        coordinates["north"].alias("latitude"),
        coordinates["east"].alias("longitude"),
        get_most_frequent("song", "votes").alias("song_count"),
    )


def identity_groups(catalogue: DataFrame) -> DataFrame:
    """Group artist ids that are connected by shared names, directly or transitively."""
    name_ids = (
        catalogue.filter("artist_name != ''")
        .select("artist_name", "artist_id")
        .distinct()
    )
    # Link each id to the smallest id with the same name: one edge per id instead of one per pair.
    min_ids = name_ids.groupBy("artist_name").agg(F.min("artist_id").alias("first"))
    edges = skew_join(name_ids, min_ids, ["artist_name"]).selectExpr(
        "first", "artist_id AS second"
    )
    components = connected_components(
        scratch.materialize(edges.filter("first != second"))
    )

    artists = (
        catalogue.selectExpr("artist_id AS node", "0 AS names")
        .union(min_ids.selectExpr("first", "1"))
        .groupBy("node")
        .agg(F.sum("names").alias("names"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS artist_id", "names", "coalesce(component, node) AS component"
        )
    )
    groups = artists.groupBy("component").agg(
        F.min("artist_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("names").alias("group_names"),
    )
    return skew_join(artists, groups, ["component"]).drop("component", "names")


def nearest_artists(catalogue: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` geographically nearest artists for each artist with coordinates."""
    geolocated = one_row_per_artist(catalogue).filter("latitude IS NOT NULL")
    points = scratch.materialize(
        geolocated.selectExpr("artist_id AS id", "latitude", "longitude")
    )
    return find_nearest_neighbours(points, count).selectExpr(
        "id AS artist_id",
        "position",
        "other_id AS other_artist_id",
        "metres / 1000 AS distance_km",
    )
