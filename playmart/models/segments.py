"""Segment listeners by the time of day they listen."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_if,
    get,
    pmod,
    sqrt,
)

from playmart import scratch
from playmart.concurrency import run_concurrently
from playmart.functions.aggregates import last_by
from playmart.functions.basics import integer_divide
from playmart.functions.times import DAY_MS
from playmart.models.fitting import k_means
from playmart.plans.plays import plays

_NUM_DAY_PARTS = 6
_SHARE_COLUMNS = [f"share_{part}" for part in range(_NUM_DAY_PARTS)]
_SEEDS = (1, 2, 3)

Centres = Sequence[Sequence[float]]


def day_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's play count and share of plays in each of the six UTC day parts."""
    day_part = integer_divide(pmod("ts", DAY_MS), DAY_MS // _NUM_DAY_PARTS)
    play_count = F.count("*")
    shares = (
        (count_if(day_part == i) / play_count).alias(name)
        for i, name in enumerate(_SHARE_COLUMNS)
    )
    return plays(events).groupBy("userid").agg(play_count.alias("plays"), *shares)


def _distances(centroids: Centres) -> Column:
    """Return an array of Euclidean distances from a profile to each centroid."""

    def distance_to(centroid: Sequence[float]) -> Column:
        return sqrt(
            sum(
                (col(name) - float(coord)) ** 2
                for name, coord in zip(_SHARE_COLUMNS, centroid)
            )
        )

    return array(*map(distance_to, centroids))


def _fit(profiles: DataFrame, count: int) -> Centres:
    """Fit k-means with several seeds and return the centroids of the lowest-cost model."""
    points = profiles.select(array_to_vector(array(*_SHARE_COLUMNS)).alias("features"))
    fit_tasks = (
        partial(k_means, points, count, seed, tolerance=5e-3) for seed in _SEEDS
    )
    models = run_concurrently(profiles.sparkSession, *fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _with_nearest_centre(profiles: DataFrame, centroids: Centres) -> DataFrame:
    """Add ``segment``, the index of the nearest centroid."""
    nearest = array_position("distances", array_min("distances")).cast("int") - 1
    return profiles.withColumn("distances", _distances(centroids)).withColumn(
        "segment", nearest
    )


def listening_time_segments(events: DataFrame, count: int = 5) -> DataFrame:
    """Return each listener's segment and the distance from their profile to its centroid."""
    profiles = scratch.materialize(day_profiles(events))
    distinct_profiles = profiles.select(*_SHARE_COLUMNS).distinct().take(count + 1)
    if not distinct_profiles:
        return profiles.selectExpr("userid", "plays", "0 AS segment", "0D AS distance")
    centroids = (
        sorted(distinct_profiles)
        if len(distinct_profiles) <= count
        else _fit(profiles, count)
    )

    while True:
        assignments = _with_nearest_centre(profiles, centroids)
        means = {
            row[0]: row[1:]
            for row in assignments.groupBy("segment").avg(*_SHARE_COLUMNS).collect()
        }
        centroids = [means[segment] for segment in sorted(means)]
        if len(centroids) == min(count, len(distinct_profiles)):
            distance = get(_distances(centroids), "segment")
            return assignments.select(
                "userid", "plays", "segment", distance.alias("distance")
            )
        # k-means can leave a cluster empty. Reseed it with the profile farthest from any centroid.
        farthest_profile = last_by(
            array(*_SHARE_COLUMNS), array_min(_distances(centroids))
        )
        centroids.append(profiles.agg(farthest_profile).first()[0])
