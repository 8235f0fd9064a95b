"""Recommend artists using collaborative filtering.

ALS matrix factorisation of the full listening history produces user factors, which k-means groups
into taste clusters. Artists are ranked once per cluster, and each user gets their cluster's top
unplayed artists. This avoids both truncating the history and scoring every user-artist pair.
"""

from __future__ import annotations

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    sequence,
)

from playmart import scratch
from playmart.functions.times import DAY_MS
from playmart.models.fitting import k_means
from playmart.operators.joins import skew_join
from playmart.operators.ranking import with_global_row_number, top_per_group
from playmart.plans.plays import get_latest_play_ts, select_plays

# Pseudo-count of average listeners per cluster, smoothing small clusters towards global popularity.
_PRIOR_LISTENERS = 20
_RANKS_PER_ROW = 10_000


def _with_user_factors(users: DataFrame, history: DataFrame, tastes: int) -> DataFrame:
    """Add each user's ``taste`` cluster, based on their ALS factors.

    ALS requires 32-bit ids, so ids are hashed. The rare users whose hashes collide share a vector.
    """
    num_blocks = history.sparkSession.sparkContext.defaultParallelism
    ratings = history.selectExpr(
        "hash(userid) AS user", "hash(artist) AS item", "1F AS rating"
    )
    als = ALS(
        rank=8, maxIter=5, regParam=0.01, implicitPrefs=True, seed=1
    ).setNumBlocks(num_blocks)
    factors = scratch.materialize(als.fit(ratings).userFactors)
    unit_vectors = Normalizer(inputCol="vector", outputCol="features").transform(
        factors.select("id", array_to_vector("features").alias("vector"))
    )
    assignments = k_means(unit_vectors, tastes, seed=1, tolerance=0.05).transform(
        unit_vectors
    )
    return users.join(assignments, F.hash("userid") == col("id")).select(
        *users.columns, col("prediction").alias("taste")
    )


def _rank_artists(
    history: DataFrame, users: DataFrame, tastes: int, user_count: int
) -> DataFrame:
    """Rank all artists per cluster by descending score, numbering ``rank`` across all clusters."""
    cluster_listeners = [count_if(col("taste") == cluster) for cluster in range(tastes)]
    prior = count("*") * _PRIOR_LISTENERS / max(user_count, 1)
    scores = (
        skew_join(history, users, ["userid"])
        .groupBy("artist")
        .agg(
            array(*(-(listeners + prior) for listeners in cluster_listeners)).alias(
                "by_taste"
            )
        )
        .select("artist", posexplode("by_taste").alias("taste", "obscurity"))
    )
    ranked = with_global_row_number(scores, ["taste", "obscurity", "artist"], "rank")
    return ranked.select("rank", "artist", (-col("obscurity")).alias("score"))


def _top_ranks(users: DataFrame, artist_count: int, length: int) -> DataFrame:
    """Generate enough top ranks per user to leave ``length`` after excluding played artists."""
    first_rank = col("taste").cast("bigint") * artist_count
    last_rank = first_rank + least(col("known") + length, lit(artist_count)) - 1
    # Explode in two stages to bound the array size for users who have played nearly every artist.
    return (
        users.withColumn(
            "lowest", explode(sequence(first_rank, last_rank, lit(_RANKS_PER_ROW)))
        )
        .withColumn("highest", least(col("lowest") + _RANKS_PER_ROW - 1, last_rank))
        .select("userid", explode(sequence("lowest", "highest")).alias("rank"))
    )


def recommend(
    events: DataFrame, length: int = 10, held_out_days: int = 0, tastes: int = 16
) -> DataFrame:
    """Return the top ``length`` unplayed artists for each listener.

    The last ``held_out_days`` of plays are excluded so they can be used for evaluation.
    """
    cutoff = get_latest_play_ts(events) - held_out_days * DAY_MS
    training = select_plays(events).filter(col("ts") <= cutoff)
    history = scratch.materialize(training.select("userid", "artist").distinct())
    user_count, artist_count = history.agg(
        *map(count_distinct, history.columns)
    ).first()

    users = history.groupBy("userid").agg(count("*").alias("known"))
    if user_count:
        users = scratch.materialize(_with_user_factors(users, history, tastes))
    else:
        users = users.withColumn("taste", lit(0))
    rankings = _rank_artists(history, users, tastes, user_count)
    candidates = skew_join(_top_ranks(users, artist_count, length), rankings, ["rank"])
    unplayed = candidates.join(history, ["userid", "artist"], "left_anti")
    recommendations = top_per_group(unplayed, ["userid"], ["rank"], length)
    return recommendations.select("userid", "position", "artist", "score")
