"""Compute song embeddings from session co-occurrence.

Each session is initialised with a pseudo-random vector. Song and session vectors are then updated
alternately to the normalised mean of their neighbours. This is power iteration on the bipartite
song-session graph, so songs played in similar sessions get similar embeddings. Names are not used
as features, and the vectors are never collected to a single node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, xxhash64

from playmart import scratch
from playmart.operators.joins import skew_join
from playmart.plans.plays import SESSION_KEY, select_plays, plays
from playmart.plans.star import SONG_MATCH_KEY


def _normalized_centroids(
    df: DataFrame, key: str, dim_cols: Sequence[str]
) -> DataFrame:
    """Sum the vectors for each key and L2-normalise the result. Each dimension is a column."""
    sums = df.groupBy(key).agg(*(F.sum(dim).alias(dim) for dim in dim_cols))
    with_norm = sums.withColumn(
        "norm", expr(f"sqrt({' + '.join(f'{c} * {c}' for c in dim_cols)})")
    )
    # If the vectors sum to zero, use equal components so the result still has unit length.
    fallback = len(dim_cols) ** -0.5
    normalized_exprs = (
        f"float(if(norm > 0, {dim} / norm, {fallback!r}D)) AS {dim}" for dim in dim_cols
    )
    return with_norm.selectExpr(key, *normalized_exprs)


def song_vectors(
    events: DataFrame,
    dimensions: int = 32,
    min_plays: int = 5,
    smoothing_steps: int = 1,
) -> DataFrame:
    """Embed songs with at least ``min_plays`` plays as unit vectors for dot-product similarity."""
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    song_key = xxhash64(*SONG_MATCH_KEY).alias("song_key")
    edges = scratch.materialize(
        select_plays(events)
        .select(song_key, xxhash64(*SESSION_KEY).alias("session_key"))
        .distinct()
    )

    def propagate(vectors: DataFrame, src_key: str, dst_key: str) -> DataFrame:
        return _normalized_centroids(
            skew_join(edges, vectors, [src_key], "left"), dst_key, dim_cols
        )

    init_exprs = (
        f"xxhash64(session_key, '{dim}') / pow(2, 63) AS {dim}" for dim in dim_cols
    )
    vectors = _normalized_centroids(
        edges.selectExpr("song_key", *init_exprs), "song_key", dim_cols
    )
    for _ in range(smoothing_steps):
        session_vectors = propagate(vectors, "song_key", "session_key")
        vectors = propagate(session_vectors, "session_key", "song_key")

    play_counts = plays(events).groupBy(*SONG_MATCH_KEY).agg(count("*").alias("plays"))
    return (
        play_counts.filter(col("plays") >= min_plays)
        .select("*", song_key)
        .join(vectors.select("song_key", array(*dim_cols).alias("vector")), "song_key")
        .drop("song_key")
    )
