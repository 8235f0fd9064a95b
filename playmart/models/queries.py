"""Entry points for the model jobs. Each model is trained on a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.models import (
    artist_flow,
    embeddings,
    forecast,
    lapse,
    recommendations,
    segments,
)
from playmart.sources.snapshot import Snapshot


def artist_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank artists by PageRank over artist-to-artist listening transitions."""
    return artist_flow.flow_rank(Snapshot(spark, folder).events)


def recommend_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten new artists per listener, holding out the last two weeks from training."""
    return recommendations.recommend(Snapshot(spark, folder).events, held_out_days=14)


def predict_listener_lapse(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each listener's probability of having no plays for four weeks."""
    return lapse.lapse_scores(Snapshot(spark, folder).events)


def listener_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster listeners into five segments by the time of day they listen."""
    return segments.listening_time_segments(Snapshot(spark, folder).events)


def forecast_hourly_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast one week of hourly play counts from the preceding history."""
    return forecast.hourly_forecast(Snapshot(spark, folder).events)


def song_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute song embeddings for song radio and similarity search."""
    return embeddings.song_vectors(Snapshot(spark, folder).events)
