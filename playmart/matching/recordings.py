"""Link catalogue records and log spellings that refer to the same recording.

Variants with similar names form candidate pairs, which are scored by an unsupervised Fellegi-Sunter
model fitted by the method of moments. True matches agree on duration about as often as a play
agrees with its own catalogue record, while non-matches agree only by chance. The duration agreement
rate of each comparison pattern therefore gives an estimate of its proportion of true matches.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    rint,
    struct,
    when,
)

from playmart import scratch
from playmart.concurrency import run_concurrently
from playmart.functions.aggregates import first_by, total
from playmart.matching import variants
from playmart.matching.variants import DURATION_TOLERANCE_SECONDS
from playmart.operators.components import connected_components
from playmart.operators.joins import skew_join
from playmart.operators.ranking import greatest_per_group
from playmart.operators.typos import edit_distance_join

_SHORT_NAME_LENGTH = 12
# Columns that define a candidate pair's comparison pattern. There are at most 48 combinations.
_COMPARISON_COLUMNS = ["differs_in", "distance", "short", "same_digits", "listed_sides"]


class AgreementRates(NamedTuple):
    """Duration agreement rates for matches (m-probability) and non-matches (u-probability)."""

    if_same: float
    by_chance: float


def _durations_agree(left_col: str, right_col: str) -> Column:
    return F.abs(col(left_col) - col(right_col)) <= DURATION_TOLERANCE_SECONDS


def _estimate_agreement_rates(named: DataFrame) -> AgreementRates:
    """Estimate m from each name's catalogue and log durations, and u from duration bin sizes."""
    agrees = _durations_agree("listed_seconds", "played_seconds")
    bins = named.groupBy(rint(col("seconds") / (2 * DURATION_TOLERANCE_SECONDS))).agg(
        count("seconds").cast("double").alias("size"),
        count_if(agrees).alias("agreeing"),
        count(agrees).alias("compared"),
    )
    bin_size = col("size")
    num_agreeing, num_compared, num_durations, same_bin_pairs = bins.agg(
        total("agreeing"),
        total("compared"),
        total(bin_size),
        total(bin_size * (bin_size - 1)),
    ).first()
    # The smoothing constants are weak priors that only matter for very small samples.
    return AgreementRates(
        if_same=(num_agreeing + 9) / (num_compared + 10),
        by_chance=(same_bin_pairs + 1) / (num_durations * (num_durations - 1) + 50),
    )


def _generate_candidate_pairs(named: DataFrame) -> DataFrame:
    """Pair each variant with better-supported variants by a fuzzy match on title or artist."""
    left = named.selectExpr(
        "stack(2, 'title', lead, work, 'artist', work, lead) AS (differs_in, common, name)",
        "struct(listed, weight, variant, seconds) AS side",
    )
    right = left.withColumnsRenamed({"name": "other_name", "side": "other"})
    left_digits, right_digits = (
        regexp_replace(name, "[^0-9]", "") for name in ("name", "other_name")
    )
    listed_sides = col("side.listed").cast("int") + col("other.listed").cast("int")
    return (
        edit_distance_join(left, right, ["differs_in", "common"], "name", "other_name")
        .filter("side < other")
        .select(
            col("side.variant").alias("first"),
            col("other.variant").alias("second"),
            "differs_in",
            "distance",
            (length("other_name") < _SHORT_NAME_LENGTH).alias("short"),
            (left_digits == right_digits).alias("same_digits"),
            listed_sides.alias("listed_sides"),
            _durations_agree("side.seconds", "other.seconds").alias("agrees"),
        )
        .distinct()
    )


def _with_match_probability(candidates: DataFrame, rates: AgreementRates) -> DataFrame:
    """Estimate a prior per comparison pattern and update it with each pair's duration agreement."""
    m_prob, u_prob = rates
    num_agreeing = count_if("agrees")
    num_compared = count("agrees")
    true_matches = (num_agreeing - u_prob * num_compared) / max(m_prob - u_prob, 0.01)
    prior = (greatest(lit(0), least(true_matches, num_compared)) + 0.5) / (
        num_compared + 2
    )
    patterns = candidates.groupBy(*_COMPARISON_COLUMNS).agg(
        (prior / (1 - prior)).alias("prior_odds")
    )

    likelihood_ratio = (
        when(isnull("agrees"), 1.0)
        .when(col("agrees"), m_prob / u_prob)
        .otherwise((1 - m_prob) / (1 - u_prob))
    )
    odds = col("prior_odds") * likelihood_ratio
    return candidates.join(broadcast(patterns), _COMPARISON_COLUMNS).withColumn(
        "probability", odds / (odds + 1)
    )


def _links_by_name(mentions: DataFrame, min_probability: float) -> DataFrame:
    """Keep only each variant's most probable link, so an ambiguous name cannot merge recordings."""
    variant_stats = scratch.materialize(
        variants.summarize_mentions(mentions, "variant")
    )
    candidates, rates = run_concurrently(
        variant_stats.sparkSession,
        lambda: scratch.materialize(_generate_candidate_pairs(variant_stats)),
        partial(_estimate_agreement_rates, variants.summarize_mentions(mentions)),
    )
    matches = _with_match_probability(candidates, rates).filter(
        col("probability") >= min_probability
    )
    return greatest_per_group(matches, ["first"], ["probability", "second"])


def _links_by_song_id(mentions: DataFrame) -> DataFrame:
    song_variants = mentions.filter("song_id IS NOT NULL").selectExpr(
        "song_id", "variant AS first"
    )
    representatives = song_variants.groupBy("song_id").agg(
        F.min("first").alias("second")
    )
    return (
        skew_join(song_variants, representatives, ["song_id"])
        .filter("first != second")
        .drop("song_id")
    )


def _with_components(mentions: DataFrame, links: DataFrame) -> DataFrame:
    probabilities = links.groupBy(col("first").alias("node")).agg(
        F.max("probability").alias("link_probability")
    )
    components = connected_components(links.select("first", "second"))
    linked = components.join(probabilities, "node", "left").withColumnRenamed(
        "node", "variant"
    )
    joined = skew_join(mentions, scratch.materialize(linked), ["variant"], "left")
    return joined.withColumn("component", coalesce("component", "variant"))


def link_recordings(
    events: DataFrame, catalogue: DataFrame, min_probability: float = 0.8
) -> DataFrame:
    """Assign a recording to each catalogue record and log spelling that has an artist and title.

    ``recording_id`` is the song id of the recording's canonical catalogue record, or
    ``unlisted-<hash>`` if it appears only in the log. The canonical record or spelling also
    supplies the recording's artist and title. ``link_probability`` is set only for fuzzy matches.
    """
    mentions = scratch.materialize(variants.build_mentions(events, catalogue))
    links = _links_by_name(mentions, min_probability).unionByName(
        _links_by_song_id(mentions), allowMissingColumns=True
    )
    clustered = _with_components(mentions, scratch.materialize(links))
    # Prefer catalogue records, then no fuzzy link, then the shortest name, then the most frequent.
    canonical = first_by(
        struct("song_id", "artist", "song", "variant"),
        isnull("song_id"),
        "link_probability",
        length("artist") + length("song"),
        -col("source_rows"),
    )
    recordings = clustered.groupBy("component").agg(canonical.alias("best"))
    return skew_join(clustered, recordings, ["component"]).selectExpr(
        "if(song_id IS NULL, 'log', 'catalogue') AS source",
        "artist",
        "song AS title",
        "song_id",
        "source_rows",
        "coalesce(best.song_id, concat('unlisted-', best.variant)) AS recording_id",
        "best.artist AS recording_artist",
        "best.song AS recording_title",
        "link_probability",
    )
