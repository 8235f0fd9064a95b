"""Predict listener churn."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    every,
    expr,
    isnotnull,
    lit,
    log1p,
    some,
    when,
)

from playmart import scratch
from playmart.functions.basics import integer_divide
from playmart.functions.times import DAY_MS
from playmart.models.fitting import MAX_ITERATIONS, require_convergence
from playmart.plans.plays import get_latest_play_ts, select_plays

_TEST_SPLIT_MODULUS = 5

# Aggregates over a user's active days; ``age`` is the number of days before the cutoff.
_FEATURES = {
    "days_since_last_play": "min(age)",
    "days_since_first_play": "max(age)",
    "active_days": "count(age)",
    "active_days_last_week": "count_if(age < 7)",
    "active_days_last_4_weeks": "count_if(age < 28)",
    "plays_per_active_day": "avg(if(age IS NULL, NULL, plays))",
    "silence_in_usual_gaps": "min(age) * count(age) / (max(age) - min(age) + 7)",
}


def _build_labelled_examples(events: DataFrame, cutoff: int) -> DataFrame:
    """Build user features from plays up to the cutoff; label users with no later plays lapsed."""
    age = when(col("ts") <= cutoff, integer_divide(cutoff - col("ts"), DAY_MS))
    features = array(*(log1p(expr(feature)) for feature in _FEATURES.values()))
    return (
        select_plays(events)
        .groupBy("userid", age.alias("age"))
        .agg(count_distinct("ts").alias("plays"))
        .groupBy("userid")
        .agg(
            features.alias("features"),
            every(isnotnull("age")).alias("lapsed"),
            some(isnotnull("age")).alias("known"),
        )
        .filter("known")
        .withColumn(
            "split",
            when(col("userid") % _TEST_SPLIT_MODULUS == 0, "test").otherwise("train"),
        )
    )


def lapse_scores(events: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Predict each listener's probability of having no plays in the log's last ``horizon_days``.

    A logistic regression is fitted on the 'train' split, using features from earlier plays only.
    Every fifth user is held out for testing. ``lapsed`` is the ground-truth label.
    """
    cutoff = get_latest_play_ts(events) - horizon_days * DAY_MS
    examples = scratch.materialize(
        _build_labelled_examples(events, cutoff)
    ).withColumns(
        {"features": array_to_vector("features"), "label": col("lapsed").cast("double")}
    )
    training = examples.filter("split = 'train'")
    user_count, lapsed_count = training.agg(count("*"), count_if("lapsed")).first()
    if 0 < lapsed_count < user_count:
        model = LogisticRegression(regParam=0.01, maxIter=MAX_ITERATIONS, tol=1e-4).fit(
            training
        )
        require_convergence("the logistic regression", model.summary.totalIterations)
        examples = model.transform(examples)
        score = vector_to_array("probability")[1]
    else:
        score = lit((lapsed_count + 1) / (user_count + 2))
    return examples.select("userid", "split", "lapsed", score.alias("lapse_score"))
