"""Weighted PageRank by power iteration on DataFrames."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
)

from playmart import scratch
from playmart.operators.joins import skew_join
from playmart.session import clone_session

_MOVES_PER_ROW = 50_000
_TRANSITIONS_PER_TASK = 5_000_000
_ITERATIONS_PER_CHECK = 8
_MAX_CHECKS = 100

_log = logging.getLogger(__name__)


class _GraphStats(NamedTuple):
    """Graph statistics. A node's initial score (``guess``) is based on its incoming weight."""

    nodes: int
    edges: int
    most_exits: int
    all_guesses: int
    guesses_with_exit: int

    @classmethod
    def of(cls, indexed_nodes: DataFrame) -> _GraphStats:
        stats = indexed_nodes.selectExpr(
            "count(*) AS nodes",
            "sum(exits) AS edges",
            "max(exits) AS most_exits",
            "sum(guess) AS all_guesses",
            "sum(if(exits > 0, guess, 0)) AS guesses_with_exit",
        )
        return cls(**stats.first().asDict())

    @property
    def has_hub(self) -> bool:
        return self.most_exits > _MOVES_PER_ROW


def _index_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with its weights, its out-degree and a numeric id used as the shuffle key."""
    endpoints = edges.selectExpr("stack(2, target, weight, 0L, source, 0L, weight)")
    return (
        endpoints.union(nodes.selectExpr("node", "0L", "0L"))
        .toDF("node", "arriving", "leaving")
        .groupBy("node")
        .agg(
            F.sum("arriving").alias("in_weight"),
            F.sum("leaving").alias("out_weight"),
            count_if(col("leaving") > 0).alias("exits"),
            (F.sum("arriving") + 1).alias("guess"),
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _build_transition_lists(indexed_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Build adjacency lists of bounded length with each node's transition probabilities.

    Every node also gets a self-loop with probability 0, which keeps nodes without incoming edges in
    each iteration's result without an outer join.
    """
    sources = indexed_nodes.selectExpr("node AS source", "id", "out_weight", "exits")
    targets = indexed_nodes.selectExpr("node AS target", "id AS target_id")
    transitions = skew_join(
        skew_join(edges, sources, ["source"]), targets, ["target"]
    ).selectExpr(
        "id",
        f"pmod(hash(target_id), ceil(exits / {_MOVES_PER_ROW})) AS part",
        "target_id",
        "weight / out_weight AS chance",
        "0L AS guess",
    )
    return (
        transitions.union(indexed_nodes.selectExpr("id", "0", "id", "0D", "guess"))
        .groupBy("id", "part")
        .agg(
            collect_list(struct("target_id", "chance")).alias("moves"),
            F.sum("guess").alias("guess"),
        )
        .drop("part")
    )


def _create_iteration_session(spark: SparkSession, graph: _GraphStats) -> SparkSession:
    """Create a session in which all iterations share one query plan and one generated class.

    Iterations have the same shape and a known size, so adaptive query execution is enabled only
    when a hub node has to be split across tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    num_transitions = graph.nodes + graph.edges
    num_partitions = 1 + max(
        num_transitions // _TRANSITIONS_PER_TASK,
        min(num_transitions // _MOVES_PER_ROW, cores - 1),
    )
    return clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.enabled": graph.has_hub,
            "spark.sql.codegen.useIdInClassName": False,
        },
    )


def _run_power_iterations(
    lists: DataFrame,
    scores: DataFrame,
    damping: float,
    teleport_score: float,
    has_hub: bool,
) -> DataFrame:
    """Run several iterations as one query and return the scores with their ``previous`` values."""
    # Without a hub, the join reuses the scores' partitioning from the previous iteration. With one,
    # a derived join key forces separate shuffles, so Spark can split the skewed partitions.
    join_condition = "lists.id = scores.id" + (
        " AND hash(lists.id) = hash(scores.id)" if has_hub else ""
    )
    query = "{scores}"
    for _ in range(_ITERATIONS_PER_CHECK):
        query = f"""(
            SELECT /*+ MERGE(lists) */ target_id AS id,
                   {damping!r}D * sum(scores.score * chance) + {teleport_score!r}D AS score,
                   max(scores.score) FILTER (WHERE chance = 0) AS previous
            FROM {{lists}} AS lists JOIN {query} AS scores ON {join_condition}
            LATERAL VIEW inline(moves) AS target_id, chance
            GROUP BY target_id)"""
    return lists.sparkSession.sql(query, lists=lists, scores=scores)


def _iterate_until_converged(
    lists: DataFrame, graph: _GraphStats, damping: float, tolerance: float
) -> DataFrame:
    """Run power iterations until the scores converge. Returns ``(id, score)``.

    Probability mass that does not follow an edge is redistributed by teleportation. That mass
    depends on the scores of dangling nodes, so it is held fixed during each batch of iterations,
    which saves a job per iteration, and is recomputed afterwards.
    """
    initial_score = col("guess") / graph.all_guesses
    scores = lists.filter("guess > 0").select("id", initial_score.alias("score"))
    follow_prob = damping * graph.guesses_with_exit / graph.all_guesses
    for check in range(1, _MAX_CHECKS + 1):
        teleport_mass = 1 - follow_prob
        query = _run_power_iterations(
            lists, scores, damping, teleport_mass / graph.nodes, graph.has_hub
        )
        new_scores = scratch.materialize(query)
        total, previous_total, delta = new_scores.selectExpr(
            "sum(score)", "sum(previous)", "sum(abs(score - previous))"
        ).first()
        follow_prob = (total - teleport_mass) / previous_total
        error = (delta + abs(total * (1 - follow_prob) - teleport_mass)) / total
        _log.info(
            "PageRank: error %.1e after %d steps", error, check * _ITERATIONS_PER_CHECK
        )
        scores = new_scores.select("id", (col("score") / total).alias("score"))
        if error < tolerance:
            return scores
    raise RuntimeError(f"PageRank has not converged to {tolerance}")


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank for ``nodes (node)`` over ``edges (source, target, weight)``.

    The random walk follows an edge with probability ``damping``; otherwise, or at a dangling node,
    it teleports to a random node. Returns ``(node, in_weight, out_weight, score)``, where the
    scores sum to 1 and one more iteration would change them by less than ``tolerance`` in L1 norm.
    Both inputs are read several times.
    """
    indexed_nodes = scratch.materialize(_index_nodes(nodes, edges))
    graph = _GraphStats.of(indexed_nodes)
    if graph.nodes:
        session = _create_iteration_session(edges.sparkSession, graph)
        lists = scratch.materialize(
            _build_transition_lists(indexed_nodes, edges), session
        )
        scores = _iterate_until_converged(lists, graph, damping, tolerance)
        scored = indexed_nodes.join(
            scratch.materialize(scores, edges.sparkSession), "id"
        )
    else:
        scored = indexed_nodes.withColumn("score", lit(0.0))
    return scored.select("node", "in_weight", "out_weight", "score")
