"""Iterative graph operators. Steps are materialized to keep plans short and limit recomputation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.operators.joins import lookup
from reelbook.settings import SHUFFLE_PARTITIONS
from reelbook.workspace import (
    run_iterations,
    keep,
    materialize_with_count,
    materialize_with_metric,
)

# Number of joins per query plan. Joins in the same plan reuse one shuffle of their shared table.
_JUMPS_PER_STEP = 3
_RANK_STEPS_PER_CHECKPOINT = 5

# Virtual PageRank node that holds the score to be distributed evenly across all nodes.
_TELEPORT_NODE_ID = -1


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each chain to its terminal node, returning `source`, `end` and `hops`.

    `links` must have one `target` per `source`. A chain ends at the first node with no outgoing
    link. `end` and `hops` are null for sources on or leading into a cycle. Uses pointer jumping, so
    the number of iterations is logarithmic in the length of the longest chain.
    """
    unresolved = links.select("source", "target", F.lit(1).cast("long").alias("hops"))
    resolved = unresolved.limit(0)
    while True:
        successors = resolved.union(unresolved).toDF(
            "target", "next_target", "next_hops"
        )
        paths = unresolved
        for _ in range(_JUMPS_PER_STEP):
            paths = lookup(paths, successors, ["target"], "left").selectExpr(
                "source",
                "coalesce(next_target, target) as target",
                "hops + coalesce(next_hops, 0) as hops",
                "next_target is null as has_ended",
            )
        paths, should_continue = materialize_with_metric(
            paths, F.expr("max(has_ended) and not min(has_ended)")
        )
        resolved = resolved.union(paths.where("has_ended").drop("has_ended"))
        unresolved = paths.where("not has_ended").drop("has_ended")
        # Every unresolved acyclic chain contains a node that resolves in the next iteration. If an
        # iteration resolves nothing, all remaining chains must therefore lead into cycles.
        if not should_continue:
            chains = resolved.unionByName(
                unresolved.select("source"), allowMissingColumns=True
            )
            return chains.withColumnRenamed("target", "end")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`.

    `edges` is a two-column, undirected edge list. The smallest node of each component gets no row.
    Each iteration links every node to its minimum neighbour, if smaller than itself, and contracts
    the resulting trees to their roots. Every unfinished tree merges within two iterations, so the
    number of iterations is logarithmic.
    """
    edges, n_edges = _canonicalize_edges(edges)
    labels = edges.toDF("component", "node").limit(0)
    while n_edges:
        parents = edges.groupBy(F.col("high").alias("source")).agg(
            F.min("low").alias("target")
        )
        roots = resolve_chains(parents).select("source", "end")
        new_labels = roots.toDF("node", "component")
        labels = keep(
            _replace_with_root(labels, "component", roots).unionByName(new_labels)
        )
        edges, n_edges = _canonicalize_edges(
            _replace_with_root(_replace_with_root(edges, "low", roots), "high", roots)
        )
    return labels.select("node", "component")


def page_rank(
    nodes: DataFrame, links: DataFrame, n_iterations: int, damping: float
) -> DataFrame:
    """Return each `node` with `n_links_in`, `n_links_out` and PageRank `score` after `n_iterations`.

    `links` has `source`, `target` and the link count `n_links`. Scores start uniform and sum to 1.
    A dangling node (one with no outgoing links) distributes its score across all nodes.
    """
    endpoints = (
        nodes.select(
            "node", F.lit(0).alias("n_links_in"), F.lit(0).alias("n_links_out")
        )
        .union(links.select("target", "n_links", F.lit(0)))
        .union(links.select("source", F.lit(0), "n_links"))
    )
    degrees = endpoints.groupBy("node").sum().toDF(*endpoints.columns)
    indexed_nodes = keep(degrees.withColumn("id", F.monotonically_increasing_id()))
    n_nodes = max(indexed_nodes.count(), 1)
    weights = _build_transition_weights(indexed_nodes, links, n_nodes, damping)

    # The teleport node contributes to every node, so salt its rows to avoid skew.
    n_salts = F.when(
        F.col("id") == _TELEPORT_NODE_ID, SHUFFLE_PARTITIONS.of(nodes)
    ).otherwise(1)
    weights = weights.withColumn("lane", F.pmod(F.hash("to"), n_salts))
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))

    def propagate_ranks(n_steps: int, ranks: DataFrame) -> DataFrame:
        for _ in range(n_steps):
            contributions = lookup(
                weights, ranks.withColumn("lane", all_salts), ["id", "lane"]
            )
            ranks = contributions.groupBy(F.col("to").alias("id")).agg(
                F.expr("sum(held * share) as held")
            )
        return ranks

    initial_ranks = nodes.sparkSession.range(_TELEPORT_NODE_ID, 0, 1, 1).withColumn(
        "held", F.lit(1.0)
    )
    steps_left = range(n_iterations, 0, -_RANK_STEPS_PER_CHECKPOINT)
    ranks = run_iterations(
        initial_ranks,
        [
            partial(propagate_ranks, min(n, _RANK_STEPS_PER_CHECKPOINT))
            for n in steps_left
        ],
    )

    teleport_mass = (
        ranks.where(F.col("id") == _TELEPORT_NODE_ID).agg(F.sum("held")).scalar()
    )
    score = F.zeroifnull("held") + teleport_mass / n_nodes
    return indexed_nodes.join(ranks, "id", "left").select(
        *degrees.columns, score.alias("score")
    )


def _build_transition_weights(
    nodes: DataFrame, links: DataFrame, n_nodes: int, damping: float
) -> DataFrame:
    """Compute the transition probability `share` from node `id` to node `to`.

    Rank not transferred along a link goes to the teleport node, whose outgoing weights are the
    average over all nodes. An iteration is then one join and one sum, with no total to collect.
    """
    sources = nodes.select(F.col("node").alias("source"), "id", "n_links_out")
    targets = nodes.select(F.col("node").alias("target"), F.col("id").alias("to"))
    indexed_links = lookup(lookup(links, sources, ["source"]), targets, ["target"])
    link_weights = indexed_links.select(
        "id", "to", damping * F.col("n_links") / F.col("n_links_out")
    )
    teleport_prob = F.when(F.col("n_links_out") > 0, 1 - damping).otherwise(1.0)
    weights = link_weights.union(
        nodes.select("id", F.lit(_TELEPORT_NODE_ID), teleport_prob)
    ).toDF("id", "to", "share")
    mean_weights = weights.groupBy("to").agg((F.sum("share") / n_nodes).alias("share"))
    return keep(
        weights.unionByName(mean_weights.withColumn("id", F.lit(_TELEPORT_NODE_ID)))
    )


def _canonicalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = edges.select(F.least(*edges.columns), F.greatest(*edges.columns)).toDF(
        "low", "high"
    )
    return materialize_with_count(endpoints.where("low < high").distinct())


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup(df, roots.toDF(column, "root"), [column], "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")
