"""Connected components and PageRank over a DataFrame of ``src, dst`` edges.

Both iterate using only joins and partial aggregates, so a node's neighbours are never collected in
one task. Steps are checkpointed to shared storage, so losing an executor costs at most one step.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    when,
    xxhash64,
)

from tillworks.functions.columns import coalesce_zero
from tillworks.operators.joins import lookup, salted_join
from tillworks.sources.scratch import ScratchFolder

# PageRank checkpoints its scores and checks for convergence after this many iterations.
STEPS_PER_CHECK = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` label of each ``node`` that has an edge to another node.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours.
    Reseeding the hash each time shrinks even a worst-case chain by a constant fraction, so the
    number of iterations is logarithmic (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    scratch = ScratchFolder(edges.sparkSession)
    merges = []
    for step in count():
        endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias(
            "dst"
        )
        distinct_edges = (
            edges.filter(col("src") != col("dst")).select(*endpoints).distinct()
        )
        edges, metrics = scratch.keep_measured(distinct_edges, n_edges=F.count("*"))
        if metrics["n_edges"] == 0 and merges:
            break
        merges.append(_merge_targets(edges, step))
        edges = _relabel(edges, merges[-1])

    labels = merges.pop()
    for merge in reversed(merges):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = lookup(merge, final_labels, ["component"], "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-hash node among it and its neighbours."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("src") <= hash_node("dst"), col("src")).otherwise(
        col("dst")
    )
    candidates = edges.select(
        min_hash_node.alias("offer"), explode(array("src", "dst")).alias("node")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )


def _relabel(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their merge targets."""
    relabelled = edges
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        endpoint_targets = targets.withColumnRenamed("node", endpoint)
        joined = salted_join(
            relabelled, endpoint_targets, endpoint, by=other_endpoint, like=edges
        )
        relabelled = joined.select(other_endpoint, col("component").alias(endpoint))
    return relabelled


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank ``score`` and the degrees ``n_in`` and ``n_out`` of each ``node``.

    Degrees include duplicate edges. Dangling nodes teleport uniformly to all nodes. Intermediate
    scores are scaled so that teleportation contributes 1 to each node. At that scale, the range of
    one iteration's deltas bounds the relative error of every score, however small, and iteration
    stops once that error is within ``tolerance``.
    """
    scratch = ScratchFolder(edges.sparkSession)
    weighted_edges = scratch.keep(
        edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )
    degrees, graph_metrics = scratch.keep_measured(
        _degrees(weighted_edges),
        n_nodes=F.count("*"),
        n_dead_ends=count_if(col("n_out") == 0),
    )
    if graph_metrics["n_nodes"] == 0:
        return degrees.withColumn("score", lit(0.0))
    transitions = scratch.keep(_transition_weights(weighted_edges, degrees, damping))

    # Start from the steady-state score of a graph in which all nodes are identical.
    initial_score = 1 / (
        1 - damping + damping * graph_metrics["n_dead_ends"] / graph_metrics["n_nodes"]
    )
    scores = _run_power_iterations(
        transitions,
        degrees.select("node", lit(initial_score).alias("score")),
        STEPS_PER_CHECK,
    )
    # Error in short closed cycles decays slowest, at exactly the damping rate, so it can be removed
    # (Haveliwala et al., "Computing PageRank using power extrapolation", 2003).
    decay = damping**STEPS_PER_CHECK
    scores = scratch.keep(
        scores.withColumn("score", (col("score") - decay * initial_score) / (1 - decay))
    )

    delta = col("score") - col("previous")
    max_spread = tolerance / (1 + tolerance)
    spread = greatest(F.max(delta), lit(0)) - least(F.min(delta), lit(0))
    n_steps = STEPS_PER_CHECK
    while True:
        scores, metrics = scratch.keep_measured(
            _run_power_iterations(transitions, scores, n_steps),
            spread=spread,
            drift=avg(delta),
            total=F.sum("score"),
        )
        if metrics["spread"] <= max_spread:
            score = (col("score") / metrics["total"]).alias("score")
            return degrees.join(scores.select("node", score), "node")
        # A delta common to all scores is only a scaling error, so correct it by rescaling.
        scores = scores.withColumn("score", col("score") / (1 - metrics["drift"]))
        n_steps = min(
            STEPS_PER_CHECK,
            math.ceil(math.log(max_spread / metrics["spread"], damping)),
        )


def _degrees(weighted_edges: DataFrame) -> DataFrame:
    endpoints = weighted_edges.select(
        "weight", posexplode(array("dst", "src")).alias("is_src", "node")
    )
    weight, is_src = col("weight"), col("is_src")
    return endpoints.groupBy("node").agg(
        F.sum(weight * (1 - is_src)).alias("n_in"),
        F.sum(weight * is_src).alias("n_out"),
    )


def _transition_weights(
    weighted_edges: DataFrame, degrees: DataFrame, damping: float
) -> DataFrame:
    """Compute the fraction (``share``) of a node's score that propagates to each ``dst``.

    Every node also gets a self-loop with a null ``share``, so it is retained in each iteration.
    """
    out_edges = salted_join(
        weighted_edges.withColumnRenamed("src", "node"), degrees, "node", by="dst"
    )
    share = (damping * col("weight") / col("n_out")).alias("share")
    self_loops = degrees.select("node", col("node").alias("dst"))
    return out_edges.select("node", "dst", share).unionByName(
        self_loops, allowMissingColumns=True
    )


def _run_power_iterations(
    transitions: DataFrame, scores: DataFrame, n_steps: int
) -> DataFrame:
    """Run ``n_steps`` iterations and return each node's final ``score`` and ``previous`` score."""
    target = col("dst").alias("node")
    score = (1 + coalesce_zero(F.sum(col("score") * col("share")))).alias("score")
    previous = F.max(when(isnull("share"), col("score"))).alias("previous")
    for _ in range(n_steps):
        scores = (
            lookup(transitions, scores, ["node"]).groupBy(target).agg(score, previous)
        )
    return scores
