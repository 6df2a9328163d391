"""Connected components of a graph of small stars, computed in a few rounds of contraction.

In each iteration, every task contracts its own edges into local components. Only the edges between
components of different tasks remain, and they are repartitioned for the next iteration. The root of
each component is the node with the lowest hash, reseeded every iteration, so even a chain spread
across many tasks shrinks by a constant factor per iteration.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, min_by

from tillworks.llm.shingles import mix64
from tillworks.llm.tasks import Batches, map_batches
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import ScratchFolder


def merge_connected_labels(
    labels: DataFrame, edges: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Relabel rows with one ``label`` per connected component of the ``src, dst`` edges."""
    edges = scratch.keep(edges)
    for iteration in count():
        candidates = scratch.keep(_contract_edges(edges, iteration))
        chosen_root = min_by("root", "rank").alias("chosen")
        mapping, metrics = scratch.keep_measured(
            candidates.groupBy("label").agg(
                chosen_root, (F.min("root") < F.max("root")).alias("is_tie")
            ),
            n_ties=count_if("is_tie"),
        )
        joined = lookup(labels, mapping.drop("is_tie"), ["label"], "left")
        labels = joined.withColumn("label", coalesce("chosen", "label")).drop("chosen")
        if not metrics["n_ties"]:
            return labels
        conflicts = lookup(candidates, mapping.filter("is_tie"), ["label"]).filter(
            "root != chosen"
        )
        star_edges = conflicts.select(
            col("root").alias("src"), col("chosen").alias("dst")
        )
        edges = scratch.keep(
            star_edges.hint("rebalance", "dst").sortWithinPartitions("dst")
        )


def min_connected_nodes(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's component. ``edges`` has shape ``(2, n_edges)``."""
    roots = np.arange(n_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``label`` in a batch of edges with its local ``root`` and the root's ``rank``."""

    def contract_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            nodes = np.concatenate([batch["src"], batch["dst"]])
            ranks = mix64(mix64(nodes.view(np.uint64)) + seed).view(np.int64)
            ranks, first_indices, inverse = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            roots = min_connected_nodes(len(ranks), inverse.reshape(2, -1))
            yield [nodes[first_indices], nodes[first_indices][roots], ranks[roots]]

    return map_batches(
        edges, contract_batches, "label bigint, root bigint, rank bigint"
    )
