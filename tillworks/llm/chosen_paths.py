"""Set similarity candidate generation using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples positions of the MinHash signature and routes each of its sets to one child
per sampled position, keyed by the set's token at that position. With ``1 / threshold`` positions on
average, a similar pair collides in one child on average while dissimilar pairs are separated. Nodes
are split until they are small enough for all-pairs signature comparison, and enough independent
trees are built to reach a target recall. A node that is still oversized at the maximum depth is a
cluster of near-duplicates, and is emitted as a single group with one row per member.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tillworks.llm.shingles import SIGNATURE_SIZE, read_signatures, mix64
from tillworks.llm.tasks import Batches, map_batches, split_batches
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import ScratchFolder

# The depths at which node sizes are counted. Levels in between are traversed without a shuffle.
COUNTED_DEPTHS = (4, 8)
# The signature filter's false-negative rate for a pair exactly at the threshold.
SIGNATURE_MISS_RATE = 1e-5


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized to reach the target ``recall`` for pairs exactly at the ``threshold``.

    The target applies at the maximum depth. Pairs that are more similar, or that reach a leaf
    earlier, have a much lower false-negative rate.
    """

    threshold: float = 0.8
    recall: float = 0.998
    leaf_size: int = 256
    seed: int = 0

    @cached_property
    def n_trees(self) -> int:
        agreement = np.arange(SIGNATURE_SIZE + 1) / SIGNATURE_SIZE
        min_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_miss = np.zeros(len(agreement))
        for _ in range(COUNTED_DEPTHS[-1]):
            p_child_miss = 1 - agreement + agreement * p_miss
            p_miss = p_child_miss**min_children * (
                1 - p_extra_child + p_extra_child * p_child_miss
            )
        return next(
            n for n in count(1) if self._agreements @ p_miss**n <= 1 - self.recall
        )

    @cached_property
    def min_agreement(self) -> int:
        return int(np.searchsorted(np.cumsum(self._agreements), SIGNATURE_MISS_RATE))

    @cached_property
    def _agreements(self) -> np.ndarray:
        """The binomial PMF of the number of matching positions for a pair at the threshold."""
        n, p = SIGNATURE_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def may_be_similar(
        self, signature: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        return (candidates == signature).sum(axis=1) >= self.min_agreement

    def children(
        self, nodes: np.ndarray, set_indices: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (node, set index) pairs into the pairs at the next tree level."""
        n_selected = (1 / self.threshold + mix64(nodes) / 2**64).astype(np.int64)
        parent = np.repeat(np.arange(len(nodes)), n_selected)
        branch = np.cumsum(n_selected)[parent] - np.arange(len(parent))
        branch_hashes = mix64(nodes[parent] + branch.astype(np.uint64))
        tokens = signatures[set_indices[parent], branch_hashes % SIGNATURE_SIZE]
        return mix64(branch_hashes + tokens), set_indices[parent]


def find_candidate_groups(
    sets: DataFrame, forest: ChosenPathForest, scratch: ScratchFolder
) -> DataFrame:
    """Return candidate ``group``, ``size`` and ``doc_id`` rows for sets with a ``signature``.

    A group found by multiple trees may appear more than once.
    """
    roots = array(*(xxhash64(lit(forest.seed), lit(n)) for n in range(forest.n_trees)))
    frontier = sets.withColumn("nodes", roots)
    leaves = []
    for depth, next_depth in pairwise((0, *COUNTED_DEPTHS)):
        paths = _descend(frontier, forest, next_depth - depth)
        group_sizes = (
            paths.groupBy("group")
            .agg(F.count("*").alias("size"))
            .filter(col("size") > 1)
        )
        is_large = col("size") > forest.leaf_size
        members, metrics = scratch.keep_measured(
            lookup(paths, group_sizes, ["group"]), n_large=count_if(is_large)
        )
        leaves.append(members.filter(~is_large))
        large_groups = members.filter(is_large)
        if not metrics["n_large"]:
            break
        if next_depth < COUNTED_DEPTHS[-1]:
            nodes_by_doc = large_groups.groupBy("doc_id").agg(
                collect_list("group").alias("nodes")
            )
            frontier = scratch.keep(sets.join(nodes_by_doc, "doc_id"))
    return _compare_leaves(union_all(leaves), sets, forest).unionByName(large_groups)


def find_local_components(
    n_items: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each item with the smallest index in its connected component.

    ``is_adjacent(index, candidates)`` is evaluated for all pairs except those already known to be
    connected, so a group of duplicates costs one comparison per member.
    """
    roots = np.arange(n_items)
    unvisited = np.arange(n_items)
    while len(unvisited) > 1:
        root = unvisited[0]
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            adjacent_mask = is_adjacent(frontier.pop(), unvisited)
            if adjacent_mask.any():
                roots[unvisited[adjacent_mask]] = root
                frontier.extend(unvisited[adjacent_mask])
                unvisited = unvisited[~adjacent_mask]
    return roots


def _descend(frontier: DataFrame, forest: ChosenPathForest, n_levels: int) -> DataFrame:
    """Return, as ``group``, the nodes each ``doc_id`` reaches ``n_levels`` below its ``nodes``."""

    def descend(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "signature"):
            nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
            set_indices = np.repeat(
                np.arange(len(batch)), batch["nodes"].value_lengths()
            )
            for _ in range(n_levels):
                nodes, set_indices = forest.children(
                    nodes, set_indices, read_signatures(batch["signature"])
                )
            yield [nodes.view(np.int64), batch["doc_id"].take(set_indices)]

    input_df = frontier.select("doc_id", "signature", "nodes")
    return map_batches(input_df, descend, "group bigint, doc_id bigint")


def _compare_leaves(
    leaves: DataFrame, sets: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Split each distinct leaf into connected components by signature similarity."""

    def split_leaf(doc_ids: np.ndarray, signatures: np.ndarray) -> Iterator[tuple]:
        roots = find_local_components(
            len(doc_ids),
            lambda i, others: forest.may_be_similar(signatures[i], signatures[others]),
        )
        for root in np.flatnonzero(np.bincount(roots) > 1):
            members = np.sort(doc_ids[roots == root])
            group_id = xxhash.xxh3_64_intdigest(members) >> 1
            yield from ((group_id, doc_id, len(members)) for doc_id in members.tolist())

    def compare_signatures(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            doc_ids, signatures = batch["members"].flatten().flatten()
            doc_ids, signatures = doc_ids.to_numpy(), read_signatures(signatures)
            spans = pairwise(batch["members"].offsets.to_pylist())
            rows = {
                row
                for a, b in spans
                for row in split_leaf(doc_ids[a:b], signatures[a:b])
            }
            yield np.array(list(rows), np.int64).reshape(-1, 3).T

    ids_by_leaf = leaves.groupBy("group").agg(
        sort_array(collect_list("doc_id")).alias("ids")
    )
    distinct_leaves = ids_by_leaf.groupBy("ids").agg(F.min("group").alias("group"))
    with_signatures = distinct_leaves.select(
        "group", explode("ids").alias("doc_id")
    ).join(sets, "doc_id")
    members = collect_list(struct("doc_id", "signature")).alias("members")
    nodes = with_signatures.groupBy("group").agg(members)
    return map_batches(
        nodes, compare_signatures, "group bigint, doc_id bigint, size bigint"
    )
