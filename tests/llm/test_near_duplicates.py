"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows
from tillworks.llm import near_duplicates, queries, shingles
from tillworks.llm.chosen_paths import COUNTED_DEPTHS, ChosenPathForest
from tillworks.llm.contraction import merge_connected_labels
from tillworks.sources.scratch import ScratchFolder


def reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {b" ".join(words[start : start + width]) for start in starts}


def brute_force_components(records, width):
    shingle_sets = {doc_id: reference_shingles(text, width) for doc_id, text in records}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        low, high = sorted((labels[left_id], labels[right_id]))
        if (
            low != high
            and left
            and 9 * len(left & right) >= 4 * (len(left) + len(right))
        ):
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in records
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("width", [1, 2, 5])
def test_hashed_shingle_overlap_matches_reference(width):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "A b",
        " a\tB ",
        "a b a b a b",
        "É é",
        "b a",
        "ab",
        prose(1),
        "",
    ]
    hashes, offsets = shingles.build_shingle_sets(pa.array(texts), width)
    hashed_sets = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    reference_sets = [reference_shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


def test_forest_recall_at_similarity_threshold():
    forest = ChosenPathForest(recall=0.95)
    n_pairs = 600
    elements = np.random.default_rng(0).integers(
        2**63, size=(n_pairs, 100), dtype=np.uint64
    )
    sets = np.hstack([elements[:, :90], elements[:, 10:]]).ravel()
    signatures = shingles.minhash_signatures(
        sets, np.arange(2 * n_pairs + 1) * 90, seed=0
    )
    nodes = np.tile(
        shingles.mix64(np.arange(forest.n_trees, dtype=np.uint64)), 2 * n_pairs
    )
    members = np.repeat(np.arange(2 * n_pairs), forest.n_trees)
    for _ in range(COUNTED_DEPTHS[-1]):
        nodes, members = forest.children(nodes, members, signatures)
    collision_mask = np.isin(nodes, nodes[members % 2 == 0]) & (members % 2 == 1)
    assert len(set(members[collision_mask])) >= 0.9 * n_pairs


def test_handles_edge_cases_transitive_matches_and_threshold_pairs(spark):
    words = [f"w{i}" for i in range(200)]
    records = [*enumerate(EDGE_CASE_TEXTS * 2), (20, "ONE"), (20, "ONE")]
    # Adjacent documents have a Jaccard similarity of exactly 80/100, except the last pair (79/101).
    records += [(40 - start, " ".join(words[start:][:91])) for start in (0, 10)]
    records += [(50 + start, " ".join(words[start:][:91])) for start in (20, 30, 41)]
    records += [
        (-7, long_text := prose(5, 40_000)),
        (2**62, apply_random_edits(long_text, 500, seed=1)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*records, (None, "one"), (None, "one")])
    )
    expected = [*brute_force_components(records, 2), *[(None, 1, None, True)] * 2]
    assert {(80, 90, 30, False), (91, 90, 91, True)} <= set(expected)
    assert_rows_equal(near_duplicates.find_components(docs, 2), expected)


def test_clusters_exceeding_leaf_and_block_size_match_brute_force(spark, as_if_large):
    original = prose(1, 200)
    shared_prefix = prose(2, 150)
    texts = [original] * 60 + [
        apply_random_edits(original, 1 + seed % 8, seed) for seed in range(150)
    ]
    texts += [
        apply_random_edits(texts[-1 - seed], 1, seed + 1000) for seed in range(40)
    ]
    texts += [f"{shared_prefix} {prose(seed, seed % 45)}" for seed in range(100, 220)]
    random.Random(0).shuffle(texts)
    docs = documents(spark, records := list(enumerate(texts)))
    actual = near_duplicates.find_components(
        docs, 5, ChosenPathForest(leaf_size=8), block_size=16
    )
    assert_rows_equal(actual, brute_force_components(records, 5))


def test_merges_long_chains_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    nodes = spark.range(300).selectExpr("id", "xxhash64(id) AS label")
    edges = nodes.filter("id % 100 > 0").selectExpr(
        "label AS src", "xxhash64(id - 1) AS dst"
    )
    merged = collect_rows(
        merge_connected_labels(nodes, edges.orderBy("src"), ScratchFolder(spark))
    )
    assert (
        len({label for _, label in merged})
        == len({(node_id // 100, label) for node_id, label in merged})
        == 3
    )


def test_empty_corpus_returns_no_components(spark):
    assert collect_rows(near_duplicates.find_components(documents(spark, []))) == []


def test_sample_corpus_components_match_brute_force(spark, sample):
    expected = brute_force_components(
        read_sample_rows(sample, "documents", "doc_id", "text"), 2
    )
    assert_rows_equal(queries.near_duplicate_classes(spark, sample), expected)
