"""Tests for weighted source mixing and quota tree allocation."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_operators,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, collect_rows
from tillworks.llm import mixing, queries, quota_tree
from tillworks.operators.frames import literal_frame


@pytest.mark.parametrize(
    ("pool", "marked", "draws"), [(10, 7, 6), (600, 200, 300), (5, 5, 2)]
)
def test_samples_follow_hypergeometric_distribution(spark, pool, marked, draws):
    params = (lit(value).cast("bigint") for value in (pool, marked, draws))
    outcome = quota_tree.sample_hypergeometric(*params, col("id")).alias("outcome")
    observed = Counter(
        dict(collect_rows(spark.range(4000).select(outcome).groupBy("outcome").count()))
    )
    pmf_weights = [
        math.comb(marked, k) * math.comb(pool - marked, draws - k)
        for k in range(draws + 1)
    ]
    cdf_errors = accumulate(
        observed[k] / 4000 - n / sum(pmf_weights) for k, n in enumerate(pmf_weights)
    )
    assert max(map(abs, cdf_errors)) < 0.03
    assert all(pmf_weights[k] for k in observed)


@pytest.mark.parametrize("n_shards", [1, 7, 150])
def test_block_allocation_meets_quotas_and_balances_shards(spark, n_shards):
    quotas = {None: 900, "none": 0, **{f"s{i}": i % 7 + 1 for i in range(140)}}
    total = sum(quotas.values())
    quotas_df = literal_frame(
        spark, list(quotas.items()), "source string, quota bigint"
    )
    blocks, shard_sizes = defaultdict(list), Counter()
    for shard, source, start, count in collect_rows(
        quota_tree.allocate_blocks(quotas_df, total, n_shards, seed=1)
    ):
        blocks[source] += range(start, start + count)
        shard_sizes[shard] += count
    assert all(
        sorted(blocks[source]) == list(range(quota)) for source, quota in quotas.items()
    )
    assert sorted(shard_sizes) == list(range(n_shards))
    assert set(shard_sizes.values()) <= {total // n_shards, total // n_shards + 1}


def test_redistributes_quota_from_exhausted_sources(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(mixing, "SORTED_TOGETHER", 20)
    sources = ["Z"] * 10 + ["a"] * 100 + ["é"] * 60 + [None] * 27
    records = [(i, prose(i, 10), None, source) for i, source in enumerate(sources)]
    records += [(None, prose(1, 10), None, None)] * 3
    records += [
        (500 + i, text, None, "😀") for i, text in enumerate(EDGE_CASE_TEXTS[:3])
    ]
    docs = with_conflicting_columns(documents(spark, records))
    weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    assert_rows_equal(weights, [("Z", 3), ("a", 1), ("é", 2), ("😀", 3), (None, 1)])

    # Of the 3,000-word budget, Z, null and é are capped at 200, 600 and 1,200, so "a" gets 1,000.
    mix = mixing.mix(docs, weights, 1.5, block_words=30, shard_blocks=10)
    report = Counter(
        collect_rows(mix.report().select("size", "source_size", "target", "taken"))
    )
    assert report == {
        (10, 100, 200.0, 20): 10,
        (10, 1000, 1000.0, 10): 100,
        (10, 600, 1200.0, 20): 60,
        (10, 300, 600.0, 20): 30,
        (0, 0, 0.0, 0): 3,
    }
    mixed = mix.documents(docs)
    shards = defaultdict(list)
    for shard, position, source in collect_rows(
        mixed.select("shard", "position", "document.source")
    ):
        assert position == len(shards[shard])
        shards[shard].append(source)
    assert sum(map(len, shards.values())) == 300
    assert all(
        24 <= len(shard_sources) <= 30 and len(set(shard_sources)) > 1
        for shard_sources in shards.values()
    )
    assert mixed.select("document.*").columns == docs.columns


def test_excludes_document_far_larger_than_target(spark):
    docs = documents(spark, [(1, prose(1, 50_000)), (2, prose(2, 5000))])
    mix = mixing.mix(docs, mixing.assign_cyclic_weights(docs, [1]), budget=0.1)
    assert_rows_equal(mix.report().select("doc_id", "taken"), [(1, 0), (2, 5000)])


def test_empty_corpus_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert (
        collect_rows(mixing.mix(docs, mixing.assign_cyclic_weights(docs, [1])).report())
        == []
    )


def test_sample_mix_approximates_targets_and_is_deterministic(spark, sample, configure):
    result = queries.source_mix(spark, sample)
    assert_no_python_operators(result)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    sampled_words, targets = Counter(), {}
    for doc_id, text, source in read_sample_rows(
        sample, "documents", "doc_id", "text", "source"
    ):
        row = rows_by_id[doc_id]
        assert row.size == len(words(text))
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[source] += row.taken
        targets[source] = row.target
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows_by_id.values())
    )
    assert sampled_words == pytest.approx(targets, rel=0.02)

    configure(
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"}
    )
    assert_rows_equal(
        queries.source_mix(spark, sample), map(tuple, rows_by_id.values())
    )
