"""Allocate each source's blocks to shards as a global random shuffle would, without running one.

In a random permutation of all blocks, the per-source counts in the first half follow the
multivariate hypergeometric distribution. These counts are sampled directly while recursively
halving the shard range. Source quotas and shard sizes are met exactly, and the cost depends on the
number of shards and sources but is nearly independent of the number of blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from tillworks.llm.arrays import let, scan, uniform
from tillworks.session import shuffle_partitions

# Number of tree levels to expand between repartitions.
LEVELS_PER_STAGE = 6


def allocate_blocks(
    quotas: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Return the ``first`` block index and the block ``count`` per ``shard`` and ``source``.

    A source's ranges are disjoint and cover its ``quota``. Shard sizes differ by at most one block.
    ``n_blocks`` must be the sum of the quotas. A tree node is one row with three numbers per source.
    """
    full_range = expr("struct(source, 0L AS first, quota AS count)")
    root = quotas.filter(col("quota") > 0).agg(
        sort_array(collect_list(full_range)).alias("shares")
    )
    nodes = root.selectExpr("0L AS low", f"{n_shards}L AS high", "shares")

    low = col("low")
    high = col("high")
    middle = expr("(low + high) div 2")
    left_counts = _sample_left_counts(low, middle, high, n_blocks, n_shards, seed)
    children = inline(
        let(left_counts, lambda counts: _split_node(low, middle, high, counts))
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(children)
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(shuffle_partitions(quotas.sparkSession), "low")
    return nodes.select(low.alias("shard"), inline("shares"))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items drawn without replacement.

    Uses the Gumbel-max trick: the outcome with the highest log-probability plus Gumbel noise is an
    exact sample. Each log-probability is computed from the previous one. By Hoeffding's bound, the
    truncated tails have a total probability below 1e-21.
    """
    mean = successes / population * draws
    half_width = 5 * sqrt(least(successes, draws))
    min_outcome = greatest(
        lit(0), draws + successes - population, floor(mean - half_width)
    )
    max_outcome = least(successes, draws, ceil(mean + half_width))

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(key: Column, outcome: Column) -> Column:
        return struct(key.alias("key"), outcome.alias("outcome"))

    def step(acc: Column, k: Column) -> Column:
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        key = acc["log_weight"] - log(-log(uniform(seed, k)))
        return make_state(
            acc["log_weight"] + log(ratio),
            greatest(acc["best"], make_candidate(key, k)),
        )

    initial_state = make_state(
        lit(0.0), make_candidate(lit(float("-inf")), min_outcome)
    )
    return aggregate(sequence(min_outcome, max_outcome), initial_state, step)["best"][
        "outcome"
    ]


def _sample_left_counts(
    low: Column, middle: Column, high: Column, n_blocks: int, n_shards: int, seed: int
) -> Column:
    """Sample how many blocks go to the shards before ``middle``, one source at a time."""

    def blocks_before(shard: Column) -> Column:
        return call_function("div", shard * n_blocks, lit(n_shards))

    def make_state(population: Column, draws: Column, left_count: Column) -> Column:
        return struct(
            population.alias("pool"), draws.alias("wanted"), left_count.alias("drawn")
        )

    def step(acc: Column, allocation: Column) -> Column:
        step_seed = xxhash64(lit(seed), low, high, acc["pool"])
        left_count = sample_hypergeometric(
            acc["pool"], allocation["count"], acc["wanted"], step_seed
        )
        return let(
            left_count,
            lambda k: make_state(
                acc["pool"] - allocation["count"], acc["wanted"] - k, k
            ),
        )

    population, draws = (
        blocks_before(end) - blocks_before(low) for end in (high, middle)
    )
    states = scan(
        col("shares"), make_state(population, draws, lit(0).cast("bigint")), step
    )
    return F.slice(states, 2, size("shares"))["drawn"]


def _split_node(
    low: Column, middle: Column, high: Column, left_counts: Column
) -> Column:
    """Split a node into children by ``left_counts``. A single-shard node yields only itself."""

    def make_allocation(parent: Column, offset: Column | int, count: Column) -> Column:
        first = (parent["first"] + offset).alias("first")
        return struct(parent["source"].alias("source"), first, count.alias("count"))

    def make_child(start: Column, end: Column, allocations: Column) -> Column:
        non_empty = F.filter(allocations, lambda allocation: allocation["count"] > 0)
        return struct(start.alias("low"), end.alias("high"), non_empty.alias("shares"))

    left = zip_with(
        "shares", left_counts, lambda parent, k: make_allocation(parent, 0, k)
    )
    right = zip_with(
        "shares",
        left_counts,
        lambda parent, k: make_allocation(parent, k, parent["count"] - k),
    )
    children = array(make_child(low, middle, left), make_child(middle, high, right))
    return F.filter(children, lambda node: node["low"] < node["high"])
