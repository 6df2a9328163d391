"""Mix sources to target weights, producing shards that each reflect the overall distribution.

Each source's documents are shuffled, repeated as needed to reach its target, and split into blocks
of roughly equal word count. `quota_tree` allocates a number of blocks per source to each shard.
Shards draw their blocks from a permutation of the source's blocks, then shuffle their documents
locally. All randomness comes from content hashes, so reruns and task retries are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    md5,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tillworks.functions.columns import named, coalesce_zero
from tillworks.llm import quota_tree
from tillworks.llm.arrays import uniform
from tillworks.llm.corpus import WORD_PATTERN, broadcast_if_small, coalesce_empty
from tillworks.operators.joins import lookup
from tillworks.operators.running import (
    BLOCK,
    with_range_blocks,
    with_preceding_aggregates,
)
from tillworks.sources.scratch import ScratchFolder

# Unique key of an input row. The "twin" column numbers duplicate rows.
ROW_KEY_COLUMNS = ["doc_id", "fingerprint", "twin"]
# Approximate number of documents from one source that a single task sorts.
SORTED_TOGETHER = 4096
# A prime larger than any block count, so modular multiplication by it permutes the block indices.
STRIDE = 2**61 - 1


@dataclass(frozen=True)
class Mix:
    """The documents sampled for a mix and their shard assignments.

    Attributes:
        sizes: per input row, `ROW_KEY_COLUMNS`, its ``source`` and its ``size`` in words.
        sources: per ``source``, its ``source_size``, ``target`` in words and ``quota`` of blocks.
        draws: per sampled occurrence of a document, `ROW_KEY_COLUMNS`, ``size``, ``epoch``,
            ``shard`` and ``position`` within the shard.
    """

    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's size, source size and target, sampled word count and shards."""
        usage = self.draws.groupBy(*ROW_KEY_COLUMNS).agg(
            F.sum("size").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        return lookup(
            lookup(self.sizes, usage, ROW_KEY_COLUMNS, "left"), self.sources, ["source"]
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce_zero("taken").alias("taken"),
            concat_ws(",", col("shards").cast("array<string>")).alias("shards"),
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return ``shard``, ``position`` and the full ``document`` struct, partitioned by shard."""
        doc_struct = struct(*map(named, docs.columns)).alias("document")
        unique_docs = docs.select(_fingerprint(), doc_struct).dropDuplicates(
            ["fingerprint"]
        )
        mixed = self.draws.join(unique_docs, "fingerprint").select(
            "shard", "position", "document"
        )
        return mixed.repartition("shard").sortWithinPartitions("shard", "position")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    *,
    block_words: int = 2**13,
    shard_blocks: int = 2**9,
    min_shards: int = 8,
    seed: int = 0,
) -> Mix:
    """Sample ``budget`` times the corpus word count, allocated by a ``weight`` per ``source``.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to
    the others by weight. Documents are never truncated, so a source misses its target by less than
    half a document. Within a source, documents' sample counts differ by at most one.

    Null is treated as a regular source, and sources without a positive weight are excluded. Texts
    that are null or have no words have size 0 and are never sampled. Duplicate rows, and rows with
    duplicate or null ids, count as separate documents. Other columns are ignored, and empty input
    produces an empty mix.
    """
    scratch = ScratchFolder(docs.sparkSession)
    word_count = (
        regexp_count(coalesce_empty("text"), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = docs.select("doc_id", _fingerprint(), "source", word_count)
    duplicate_index = explode(sequence(lit(1), "count")).alias("twin")
    duplicate_counts = doc_sizes.groupBy(doc_sizes.columns).count()
    sizes = scratch.keep(duplicate_counts.select(*doc_sizes.columns, duplicate_index))

    targets = _compute_source_targets(scratch, sizes, weights, budget, max_epochs)
    sources, metrics = scratch.keep_measured(
        targets.withColumn("quota", ceil(col("target") / block_words)),
        n_sources=count("*"),
        n_blocks=coalesce_zero(F.sum("quota")),
    )
    n_shards = max(-(-metrics["n_blocks"] // shard_blocks), min_shards)
    allocations = quota_tree.allocate_blocks(
        sources, metrics["n_blocks"], n_shards, seed
    )
    sources = broadcast_if_small(sources, metrics["n_sources"])

    sampled = _fill_targets(
        scratch.keep(_build_shuffled_streams(sizes, sources, seed)),
        metrics["n_sources"],
    )
    with_blocks = sampled.withColumn("block", floor(col("start") / block_words))
    block_to_shard = scratch.keep(_assign_blocks_to_shards(allocations, sources, seed))
    with_shards = lookup(with_blocks, block_to_shard, ["source", "block"])
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "epoch", *ROW_KEY_COLUMNS)
    )
    position = (row_number().over(shard_window) - 1).alias("position")
    return Mix(
        sizes,
        sources,
        with_shards.select(*ROW_KEY_COLUMNS, "size", "epoch", "shard", position),
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights from ``pattern`` cyclically to sources sorted by code point, nulls last."""
    order_cols = ["is_null", "source"]
    sources = docs.select(isnull("source").alias("is_null"), "source").distinct()
    ranked = with_preceding_aggregates(
        with_range_blocks(sources, order_cols), [], order_cols, sums={"rank": lit(1)}
    )
    weight = lit(list(pattern))[(col("rank") % len(pattern)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def _fingerprint() -> Column:
    key_json = to_json(struct("doc_id", "source", xxhash64("text")))
    return unhex(md5(key_json)).alias("fingerprint")


def _compute_source_targets(
    scratch: ScratchFolder,
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increases the words per unit of weight until the uncapped sources fill the remaining budget.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = scratch.keep(lookup(totals, source_weights, ["source"], "left"))
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining = F.sum("source_size") * budget - coalesce_zero(
            F.sum(when(is_capped, cap))
        )
        next_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", least(cap, weight * scale)).drop(
                "weight"
            )
        scale = next_scale


def _build_shuffled_streams(
    sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Shuffle each source's documents, repeat them per ``epoch`` and compute their word offsets."""
    eligible = lookup(
        sizes.filter(col("size") > 0), sources.filter(col("target") > 0), ["source"]
    )
    sort_key = uniform(lit(seed), *ROW_KEY_COLUMNS)
    bucket = floor(sort_key * ceil(col("n_documents") / SORTED_TOGETHER))
    keyed = eligible.withColumns(
        {"stream": to_json(array("source")), "lot": sort_key, BLOCK: bucket}
    )
    ordered = with_preceding_aggregates(
        keyed, ["stream"], ["lot", *ROW_KEY_COLUMNS], sums={"before": col("size")}
    )
    last_epoch = ceil(col("target") / col("source_size")) - 1
    return ordered.withColumn("epoch", explode(sequence(lit(0), last_epoch))).select(
        *ROW_KEY_COLUMNS,
        "size",
        "epoch",
        "source",
        (col("epoch") * col("source_size") + col("before")).alias("start"),
        "target",
    )


def _fill_targets(streams: DataFrame, n_sources: int) -> DataFrame:
    """Take each stream up to its target, plus at most one document that best fills the gap."""
    within_target = col("start") + col("size") <= col("target")
    overflow = streams.filter(~within_target)
    cutoffs = broadcast_if_small(
        overflow.groupBy("source").agg(F.min("start").alias("end")), n_sources
    )
    gap = col("target") - col("end")
    abs_error = F.abs(col("size") - gap)
    best_fits = (
        lookup(overflow, cutoffs, ["source"])
        .filter(abs_error < gap)
        .groupBy("source", col("end").alias("start"), "target")
        .agg(
            F.min(
                struct(abs_error.alias("miss"), *ROW_KEY_COLUMNS, "size", "epoch")
            ).alias("best")
        )
    )
    return streams.filter(within_target).unionByName(
        best_fits.select("*", "best.*").drop("best", "miss")
    )


def _assign_blocks_to_shards(
    allocations: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Assign each ``shard`` its allocated range of permuted ``block`` indices per ``source``."""
    draw_index = explode(sequence("first", col("first") + col("count") - 1)).alias(
        "turn"
    )
    block_draws = lookup(allocations, sources, ["source"]).select(
        "source", "shard", "quota", draw_index
    )
    strided_index = col("turn").cast("decimal(18,0)") * STRIDE + xxhash64(
        lit(seed), "source"
    )
    block = pmod(strided_index, "quota").cast("bigint").alias("block")
    return block_draws.select("source", block, "shard")
