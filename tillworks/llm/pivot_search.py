"""Exact top-k search by inner product, with a pivot table (Micó, Oncina and Vidal, 1994).

The table stores each vector's distance to a set of pivots. By the triangle inequality, the distance
between two vectors is at least the difference of their distances to any pivot. Since
``2 q·x = |q|² + |x|² - |q - x|²``, this gives an upper bound on their score. A query scores
candidates in descending order of that bound, and stops once no bound reaches its k-th best score.

Queries and candidates are sorted by their nearest pivots and split into fixed-size blocks. A query
first searches its local block, which gives a lower bound on its k-th best score. Other block pairs
are pruned unless their pivot distance ranges allow a score that reaches this threshold.
Pruning depends on the data: it removes most candidates if the vectors are clustered or have a low
intrinsic dimension, and none if they are spread uniformly over many dimensions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from tillworks.llm.corpus import training_sample
from tillworks.llm.tasks import Batches, map_batches, repartition_for_compute
from tillworks.operators.running import with_range_blocks, with_preceding_aggregates
from tillworks.sources.scratch import ScratchFolder

# Number of vectors sampled for pivot selection.
PIVOT_SAMPLE_SIZE = 1024
# Relative tolerance that loosens the pruning bounds, well above any rounding error.
PRUNING_TOLERANCE = 1e-6
# Number of nearest pivots that make up a vector's region key.
REGION_PIVOTS = 8
# Sentinel score threshold for a query that has seen fewer than k candidates.
NO_SCORE_THRESHOLD = -(2**63)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` per valid ``embedding``.

    Drops null vectors, vectors with a null or non-finite component, and vectors large enough that
    their scores could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # The filter below also drops nulls (the sum is null) and NaN (greater than any number in Spark).
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    vector = transform(scaled, lambda x: floor(x)).alias("vector")
    return embeddings.filter(squared_norm < 2.0**62).select(
        col("vec_id").cast("bigint"), vector
    )


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    n_pivots: int = 32,
    query_block: int = 512,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return the top ``k`` other rows for each query row, as ``query_id, rank, vec_id, score``.

    Ties are broken by ascending ``vec_id``. A shorter or empty ``vector`` is zero-padded. Rows with
    a null id are dropped. Duplicate rows are separate queries and candidates, and can match each
    other. Other columns are ignored. The result is empty if there are fewer than two rows.
    """
    rows = vectors.filter(isnotnull("vec_id")).select(
        "vec_id", "vector", is_query.alias("asks")
    )
    sample = (
        training_sample(rows, PIVOT_SAMPLE_SIZE).toArrow()["vector"].combine_chunks()
    )
    scratch = ScratchFolder(rows.sparkSession)
    pivots = choose_pivots(_to_matrix(sample), n_pivots)
    pivot_table = scratch.keep(_build_pivot_table(rows, pivots))
    with_blocks = scratch.keep(
        _assign_blocks(pivot_table, k, query_block, candidate_block)
    )
    queries = with_blocks.filter("asks")
    candidates = with_blocks.filter("NOT asks").drop("across")

    local_hits = scratch.keep(
        _search_blocks(
            queries.withColumn("floor", lit(NO_SCORE_THRESHOLD)), candidates, k
        )
    )
    thresholds = local_hits.groupBy("row").agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    threshold = coalesce("floor", lit(NO_SCORE_THRESHOLD))
    queries = scratch.keep(
        queries.join(thresholds, "row", "left").withColumn("floor", threshold)
    )
    block_pairs = scratch.keep(cells_in_reach(queries, candidates, len(pivots)))
    cross_block_queries = (
        queries.withColumnRenamed("down", "home")
        .join(block_pairs, "across")
        .filter("down != home")
    )

    hits = local_hits.union(_search_blocks(cross_block_queries, candidates, k))
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def cells_in_reach(
    queries: DataFrame, candidates: DataFrame, n_pivots: int
) -> DataFrame:
    """Return the pairs of query block ``across`` and candidate block ``down`` left after pruning.

    Both inputs have ``distances`` to the pivots, and the first pivot is the origin. Queries also
    have ``floor``, the minimum score for a result.
    """
    distances = [col("distances")[i].cast("double") for i in range(n_pivots)]
    ranges = array(
        *(struct(F.min(d).alias("low"), F.max(d).alias("high")) for d in distances)
    )
    squared_norm = (1 + PRUNING_TOLERANCE) * distances[0] ** 2
    query_bounds = queries.groupBy("across").agg(
        ranges.alias("ours"), F.max(squared_norm - 2.0 * col("floor")).alias("room")
    )
    candidate_bounds = candidates.groupBy("down").agg(
        ranges.alias("theirs"), F.max(squared_norm).alias("square")
    )

    def min_distance(left: Column, right: Column) -> Column:
        gap = greatest(left["low"] - right["high"], right["low"] - left["high"])
        return greatest(
            gap - PRUNING_TOLERANCE * (left["high"] + right["high"]), lit(0.0)
        )

    last_block = candidates.agg(F.max("down")).first()[0] or 0
    return (
        query_bounds.withColumn("down", explode(sequence(lit(0), lit(last_block))))
        .join(candidate_bounds, "down")
        .filter(
            array_max(zip_with("ours", "theirs", min_distance)) ** 2
            <= expr("room + square")
        )
        .select("across", col("down").cast("bigint"))
    )


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin.

    The pivots are returned in greedy nearest-neighbour order from the origin, so a block that
    spans the regions of two consecutive pivots stays compact.
    """
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(n_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    ordered = [pivots.pop(0)]
    while pivots:
        ordered.append(
            pivots.pop(np.linalg.norm(np.array(pivots) - ordered[-1], axis=1).argmin())
        )
    return np.array(ordered)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distances to the pivots, with one row per vector.

    The pivots must not have more dimensions than the vectors.
    """
    pivots = np.pad(pivots, ((0, 0), (0, vectors.shape[1] - pivots.shape[1])))
    columns = [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    return np.stack(columns, axis=1, dtype=np.float32)


class CandidateBlock:
    """A searchable in-memory block of the pivot table.

    Attributes:
        n_scored: the number of inner products computed across all searches of this block.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.n_scored = 0
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._farthest = distances.max(axis=1).astype(np.float64)
        self._squares = np.square(vectors, dtype=np.float64).sum(axis=1)

    def best(
        self,
        query: np.ndarray,
        distances: np.ndarray,
        candidate_mask: np.ndarray,
        k: int,
        threshold: int = NO_SCORE_THRESHOLD,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores within ``candidate_mask`` that reach ``threshold``."""
        min_distances = np.zeros(len(self.ids), np.float32)
        for query_distance, candidate_distances in zip(
            distances, self._by_pivot, strict=True
        ):
            np.maximum(
                min_distances,
                np.abs(candidate_distances - query_distance),
                out=min_distances,
            )
        min_distances = np.maximum(
            min_distances - PRUNING_TOLERANCE * (self._farthest + distances.max()), 0
        )
        squared_norm_sums = self._squares + np.square(query, dtype=np.float64).sum()
        upper_bounds = (
            (1 + PRUNING_TOLERANCE) * squared_norm_sums - min_distances**2
        ) / 2

        pending = np.flatnonzero(candidate_mask & (upper_bounds >= threshold))
        pending = pending[np.argsort(-upper_bounds[pending])]
        ids = self.ids[:0]
        scores = self.ids[:0]
        batch_size = 4 * k
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, self.vectors[batch] @ query)
            if len(scores) >= k:
                threshold = max(threshold, np.partition(scores, -k)[-k])
            ids = ids[scores >= threshold]
            scores = scores[scores >= threshold]
            pending = pending[upper_bounds[pending] >= threshold]
            self.n_scored, batch_size = self.n_scored + len(batch), 4 * batch_size
        top_indices = np.lexsort((ids, -scores))[:k]
        return ids[top_indices], scores[top_indices]


def _build_pivot_table(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``distances``, ``region`` and a ``row`` id that is only stable once materialized."""

    def add_pivot_columns(batches: Batches) -> Iterator[list]:
        for batch in batches:
            distances = pivot_distances(
                _to_matrix(batch["vector"], pivots.shape[1]), pivots
            )
            nearest = np.argsort(distances, axis=1, kind="stable")[:, :REGION_PIVOTS]
            yield [
                *batch.columns,
                _to_list_array(distances),
                _to_list_array(nearest.astype(np.int16)),
            ]

    schema = (
        "vec_id bigint, vector array<bigint>, asks boolean, "
        "distances array<float>, region array<smallint>"
    )
    return map_batches(rows, add_pivot_columns, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _assign_blocks(
    pivot_table: DataFrame, k: int, query_block: int, candidate_block: int
) -> DataFrame:
    """Return one row per query (``asks`` is true) and per candidate (false), with their block ids.

    Only the first ``k + 1`` duplicates of a vector can appear in a result, since ties are broken by
    id and at most one of them is the query itself. Spark also applies this limit before the shuffle.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy("vector").orderBy("vec_id", "row")
    )
    candidates = (
        pivot_table.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    combined = pivot_table.filter("asks").union(
        candidates.withColumn("asks", lit(False))
    )
    sort_keys = ["region", "row", "asks"]
    query_flag = col("asks").cast("int")
    sums = {"n_queries": query_flag, "n_candidates": 1 - query_flag}
    return with_preceding_aggregates(
        with_range_blocks(combined, sort_keys), [], sort_keys, sums=sums
    ).select(
        *pivot_table.drop("region").columns,
        floor(col("n_queries") / query_block).alias("across"),
        floor(col("n_candidates") / candidate_block).alias("down"),
    )


def _search_blocks(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` within the candidate block ``down``.

    A candidate block is replicated once for each query block that searches it.
    """

    def group_by_block_pair(side: DataFrame) -> GroupedData:
        # Both sides share a lineage, so alias the keys to avoid ambiguous column references.
        keys = (col(name).alias(name) for name in ("across", "down"))
        keyed = side.select(*keys, struct("*").alias("of"))
        return repartition_for_compute(keyed, "across", "down").groupBy(
            "across", "down"
        )

    replicated = candidates.join(queries.select("across", "down").distinct(), "down")
    return (
        group_by_block_pair(queries)
        .cogroup(group_by_block_pair(replicated))
        .applyInArrow(
            lambda query_table, candidate_table: _search_block_pair(
                query_table, candidate_table, k
            ),
            "row bigint, query_id bigint, vec_id bigint, score bigint",
        )
    )


def _search_block_pair(
    query_table: pa.Table, candidate_table: pa.Table, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates within one block pair."""
    hits = []
    if len(query_table) and len(candidate_table):
        sides = [side["of"].combine_chunks() for side in (query_table, candidate_table)]
        width = max(
            side.field("vector").value_lengths().to_numpy().max() for side in sides
        )
        queries, (candidate_row_ids, *block) = (
            _unpack_block(side, width) for side in sides
        )
        candidates = CandidateBlock(*block)
        thresholds = sides[0].field("floor").to_numpy()
        for row_id, query_id, vector, distances, threshold in zip(
            *queries, thresholds, strict=True
        ):
            best = candidates.best(
                vector, distances, candidate_row_ids != row_id, k, threshold
            )
            hits += [(row_id, query_id, *hit) for hit in zip(*best, strict=True)]
    columns = np.array(hits, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), names=["row", "query_id", "vec_id", "score"])


def _unpack_block(side: pa.StructArray, width: int) -> tuple[np.ndarray, ...]:
    distances = side.field("distances").flatten().to_numpy().reshape(len(side), -1)
    row_ids = side.field("row").to_numpy()
    ids = side.field("vec_id").to_numpy()
    return row_ids, ids, _to_matrix(side.field("vector"), width), distances


def _to_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
