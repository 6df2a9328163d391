"""Cluster near-duplicate documents into connected components by word shingle similarity.

Identical shingle sets are deduplicated first, and `chosen_paths` builds candidate groups from the
rest. The trees produce heavily overlapping groups, so groups with the same *hub* (their most
central member) are merged. Edges are then verified on the full shingle sets, in tiles of bounded
size:

1. Each document is compared with its primary hub (``home``, the most central of its hubs) and with
   a block of documents sharing that hub. This resolves large duplicate clusters in linear time.
2. Members of a merged group that are not yet in their hub's component (``is_stray``) are compared
   with all its members, one block pair at a time, so no edge within a group is missed.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillworks.llm import shingles
from tillworks.llm.chosen_paths import (
    ChosenPathForest,
    find_candidate_groups,
    find_local_components,
)
from tillworks.llm.contraction import merge_connected_labels
from tillworks.llm.corpus import broadcast_if_small, select_texts
from tillworks.llm.tasks import Batches, to_binary_array, map_batches, split_batches
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import ScratchFolder, materialize

# Bytes of text per block slot. Longer documents occupy multiple slots (the "places" column).
BYTES_PER_PLACE = 8192


def find_components(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(),
    block_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets (see
    `shingles.build_shingle_sets`) is at least the forest's threshold. Each component is identified
    by its smallest ``doc_id``, and that document is kept.

    Rows with a null id, null text or no words are never linked. Long texts are not truncated.
    Duplicate rows get identical results, and different texts sharing an id may merge their
    components. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_texts(docs)
    with ScratchFolder(docs.sparkSession) as scratch:
        sketches = scratch.keep(_compute_signatures(texts, shingle_words, forest.seed))
        representative = F.min(struct("doc_id", "signature")).alias("first")
        linkable = sketches.filter(isnotnull("digest"))
        unique_sets = scratch.keep(
            linkable.groupBy("digest").agg(representative).select("digest", "first.*")
        )

        verifier = _LinkVerifier(
            texts, unique_sets, shingle_words, forest, block_size, scratch
        )
        labelled = unique_sets.join(verifier.smallest_ids(), "doc_id", "left")
        components = labelled.select(
            "digest", coalesce("smallest", "doc_id").alias("smallest")
        )
        component_id = coalesce("smallest", "doc_id")
        return materialize(
            lookup(sketches, components, ["digest"], "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                equal_null("doc_id", component_id).alias("kept"),
            )
        )


def _compute_signatures(texts: DataFrame, shingle_words: int, seed: int) -> DataFrame:
    """Compute each shingle set's size, MinHash signature and 128-bit ``digest``.

    The digest is null for rows that cannot be linked: those with a null id or no shingles.
    """

    def compute_sketches(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            hashes, offsets = shingles.build_shingle_sets(batch["text"], shingle_words)
            digests = list(map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1])))
            signatures = shingles.minhash_signatures(hashes, offsets, seed)
            packed = to_binary_array(
                signatures.ravel(), np.arange(len(offsets)) * signatures.shape[1]
            )
            yield [batch["doc_id"], np.diff(offsets), digests, packed]

    schema = "doc_id bigint, n_shingles bigint, digest binary, signature binary"
    can_link = isnotnull("doc_id") & (col("n_shingles") > 0)
    sketches = map_batches(texts, compute_sketches, schema)
    return sketches.withColumn("digest", when(can_link, col("digest")))


class _LinkVerifier:
    """Verifies similarity edges within candidate groups of distinct shingle sets."""

    def __init__(
        self,
        texts: DataFrame,
        unique_sets: DataFrame,
        shingle_words: int,
        forest: ChosenPathForest,
        block_size: int,
        scratch: ScratchFolder,
    ):
        self.width = shingle_words
        self.forest = forest
        self.block_size = block_size
        self.scratch = scratch
        unique_sets = unique_sets.select("doc_id", "signature")
        # Window partitions stay small: a document is in at most a few dozen groups of any size.
        centrality = F.sum("size").over(Window.partitionBy("doc_id")).alias("reach")
        groups = (
            find_candidate_groups(unique_sets, forest, scratch)
            .repartition("doc_id")
            .distinct()
        )
        memberships = scratch.keep(groups.select("group", "doc_id", centrality))

        hubs = memberships.groupBy("group").agg(
            F.max(struct("reach", "doc_id")).alias("hub")
        )
        hub_members = (
            lookup(memberships, hubs, ["group"])
            .select("hub", "doc_id")
            .repartition("doc_id")
        )
        hub = col("hub.doc_id")
        primary_hub = F.max("hub").over(Window.partitionBy("doc_id"))["doc_id"]
        is_primary_hub = col("hub") == col("home")
        self.members, metrics = scratch.keep_measured(
            hub_members.distinct().select(
                "doc_id", hub.alias("hub"), primary_hub.alias("home")
            ),
            n_rows=count_if(is_primary_hub),
        )
        self.homes = self.members.filter(is_primary_hub).drop("hub")
        candidate_ids = broadcast_if_small(
            self.homes.select("doc_id"), metrics["n_rows"]
        )
        candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi")
        with_slots = candidate_texts.withColumn(
            "places", ceil(octet_length("text") / BYTES_PER_PLACE)
        )
        self.candidates = scratch.keep(
            with_slots.join(self.homes.join(unique_sets, "doc_id"), "doc_id")
        )

    def smallest_ids(self) -> DataFrame:
        """Return each candidate ``doc_id`` with the ``smallest`` id in its component."""
        labels = self.homes.select("doc_id", col("doc_id").alias("label"))
        labels = self._merge(labels, self._home_tiles())
        if (tiles := self._stray_tiles(labels)) is not None:
            labels = self._merge(labels, tiles)
        min_ids = labels.groupBy("label").agg(F.min("doc_id").alias("smallest"))
        return lookup(labels, min_ids, ["label"]).select("doc_id", "smallest")

    def _home_tiles(self) -> DataFrame:
        """Build one ``tile`` per block of documents sharing a primary hub, including that hub."""
        blocks = self._blocks(self.candidates.withColumn("family", col("home")))
        doc_and_hub_ids = explode(array("doc_id", "family")).alias("doc_id")
        return blocks.select(col("block").alias("tile"), doc_and_hub_ids).distinct()

    def _stray_tiles(self, labels: DataFrame) -> DataFrame | None:
        """Build tiles that pair each hub's unmatched members with all of its members.

        A member is unmatched if it is outside its hub's component. Returns None if there are none.
        """
        labelled = self.members.join(labels, "doc_id")
        hub_label = F.max(when(col("doc_id") == col("hub"), col("label"))).alias("main")
        is_split = (F.min("label") != F.max("label")).alias("is_split")
        split_groups = (
            labelled.groupBy("hub").agg(hub_label, is_split).filter("is_split")
        )
        is_unmatched = (col("label") != col("main")).alias("is_stray")
        members, metrics = self.scratch.keep_measured(
            lookup(labelled, split_groups, ["hub"]).select(
                "hub", "doc_id", is_unmatched
            ),
            n_rows=count("*"),
        )
        if not metrics["n_rows"]:
            return None

        # Block unmatched documents separately, so a few of them do not force all-pairs block comparisons.
        unmatched_flags = members.groupBy("doc_id").agg(
            F.max("is_stray").alias("is_stray")
        )
        blocking_key = xxhash64("home", "is_stray").alias("family")
        blocks = self._blocks(
            self.candidates.join(unmatched_flags, "doc_id").select("*", blocking_key)
        )
        block_members = self.scratch.keep(members.join(blocks, "doc_id"))
        unmatched = block_members.filter("is_stray")

        def assign_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
            right_blocks = right.select("hub", col("block").alias("other")).distinct()
            tile = xxhash64(least("block", "other"), greatest("block", "other"))
            return lookup(left, right_blocks, ["hub"]).select(
                tile.alias("tile"), "doc_id"
            )

        return (
            assign_tiles(block_members, unmatched)
            .union(assign_tiles(unmatched, block_members))
            .distinct()
        )

    def _blocks(self, docs: DataFrame) -> DataFrame:
        """Hash-partition each ``family`` of documents into blocks, based on its total slot count."""
        docs = docs.select("doc_id", "family", "places")
        n_blocks = (floor(F.sum("places") / self.block_size) + 1).alias("n_blocks")
        with_block_counts = lookup(
            docs, docs.groupBy("family").agg(n_blocks), ["family"]
        )
        block = xxhash64("family", pmod(xxhash64("doc_id"), "n_blocks"))
        return with_block_counts.select("doc_id", "family", block.alias("block"))

    def _merge(self, labels: DataFrame, tiles: DataFrame) -> DataFrame:
        """Merge the component labels connected by verified edges within the tiles."""
        shingle_words, forest = self.width, self.forest
        labelled_docs = self.candidates.select("doc_id", "signature", "text").join(
            labels, "doc_id"
        )
        edges = (
            tiles.join(labelled_docs, "doc_id")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _find_spanning_edges(tile, shingle_words, forest),
                "src bigint, dst bigint",
            )
        )
        return self.scratch.keep(merge_connected_labels(labels, edges, self.scratch))


def _find_spanning_edges(
    tile: pa.Table, shingle_words: int, forest: ChosenPathForest
) -> pa.Table:
    """Return label edges spanning the tile's components, verified by exact Jaccard similarity."""
    hashes, offsets = shingles.build_shingle_sets(
        tile["text"].combine_chunks(), shingle_words
    )
    shingle_sets = np.split(hashes, offsets[1:-1])
    threshold = Fraction(str(forest.threshold))
    signatures = shingles.read_signatures(tile["signature"].combine_chunks())

    def are_similar(left: np.ndarray, right: np.ndarray) -> bool:
        intersection = len(np.intersect1d(left, right, assume_unique=True))
        union = len(left) + len(right) - intersection
        return (
            intersection > 0
            and intersection * threshold.denominator >= union * threshold.numerator
        )

    def verify_candidates(i: int, candidates: np.ndarray) -> np.ndarray:
        is_match = forest.may_be_similar(signatures[i], signatures[candidates])
        is_match[is_match] = [
            are_similar(shingle_sets[i], shingle_sets[j]) for j in candidates[is_match]
        ]
        return is_match

    labels = tile["label"].to_numpy()
    roots = labels[find_local_components(len(tile), verify_candidates)]
    return pa.table({"src": labels[labels != roots], "dst": roots[labels != roots]})
