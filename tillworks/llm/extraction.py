"""Extract the main text of web pages using a graphical model over each page's DOM tree.

An element counts as content if it contains any main text. As a result, an ambiguous short line is
kept with its enclosing article, and a long paragraph is dropped with its enclosing comment section.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, octet_length

from tillworks.llm import tree_model
from tillworks.llm.corpus import coalesce_empty, training_sample
from tillworks.llm.markup import Node, parse
from tillworks.llm.page_features import FEATURES_PER_NODE, extract_features
from tillworks.llm.tasks import (
    Batches,
    map_batches,
    split_batches,
    repartition_for_compute,
)
from tillworks.llm.tree_model import TreeModel, Trees
from tillworks.sources.scratch import ScratchFolder


def train_extraction_model(
    labelled_pages: DataFrame, max_pages: int = 1000, max_page_bytes: int = 2**17
) -> TreeModel:
    """Fit a model to rows of ``html`` and its main ``text``, which has one block per line.

    Samples at most ``max_pages`` pages, skipping those with nulls or over ``max_page_bytes``.
    Executors convert them to labelled feature trees, and the model is fitted on the driver.
    """

    def label_nodes(batches: Batches) -> Iterator[list]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            nodes, lines = parse(row["html"]).nodes, set(row["text"].split("\n"))
            is_content = [bool(node.text) and node.text in lines for node in nodes]
            for i in range(len(nodes) - 1, 0, -1):
                is_content[nodes[i].parent] |= is_content[i]
            table = np.column_stack([_build_node_table(nodes), is_content]).astype(
                np.int32
            )
            yield [[table.tobytes()]]

    within_size_limit = octet_length("html") <= max_page_bytes
    valid_pages = (
        labelled_pages.select("html", "text").dropna().filter(within_size_limit)
    )
    with ScratchFolder(labelled_pages.sparkSession) as scratch:
        sample = repartition_for_compute(
            training_sample(scratch.keep(valid_pages), max_pages), "html"
        )
        tables = sorted(
            row.nodes
            for row in map_batches(sample, label_nodes, "nodes binary").collect()
        )
    nodes = np.frombuffer(b"".join(tables), np.int32).reshape(-1, FEATURES_PER_NODE + 3)
    return tree_model.fit(_build_trees(nodes[:, :-1]), nodes[:, -1])


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the full ``html``, and its ``n_chars``.

    The text has one line per block with a content probability above 0.5, in document order. Null
    or empty pages produce an empty string. Rows are processed independently, so null IDs and
    duplicates pass through. Other columns are ignored, and empty input produces empty output.
    """

    def extract_texts(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "html"):
            parsed_pages = [parse(html).nodes for html in batch["html"].to_pylist()]
            content_probs = model.marginals(
                _build_trees(np.vstack(list(map(_build_node_table, parsed_pages))))
            ).content
            predictions = iter((content_probs > 0.5).tolist())
            texts = [
                "\n".join(
                    [node.text for node in nodes if next(predictions) and node.text]
                )
                for nodes in parsed_pages
            ]
            yield [batch["page_id"], batch["url"], texts]

    input_df = pages.select(
        col("page_id").cast("bigint"), "url", coalesce_empty("html").alias("html")
    )
    extracted_df = map_batches(
        input_df, extract_texts, "page_id bigint, url string, text string"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def _build_node_table(nodes: list[Node]) -> np.ndarray:
    """Build one row per node with the row offset back to its parent, its depth and its features."""
    return np.column_stack(
        [[i - node.parent for i, node in enumerate(nodes)], *extract_features(nodes)]
    )


def _build_trees(table: np.ndarray) -> Trees:
    depths = table[:, 1]
    parents = np.where(depths > 0, np.arange(len(table)) - table[:, 0], -1)
    return Trees(parents, depths, table[:, 2:].astype(np.intp))
