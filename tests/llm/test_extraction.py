"""Tests for HTML parsing, message passing on trees and main text extraction."""

import html
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.hand_made_pages import EXPECTED_MAIN_TEXTS
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows
from tillworks.llm import extraction, layouts, markup, queries
from tillworks.llm.tree_model import TreeModel, Trees
from tillworks.operators.frames import literal_frame

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        ("1 < 2 &amp;lt; &#x1F600;&nbsp;&#" + "9" * 5000 + ";", ["1 < 2 &lt; 😀 �"]),
        ("a<!-- <p>b --><SCRIPT>'<p>c'</script >d<style>e", ["ad"]),
        ("<svg/>a<svg><text>b</text></svg></div><p title='>'>c<a href=", ["a", "c"]),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000, ["deep"]),
        ('<a b="' * 50_000, []),
    ],
    ids=["inline", "references", "unshown", "broken", "deep", "unclosed"],
)
def test_parser_handles_arbitrary_markup(page, blocks):
    assert markup.parse(page).blocks() == blocks


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, 3, -1, 6])
    trees = Trees(
        parents, np.array([0, 1, 1, 2, 2, 3, 0, 1]), rng.integers(9, size=(8, 2))
    )
    model = TreeModel(rng.normal(size=9), rng.normal(size=(2, 2)))
    states = np.array(list(product([0, 1], repeat=8)))
    edges = (2 * states[:, parents] + states)[:, parents >= 0]
    scores = states @ model.weights[trees.features].sum(1) + model.edges.flat[
        edges
    ].sum(1)
    probabilities = np.exp(scores) / np.exp(scores).sum()

    node_marginals, edge_counts, log_partition = model.marginals(trees)
    assert log_partition == pytest.approx(np.log(np.exp(scores).sum()))
    assert node_marginals == pytest.approx(probabilities @ states)
    assert edge_counts.ravel() == pytest.approx(
        [probabilities @ (edges == n).sum(1) for n in range(4)]
    )


def test_model_trained_without_crawl_data_handles_unseen_and_edge_case_pages(spark):
    empty_df = literal_frame(spark, [], PAGES_SCHEMA)
    model = extraction.train_extraction_model(layouts.generate_labelled_pages(empty_df))
    assert collect_rows(extraction.extract_main_text(empty_df, model)) == []

    records = [
        (i or None, None, page) for i, page in enumerate(EXPECTED_MAIN_TEXTS)
    ] * 2
    pages = with_conflicting_columns(
        literal_frame(spark, records, PAGES_SCHEMA)
    ).withColumn("text", lit(1))
    expected = [
        (*key, EXPECTED_MAIN_TEXTS[page], len(EXPECTED_MAIN_TEXTS[page]))
        for *key, page in records
    ]
    assert_rows_equal(extraction.extract_main_text(pages, model), expected)


def test_extracts_article_text_from_sample_pages(spark, sample):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = read_sample_rows(sample, "pages", "page_id", "url", "html")
    expected = [
        (*key, extract_article(page), len(extract_article(page)))
        for *key, page in pages
    ]
    assert_rows_equal(queries.main_texts(spark, sample), expected)
