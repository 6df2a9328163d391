"""Tests for text statistics, robust covariance and the quality filter built on them."""

import random
from collections import Counter

import numpy as np
import pytest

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
from tillworks.llm import quality, queries, robust_covariance
from tillworks.operators.frames import literal_frame

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_statistics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    frequency = Counter(trigrams)
    repeats = {
        i + j
        for i, gram in enumerate(trigrams)
        if frequency[gram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeats),
    )
    return doc_id, *counts, len(tokens) < 50 or 2 * len(repeats) > len(tokens)


def test_chi_square_quantiles_match_reference_values():
    assert robust_covariance.chi_square_quantile(0.975, 6) == pytest.approx(
        14.449, abs=0.002
    )
    assert robust_covariance.chi_square_quantile(0.95, 1) == pytest.approx(
        3.841, abs=0.002
    )


def test_covariance_fit_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    inliers = rng.multivariate_normal([5, -2], covariance, 4000)
    outliers = rng.normal([7, -4], 0.2, (1000, 2))
    records = [("mixed", *point) for point in np.vstack([inliers, outliers]).tolist()]
    records += [("equal", 1.0, 2.0)] * 5 + [("single", 0.0, 0.0)]
    points = literal_frame(spark, records, "group string, y double, x double")
    fitted = robust_covariance.fit(points, {"y": 0.01, "x": 0.01})
    models = {row.group: row for row in fitted.collect()}

    assert models.keys() == {"mixed", "equal"}
    assert models["mixed"].center == pytest.approx([5, -2], abs=0.06)
    estimated_covariance = np.linalg.inv(np.reshape(models["mixed"].precision, (2, 2)))
    assert estimated_covariance == pytest.approx(covariance, abs=0.15)
    assert models["equal"].precision == pytest.approx([1e4, 0, 0, 1e4], abs=1e-3)


def test_assess_quality_handles_edge_cases_and_flags_outliers_per_source(
    spark, as_if_large
):
    rng = random.Random(1)
    fuzzed = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "#", "\r\n"], k=n))
        for n in range(90)
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzzed, prose(1, 30_000), prose(2, 60), prose(2, 49)]
    records = [(None, text, "odd", None) for text in texts] + [
        (7, prose(3), "rare", "web")
    ] * 2
    records += [(100 + i, prose(i), None, "web") for i in range(300)]
    # Synthetic uppercase text is normal in one source and an outlier in the others.
    records += [(500 + i, prose(i).upper(), None, "telegrams") for i in range(50)]
    records += [(1, prose(1).upper(), None, "web"), (2, prose(2).upper(), None, "tiny")]
    records += [(3, prose(3), None, "tiny")]

    result = quality.assess_quality(with_conflicting_columns(documents(spark, records)))
    assert_rows_equal(
        result.select(*BASE_COLUMNS),
        [reference_statistics(*record[:2]) for record in records],
    )
    assert_rows_equal(
        result.filter("doc_id > 0 AND NOT kept").select("doc_id"), [(1,), (2,)]
    )
    assert_rows_equal(
        result.filter("doc_id = 7").select("kept", "distance"), [(True, None)] * 2
    )
    assert collect_rows(result.filter("base_failed AND kept")) == []


def test_assess_quality_returns_no_rows_for_empty_input(spark):
    assert collect_rows(quality.assess_quality(documents(spark, []))) == []


def test_quality_verdicts_match_held_out_labels_on_sample(spark, sample):
    result = queries.quality_verdicts(spark, sample)
    assert_no_python_operators(result)
    corpus = read_sample_rows(sample, "documents", "doc_id", "text")
    assert_rows_equal(
        result.select(*BASE_COLUMNS), [reference_statistics(*row) for row in corpus]
    )
    kept_by_id = dict(
        collect_rows(result.filter("NOT base_failed").select("doc_id", "kept"))
    )
    labels = [
        row
        for row in read_sample_rows(sample, "labels", "doc_id", "quality")
        if row[0] in kept_by_id
    ]
    assert np.mean([kept_by_id[doc_id] for doc_id, is_good in labels if is_good]) > 0.99
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, is_good in labels if not is_good])
        < 0.05
    )
