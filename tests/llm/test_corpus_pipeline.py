"""Integration tests for the corpus pipeline stages."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows
from tillworks.llm.queries import BYTE_TOKENIZER
from tillworks.sources.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark):
    clean = [(i, prose(i), "en", ["web", "books", None][i % 3]) for i in range(90)]
    clean += [(None, prose(90), None, None), (91, prose(91, 20_000), "en", "web")]
    # The password and the low-quality texts are synthetic test data.
    secret_doc = (100, f"{prose(100, 300)} password = madeup-secret", "en", "web")
    duplicates = [
        clean[0],
        (101, *clean[1][1:]),
        (102, f"{prose(2)} Again.", "en", "web"),
    ]
    low_quality = [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, "short"),
        (300, prose(3).replace(" ", "$$$ ")),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean, secret_doc, *duplicates, *low_quality])
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    _, filtered, deduplicated, redacted, mixed, packed = results

    assert all(result.columns == docs.columns for result in results[:-1])
    assert_rows_equal(
        filtered.select(docs.columns[:5]),
        documents(spark, [*clean, secret_doc, *duplicates]),
    )
    assert_rows_equal(
        deduplicated.select(docs.columns[:5]), documents(spark, [*clean, secret_doc])
    )
    redacted_doc = (
        100,
        secret_doc[1].replace("madeup-secret", "[SECRET]"),
        "en",
        "web",
    )
    assert_rows_equal(
        redacted, with_conflicting_columns(documents(spark, [*clean, redacted_doc]))
    )
    row_counts = Counter(collect_rows(mixed))
    assert row_counts.keys() <= set(collect_rows(redacted))
    assert set(row_counts.values()) == {1, 2}
    assert_rows_equal(
        packed.filter("start = 0").select("doc_id", "doc_tokens"),
        [
            (row[0], len(reference_token_ids(BYTE_TOKENIZER, row[1])) + 1)
            for row in row_counts.elements()
        ],
    )


def test_dedup_and_redaction_preserve_unfiltered_edge_case_texts(spark):
    docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    assert_rows_equal(corpus_pipeline.drop_near_duplicates(spark, docs, "unused"), docs)
    assert_rows_equal(corpus_pipeline.redact_secrets(spark, docs, "unused"), docs)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
