"""Tests for secret detection and redaction. All passwords and keys here are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, size

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_operators,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillworks.llm import markov, queries, secret_scan
from tillworks.operators.frames import literal_frame

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2


def plain_spans(text):
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def extract_base_spans(formatted_spans):
    return re.findall(r"(?:assign|access|hex):\d+:\d+", formatted_spans)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, list(enumerate([*EDGE_CASE_TEXTS, *map(prose, range(50))])))
    return markov.train_randomness_model(
        secret_scan.build_training_samples(with_conflicting_columns(docs))
    )


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(3)
    parts = [
        "Token",
        "API_KEY",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "abc",
        HEX,
        HEX[:23],
        ACCESS,
    ]
    texts = [*EDGE_CASE_TEXTS, "token=token = madeup1", f"é {HEX} " * 3000]
    texts += ["".join(rng.choices(parts, k=30)) for _ in range(200)]
    docs = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    result = docs.select(
        "doc_id", secret_scan.format_spans(secret_scan.find_spans("text", model))
    )
    assert [
        extract_base_spans(spans) for _, spans in sorted(collect_rows(result))
    ] == list(map(plain_spans, texts))


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark, model):
    spans = secret_scan.find_spans("text", model)
    docs = documents(spark, [(1, f'😀 token = "{HEX}"')])
    formatted_spans, redacted = docs.select(
        secret_scan.format_spans(spans), secret_scan.redact(col("text"), spans)
    ).first()
    assert extract_base_spans(formatted_spans) == ["assign:2:43", "hex:11:43"]
    assert redacted == '😀 token = "[SECRET]"'


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(4)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = [
        alphanumeric,
        alphanumeric + "+/",
        alphanumeric[26:],
        "0123456789ABCDEF",
    ]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 100]
    names = {
        name
        for module in (F, pytest, re, hashlib, spark.range(0))
        for name in dir(module)
    }
    labelled = [(key, True) for key in keys] + [
        (name, False) for name in names if len(name) >= 16
    ]
    flagged = (size(secret_scan.find_spans("text", model)) > 0).cast("int")
    by_label = literal_frame(spark, labelled, "text string, is_key boolean").groupBy(
        "is_key"
    )
    flagged_rate = dict(collect_rows(by_label.agg(avg(flagged))))
    assert flagged_rate[True] > 0.97
    assert flagged_rate[False] < 0.02


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    cases = {
        **{text: text for text in EDGE_CASE_TEXTS},
        HEX: "[SECRET]",
        f"{ACCESS}{HEX[10:]}abcd": "[SECRET]",
        f'\N{ZERO WIDTH NO-BREAK SPACE}😀 secret="x.{HEX}.y.{HEX}" é {ACCESS}': (
            '\N{ZERO WIDTH NO-BREAK SPACE}😀 secret="[SECRET]" é [SECRET]'
        ),
        "use Zq7Xk2Vw9Jp4Bf8Hs3Ty6Mc1 here": "use [SECRET] here",
        "order 4000123412341234 of getElementsByClassName": (
            "order 4000123412341234 of getElementsByClassName"
        ),
    }
    redacted = secret_scan.redact(col("text"), secret_scan.find_spans("text", model))
    assert (
        dict(
            collect_rows(
                documents(spark, list(enumerate(cases))).select("text", redacted)
            )
        )
        == cases
    )


def test_secret_spans_returns_no_rows_for_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(queries.secret_spans(spark, str(tmp_path))) == []


def test_sample_scan_runs_in_jvm_without_false_positives(spark, sample):
    result = queries.secret_spans(spark, sample)
    assert_no_python_operators(result)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        expected, row = ",".join(plain_spans(text)), rows_by_id.pop(doc_id)
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert row[1:4] == tuple(expected.count(kind) for kind, *_ in REFERENCE_RULES)
        assert bool(row.spans) == bool(expected)
    assert not rows_by_id
