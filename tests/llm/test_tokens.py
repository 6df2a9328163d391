"""Tests for the encoder, random-access token files and token counts of long texts."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, sample_dir
from tillworks.llm import direct_codes, encoding, queries, token_files
from tillworks.llm.encoding import Encoder, encoder_for, tokenizer_file
from tillworks.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillworks.llm.token_counts import count_tokens

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER]
)
FRAGMENTS = [
    *" \t\r\n\x0b\x1c\x85\xa0 '.,<|>-aZsl1éßİſ×÷Σя́日😀",
    "'ll",
    "<|endoftext|>",
]


def encode_each(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:stop].tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]


@parametrize_tokenizers
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=8)
)
def test_cached_encoding_matches_full_text_tokenization(name, texts):
    encoder = encoder_for(Path(tokenizer_file(name)).read_bytes())
    assert encode_each(encoder, texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 200)
    encoder = Encoder(Path(tokenizer_file(BYTE_TOKENIZER)).read_bytes())
    for text in map(prose, [1, 2, 1, 3]):
        assert encode_each(encoder, [text]) == [
            reference_token_ids(BYTE_TOKENIZER, text)
        ]


def test_encoder_falls_back_to_full_text_when_splitting_is_unsupported():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str().encode())
    assert encode_each(encoder, [prose(1)]) == [tokenizer.encode(prose(1)).ids]


@pytest.mark.parametrize("size", [1, 7, 8, 511, 512, 513, 40_000])
def test_direct_codes_round_trip_any_range(size):
    rng = np.random.default_rng(size)
    ids = (rng.zipf(1.2, size) % 200_000).astype("<u4")
    encoded = direct_codes.encode(ids)
    reader = direct_codes.Reader(lambda n, offset: encoded[offset : offset + n])
    for start, stop in [
        (0, size),
        *np.sort(rng.integers(0, size + 1, (50, 2))).tolist(),
    ]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_direct_codes_compress_ids_and_point_lookups_read_few_bytes():
    ids = (np.random.default_rng(0).zipf(1.2, 1_000_000) % 50_000).astype("<u2")
    encoded, read_sizes = direct_codes.encode(ids), []
    reader = direct_codes.Reader(
        lambda n, offset: read_sizes.append(n) or encoded[offset : offset + n]
    )
    assert len(encoded) < 0.8 * ids.nbytes
    for position in (0, int(ids.argmax()), len(ids) - 1):
        read_sizes.clear()
        assert reader.ids(position, position + 1).item() == ids[position]
        assert sum(read_sizes) < 500


def test_token_files_round_trip_edge_case_rows_in_order(spark, tmp_path):
    records = [
        (None, "no id"),
        (-4, "b"),
        (-4, "b"),
        (-4, "c"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    records.append((2**62, prose(1, 30_000)))
    out_dir = str(tmp_path / "with space")
    docs = with_conflicting_columns(documents(spark, records))
    token_files.write_tokens(
        docs, out_dir, tokenizer_file(WORD_TOKENIZER), 1, segment_tokens=10
    )
    Path(out_dir, "part-00000000-lost-attempt.dac").write_bytes(b"TDAC")

    expected = [
        (doc_id, [*reference_token_ids(WORD_TOKENIZER, text), 1])
        for doc_id, text in records
    ]
    stored = collect_rows(token_files.read_tokens(spark, out_dir).orderBy("start"))
    assert [
        (row[0], np.frombuffer(row[3], "<u4").tolist()) for row in stored
    ] == expected

    stream = [token for _, ids in expected for token in ids]
    positions = spark.range(-97, len(stream) + 500, 97).toDF("position")
    assert_rows_equal(
        token_files.lookup_tokens(positions, out_dir), list(enumerate(stream))[::97]
    )
    with pytest.raises(FileExistsError):
        token_files.write_tokens(docs, out_dir, tokenizer_file(WORD_TOKENIZER), 1)


def test_sample_corpus_round_trips_across_multiple_segments(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    data_dir = sample_dir("sf0.001")
    doc_ids, texts = zip(
        *sorted(read_sample_rows(data_dir, "documents", "doc_id", "text")), strict=True
    )
    token_ids = [
        np.array([*reference_token_ids(WORD_TOKENIZER, text), 1], "<u4")
        for text in texts
    ]
    sizes = list(map(len, token_ids))
    spans = list(zip(doc_ids, accumulate(sizes, initial=0), sizes, strict=False))
    expected = [
        (*span, zlib.crc32(ids)) for span, ids in zip(spans, token_ids, strict=True)
    ]
    assert_rows_equal(queries.addressable_tokens(spark, data_dir), expected)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    token_files.write_tokens(
        docs, str(tmp_path), tokenizer_file(WORD_TOKENIZER), 1, 5000
    )
    expected = [
        (*span, ids.tobytes()) for span, ids in zip(spans, token_ids, strict=True)
    ]
    assert_rows_equal(token_files.read_tokens(spark, str(tmp_path)), expected)


def test_empty_corpus_has_no_tokens(spark, tmp_path):
    docs = documents(spark, [])
    tokenizer = tokenizer_file(BYTE_TOKENIZER)
    token_files.write_tokens(docs, str(tmp_path), tokenizer, 1)
    assert collect_rows(token_files.read_tokens(spark, str(tmp_path))) == []
    assert collect_rows(count_tokens(docs, tokenizer)) == []


@parametrize_tokenizers
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng = np.random.default_rng(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(1, 3000)[:size] for size in (100, 101, 200, 203, 20_000)),
        *("".join(rng.choice(FRAGMENTS, 600)) for _ in range(60)),
        prose(2) + " " * 900 + prose(3),
        "<|endoftext|>" * 80,
        "日本語。" * 300,
    ]
    records = [*enumerate(texts), (None, texts[-1]), (7, texts[7])]
    docs = with_conflicting_columns(documents(spark, records))
    assert_rows_equal(
        count_tokens(docs, tokenizer_file(name), chunk_chars=100, overlap=24),
        [
            (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
            for doc_id, text in records
        ],
    )


def test_token_counts_match_reference_on_sample(spark, sample):
    expected = [
        (
            doc_id,
            len(text.encode()),
            count := len(reference_token_ids(BYTE_TOKENIZER, text)),
            count > 1024,
        )
        for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text")
    ]
    assert_rows_equal(queries.token_counts(spark, sample), expected)
