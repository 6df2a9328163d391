"""Tests for sequence packing in Hilbert curve order."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, sample_dir
from tillworks.llm import packing, queries
from tillworks.llm.encoding import tokenizer_file
from tillworks.llm.queries import BYTE_TOKENIZER


def pack(docs, sequence_length):
    return packing.pack_documents(
        docs, tokenizer_file(BYTE_TOKENIZER), 1, sequence_length
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_tokens_are_packed_exactly_once_without_gaps(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, prose(1, 9000)),
        (21, "x"),
        (21, "y"),
    ]
    records += [(30, prose(2))] * 3
    docs = with_conflicting_columns(documents(spark, records))
    pieces = pack(docs, 64).orderBy("sequence_id", "offset").collect()

    position, tokens_by_doc = 0, defaultdict(list)
    for piece in pieces:
        assert divmod(position, 64) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(piece.ids) // 4 <= 64 - piece.offset
        tokens_by_doc[piece.doc_id, position - piece.start] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
        position += piece.length
    expected = Counter(
        (doc_id, *reference_token_ids(BYTE_TOKENIZER, text), 1)
        for doc_id, text in records
    )
    assert (
        Counter(
            (doc_id, *token_ids) for (doc_id, _), token_ids in tokens_by_doc.items()
        )
        == expected
    )
    assert [piece.copy for piece in pieces] == sorted(piece.copy for piece in pieces)
    assert (
        pack(docs.coalesce(1), 64).orderBy("sequence_id", "offset").collect() == pieces
    )


@pytest.mark.parametrize(("text", "n_stored"), [("a b", 8), ("a b c", 4)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, text, n_stored):
    token_ids = [*reference_token_ids(BYTE_TOKENIZER, text), 1]
    expected_bytes = np.array([*token_ids, *[9] * 8][:n_stored], "<u4").tobytes()
    actual = packing.assemble_sequences(
        pack(documents(spark, [(5, text)]), 8), pad_id=9, sequence_length=8
    )
    assert_rows_equal(actual, [(0, expected_bytes, len(token_ids), [5], [0])])


def test_empty_corpus_returns_no_pieces(spark):
    assert collect_rows(pack(documents(spark, []), 8)) == []


def test_sample_corpus_packing_preserves_tokens_and_clusters_by_language(spark):
    data_dir = sample_dir("sf0.001")
    corpus = read_sample_rows(data_dir, "documents", "doc_id", "text", "lang")
    token_ids = {
        doc_id: np.array([*reference_token_ids(BYTE_TOKENIZER, text), 1], "<u4")
        for doc_id, text, _ in corpus
    }
    pieces = (
        queries.packed_pieces(spark, data_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )

    lang_by_doc = {doc_id: lang for doc_id, _, lang in corpus}
    packed_langs = [lang_by_doc[piece.doc_id] for piece in pieces if piece.start == 0]
    random_baseline = sum(
        (count / len(packed_langs)) ** 2 for count in Counter(packed_langs).values()
    )
    assert (
        np.mean([left == right for left, right in pairwise(packed_langs)])
        > random_baseline + 0.15
    )
