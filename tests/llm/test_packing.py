"""Test that sequence packing preserves every token, leaves no gaps and needs little padding."""

import numpy as np
import pytest

from formloom.llm.packing import (
    SequencePacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from tests.llm.samples import make_documents_df, prose
from tests.plain.terms import group_by


def ids_in(*rows):
    return np.frombuffer(b"".join(row.token_ids for row in rows), "<u4").tolist()


def test_packer_uses_best_fit_and_evicts_fullest_window():
    def place_pieces(*lengths):
        closed_windows = packer.place(
            Piece(0, 0, length, length, b"") for length in lengths
        )
        return [[piece.length for piece in pieces] for pieces in closed_windows]

    packer = SequencePacker(capacity=10, limit=2)
    assert place_pieces(5, 7, 2) == []
    assert place_pieces(6) == [[7, 2]]
    assert place_pieces(10, 4) == [[10], [6, 4]]
    assert [[piece.length for piece in pieces] for pieces in packer.leftovers()] == [
        [5]
    ]


@pytest.mark.parametrize(("length", "open_windows"), [(64, 1), (1024, 4)])
def test_packs_each_token_exactly_once(
    odd_documents, odd_texts, ids_of_text, length, open_windows
):
    pieces = pack_documents(odd_documents, length, open_windows).collect()
    pieces_by_doc = group_by(sorted(pieces), lambda piece: piece.doc_id)
    assert list(pieces_by_doc) == list(odd_texts)
    for doc_id, doc_pieces in pieces_by_doc.items():
        expected_ids = ids_of_text(odd_texts[doc_id])
        assert ids_in(*doc_pieces) == expected_ids
        assert all(
            expected_ids[p.start : p.start + p.length] == ids_in(p) for p in doc_pieces
        )
        assert {piece.doc_tokens for piece in doc_pieces} == {len(expected_ids)}
    for sequence in group_by(pieces, lambda piece: piece.sequence_id).values():
        offsets, lengths = zip(
            *sorted((p.offset, p.length) for p in sequence), strict=True
        )
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
        assert sum(lengths) <= length


def test_merges_partial_sequences_across_partitions(spark):
    documents = make_documents_df(spark, [(n, "tiny") for n in range(8)]).repartition(4)
    assert pack_documents(documents).select("sequence_id").distinct().count() == 1


def test_padding_is_below_two_percent(spark):
    documents = make_documents_df(
        spark, [(n, prose(n, 5 + n * 37 % 300)) for n in range(600)]
    )
    fill_ratio_expr = "sum(length) / count(DISTINCT sequence_id) / 1024"
    assert pack_documents(documents).selectExpr(fill_ratio_expr).first()[0] > 0.98


def test_pads_sequences_unless_length_is_power_of_two(spark, ids_of_text):
    texts = ["a b c d e f g", "a b c d e f g h i"]
    pieces = pack_documents(make_documents_df(spark, enumerate(texts)), 16)
    sequences = assemble_sequences(pieces, 16, pad_id=300).orderBy("n_tokens").collect()
    eight_tokens, ten_tokens = map(ids_of_text, texts)
    assert list(map(ids_in, sequences)) == [eight_tokens, ten_tokens + [300] * 6]
    assert [(row.doc_ids, row.offsets) for row in sequences] == [([0], [0]), ([1], [0])]


def test_empty_input_returns_no_pieces(no_documents):
    assert pack_documents(no_documents).isEmpty()
