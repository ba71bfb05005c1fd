"""Lattice encoding produces the same IDs as the SentencePiece library, and the IDs decode back to the text."""

from __future__ import annotations

import functools
import pickle
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.pieces import with_decoded_text, with_piece_ids
from tillhouse.llm.ragged import RaggedArray

FRAGMENTS = [
    *" \n\r\t\0aeinst.-=*1é中😀𒀀▁",
    "    ",
    "the",
    "ing",
    "tion",
    "aaaa",
    "====",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
    max_size=30,
)

# Protobuf fields appended to the model file to override its model type and whitespace trimming.
AS_UNIGRAM = b"\x12\x02\x18\x01"
TRIMMING_SPACES = b"\x1a\x02\x20\x01"


@functools.cache
def both_models(override=b""):
    model_proto = (
        Path(jobs.tokenizer_path(jobs.PIECE_MODEL_FILE)).read_bytes() + override
    )
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.mark.parametrize("override", [b"", TRIMMING_SPACES])
@settings(deadline=None, max_examples=60)
@given(texts=TEXTS)
def test_bpe_encode_and_decode_match_sentencepiece(override, texts):
    model, reference = both_models(override)
    ids = model.encode(pa.array(texts))
    assert ids.to_arrow().to_pylist() == reference.encode(texts)
    assert model.decode(ids).to_pylist() == [
        reference.decode(piece_ids) for piece_ids in reference.encode(texts)
    ]


def test_all_pieces_and_space_runs_match_sentencepiece():
    model, reference = both_models()
    pieces = reference.id_to_piece(list(range(reference.get_piece_size())))
    texts = [
        *map("".join, zip(pieces, reversed(pieces))),
        *[f"a{' ' * count}b" for count in range(70)],
    ]
    assert model.encode(pa.array(texts)).to_arrow().to_pylist() == reference.encode(
        texts
    )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.text("aehinrst中𒀀", min_size=1, max_size=25).map("t".__add__),
        min_size=1,
        max_size=20,
    )
)
def test_unigram_model_selects_highest_scoring_path(texts):
    model, reference = both_models(AS_UNIGRAM)
    actual = model.encode(pa.array(texts))
    expected = reference.encode(texts)
    assert model.decode(actual).to_pylist() == texts
    for actual_ids, expected_ids in zip(actual.to_arrow().to_pylist(), expected):
        assert sum(reference.get_score(actual_ids)) >= sum(
            reference.get_score(expected_ids)
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 13, 35, 68, 258, 259, 272, 28705, 31999]),
            max_size=6,
        ),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(id_lists):
    model, reference = both_models()
    decoded = model.decode(
        RaggedArray.from_arrow(pa.array(id_lists, pa.list_(pa.int32())))
    )
    assert decoded.to_pylist() == [reference.decode(ids) for ids in id_lists]


@pytest.mark.parametrize("protocol", [4, 5])
def test_model_pickle_round_trip(protocol):
    model, reference = both_models()
    restored = pickle.loads(pickle.dumps(model, protocol))
    assert restored.encode(
        pa.array(["Grüße aus Ulm"])
    ).values.tolist() == reference.encode("Grüße aus Ulm")


def test_handles_edge_case_documents(odd_docs, no_docs):
    model, reference = both_models()
    encoded_df = with_piece_ids(odd_docs, model)
    rows = with_decoded_text(encoded_df, model, text_column="decoded").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.piece_ids == reference.encode(row.text or "")
        assert (row.decoded, row.n_pieces, row.round_trip) == (
            row.text or "",
            len(row.piece_ids),
            True,
        )
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert with_piece_ids(no_docs, model).isEmpty()


def test_decodes_edge_case_ids(table):
    df = table(
        "number int, piece_ids array<int>",
        (0, None),
        (1, []),
        (2, [1, 272, 2]),
        (3, [None, -5, 99_999]),
    )
    decoded_df = with_decoded_text(df, both_models()[0]).drop("piece_ids")
    assert collect_sorted_rows(decoded_df) == [
        (0, ""),
        (1, ""),
        (2, "the"),
        (3, " ⁇ " * 3),
    ]
