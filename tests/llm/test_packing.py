"""Tests for best-fit sequence packing and lossless recovery of documents from the packed sequences."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_ROWS, prose
from tillhouse.llm import jobs
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.packing import (
    as_matrix,
    best_fit_decreasing,
    pack_documents,
    position_dtype,
    write_packed,
)

FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\x1c1aé😀|",
    "  ",
    "'s",
    " the",
    " <cut>",
    " <cut> |",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.load(jobs.tokenizer_path(jobs.BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def second_opinion():
    reference_tokenizer = Tokenizer.from_file(jobs.tokenizer_path("byte_bpe_50k.json"))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(tokenizer, second_opinion, texts):
    expected = [
        [*second_opinion.encode(text, add_special_tokens=False).ids, tokenizer.end_id]
        for text in texts
    ]
    assert tokenizer.encode(pa.array(texts)).to_arrow().to_pylist() == expected


@pytest.mark.parametrize("character", [" ", "é", "😀"])
def test_long_character_run_is_encoded_losslessly(tokenizer, character):
    text = "a" + character * (1_500_000 // len(character.encode()))
    assert tokenizer.decode(tokenizer.encode(pa.array([text])).values) == text


@settings(deadline=None)
@given(st.data(), st.integers(1, 33))
def test_best_fit_decreasing_matches_naive_implementation(data, capacity):
    lengths = np.array(data.draw(st.lists(st.integers(1, capacity))), int)
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    assert sorted(
        np.bincount(best_fit_decreasing(lengths, capacity), lengths)
    ) == sorted(bin_loads)


@pytest.mark.parametrize(("length", "pool_tokens"), [(128, 10**6), (7, 1)])
def test_documents_round_trip_through_packed_files(
    table, tokenizer, tmp_path, length, pool_tokens
):
    texts = [prose(seed, seed % 70) for seed in range(200)] + [
        prose(0, 3000),
        " a" * (length - 1),
        " a" * length,
    ]
    docs = table(DOCS_SCHEMA, *enumerate(texts)).coalesce(2)
    rows = write_packed(
        docs,
        tokenizer,
        f"{tmp_path}/ids",
        sequence_length=length,
        pool_tokens=pool_tokens,
    ).collect()
    ids = as_matrix((row.input_ids for row in rows), length, tokenizer.id_type)
    positions = as_matrix(
        (row.position_ids for row in rows), length, position_dtype(length)
    )

    segments = defaultdict(dict)
    for row, input_ids, position_ids in zip(rows, ids, positions):
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, row.n_tokens)
        assert (input_ids[row.n_tokens :] == tokenizer.end_id).all()
        for doc_id, offset, (start, stop) in zip(
            row.doc_ids, row.doc_offsets, itertools.pairwise(row.cu_seqlens)
        ):
            assert position_ids[start:stop].tolist() == list(range(stop - start))
            segments[doc_id][offset] = input_ids[start:stop]
    for doc_id, text in enumerate(texts):
        doc_tokens = np.concatenate(
            [segment for _, segment in sorted(segments[doc_id].items())]
        )
        assert tokenizer.decode(doc_tokens) == text
        assert sorted(segments[doc_id]) == list(range(0, len(doc_tokens), length))
    assert len({(row.shard, row.sequence) for row in rows}) == len(rows)
    assert sum(row.n_tokens for row in rows) > 0.97 * ids.size


def test_edge_case_documents(odd_docs, no_docs, tokenizer):
    rows = pack_documents(odd_docs, tokenizer).collect()
    packed_doc_ids = [
        doc_id
        for row in rows
        for doc_id, offset in zip(row.doc_ids, row.doc_offsets)
        if offset == 0
    ]
    assert sorted(map(str, packed_doc_ids)) == sorted(
        str(doc_id) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert sum(row.n_tokens for row in rows) == len(
        tokenizer.encode(pa.array(text for _, text in EDGE_CASE_ROWS)).values
    )
    assert pack_documents(no_docs, tokenizer).isEmpty()
