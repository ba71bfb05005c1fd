"""Batch text encoding for SentencePiece models, using a suffix array and a piece lattice.

The distinct chunks in a batch are concatenated and indexed with a suffix array. A binary search for each piece finds
its occurrences, which become the lattice edges. The edges are sorted by position and relaxed from left to right:

* For a unigram model, an edge is selected if it gives the best score so far (Viterbi).
* For a BPE model, scores are merge ranks and are not additive. However, the BPE output is the only sequence in which
  every adjacent pair is compatible, meaning BPE encodes the pair's text as that same pair (Berglund and van der Merwe,
  2023). An edge is therefore selected if it is compatible with the preceding selected edge, which gives exactly the
  same ids as pairwise merging.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tillhouse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from tillhouse.llm.suffixes import suffix_array
from tillhouse.llm.words import encode_by_chunks

_SPACE_MARK = "▁"
# Protobuf field numbers and enum values for the model's specs, model type, normalizer settings and piece types.
_TRAINER, _NORMALIZER = 2, 3
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_TRIMS_SPACES = 4
_PIECE = 1
_PIECE_TYPE = 3
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_BYTE = 6
# A unigram model scores an unknown character as its minimum piece score minus this penalty, and decodes it as below.
_UNKNOWN_PENALTY = 10
_UNKNOWN_TEXT = " ⁇ "
_NO_MERGE_RANK = np.iinfo(np.int32).max


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    stream = iter(message)

    def read_varint(first_byte: int) -> int:
        return (
            first_byte
            if first_byte < 128
            else first_byte - 128 + 128 * read_varint(next(stream))
        )

    for first_byte in stream:
        field_number, wire_type = divmod(read_varint(first_byte), 8)
        if wire_type == 0:
            yield field_number, read_varint(next(stream))
        else:
            yield field_number, bytes(
                itertools.islice(
                    stream, {1: 8, 5: 4}.get(wire_type) or read_varint(next(stream))
                )
            )


class _MergeHistories:
    """The BPE merge history of each piece: the next merge rank and the first and last symbols at every step."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        if not all(char in ids for piece in ids for char in piece):
            raise ValueError("every character of a BPE piece must be a piece itself")
        rank_by_id = np.unique(-scores, return_inverse=True)[1].tolist()
        ranks = {piece: rank_by_id[piece_id] for piece, piece_id in ids.items()}
        self._size = len(scores)
        self._steps = max(map(len, ids))
        histories = np.full((len(scores), self._steps, 3), _NO_MERGE_RANK, np.int32)
        merges = {}
        self.reachable = {}
        for piece, piece_id in ids.items():
            splits = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
            merges |= {
                ids[a] * self._size + ids[b]: ranks[piece]
                for a, b in splits
                if a in ids and b in ids
            }
            symbols, steps = list(piece), []
            while True:
                pair_ranks = [
                    ranks.get(a + b, _NO_MERGE_RANK)
                    for a, b in itertools.pairwise(symbols)
                ]
                steps.append(
                    (
                        rank := min(pair_ranks, default=_NO_MERGE_RANK),
                        ids[symbols[0]],
                        ids[symbols[-1]],
                    )
                )
                if rank == _NO_MERGE_RANK:
                    break
                merge_idx = pair_ranks.index(rank)
                symbols[merge_idx : merge_idx + 2] = [
                    symbols[merge_idx] + symbols[merge_idx + 1]
                ]
            histories[piece_id, : len(steps)] = steps
            if len(symbols) == 1:
                self.reachable[piece] = piece_id
        self._ranks, self._firsts, self._lasts = histories.reshape(-1, 3).T.copy()
        self._pairs = pd.Index(merges, dtype=np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_MERGE_RANK])

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes the concatenated text of each pair of pieces as that same pair.

        Replays both merge histories in rank order, leftmost first on ties, until the next merge would cross the
        boundary between the pieces or no merges remain.
        """
        codes, pairs = pd.factorize(left_ids.astype(np.int64) * self._size + right_ids)
        left, right = (
            piece_ids * self._steps for piece_ids in np.divmod(pairs, self._size)
        )
        is_compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            boundary_pair = (
                self._lasts[left].astype(np.int64) * self._size + self._firsts[right]
            )
            boundary_rank = self._pair_ranks[self._pairs.get_indexer(boundary_pair)]
            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            crosses = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_compatible[pending[crosses]] = False
            active = ~crosses & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            left_first = left_rank <= right_rank
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return is_compatible[codes]


class PieceModel:
    """A BPE or unigram SentencePiece model parsed from serialized ``content``. User-defined symbols are unsupported."""

    def __init__(self, content: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        piece_types = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _fields(content):
            if field_number == _PIECE:
                piece_types.append(dict(_fields(value)).get(_PIECE_TYPE, _NORMAL))
            elif field_number in specs:
                specs[field_number].update(_fields(value))
        model_type = specs[_TRAINER].get(_MODEL_TYPE, _UNIGRAM)
        normalizer_spec = specs[_NORMALIZER]
        if model_type not in (_UNIGRAM, _BPE) or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "only BPE and unigram models without user-defined or unused pieces are supported"
            )
        self._adds_prefix = bool(normalizer_spec.get(_ADDS_PREFIX, True))
        self._trims_spaces = bool(normalizer_spec.get(_TRIMS_SPACES, True))
        self._normalizer = (
            processor
            if normalizer_spec.get(_CHARACTER_MAP) or self._trims_spaces
            else None
        )

        pieces = [
            piece.replace(_SPACE_MARK, " ")
            for piece in processor.id_to_piece(list(range(len(piece_types))))
        ]
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _NORMAL
        }
        self._unknown = processor.unk_id()
        self._scores = np.array(
            processor.get_score(list(range(len(piece_types)))), np.float32
        )
        self._scores[self._unknown] = (
            self._scores[list(ids.values())].min() - _UNKNOWN_PENALTY
        )
        self._histories = (
            _MergeHistories(ids, self._scores) if model_type == _BPE else None
        )
        self._index_pieces(self._histories.reachable if self._histories else ids)

        byte_ids = {
            int(pieces[i][1:-1], 16): i
            for i, kind in enumerate(piece_types)
            if kind == _BYTE
        }
        self._byte_ids = (
            np.array([byte_ids[byte] for byte in range(256)], np.int32)
            if byte_ids
            else None
        )
        surfaces = [
            b"" if kind == _CONTROL else piece.encode()
            for piece, kind in zip(pieces, piece_types)
        ]
        surfaces[self._unknown] = _UNKNOWN_TEXT.encode()
        for byte, piece_id in byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = RaggedArray(
            np.frombuffer(b"".join(surfaces), np.uint8),
            lengths_to_offsets(list(map(len, surfaces))),
        )
        self._opens_word = np.array(
            [
                kind == _NORMAL and piece[0] == " "
                for piece, kind in zip(pieces, piece_types)
            ]
        )

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model from a local file. The file only needs to exist on the machine that submits the job."""
        return cls(Path(path).read_bytes())

    def _index_pieces(self, ids: dict[str, int]) -> None:
        """Build the search keys for each piece. Symbol 0 terminates a chunk, and symbol 1 is any unknown character."""
        pieces = pa.array(sorted(ids))
        chars = RaggedArray.code_points(pieces)
        encoded = RaggedArray.utf8(pieces)
        self._alphabet = np.unique(chars.values)
        self._depth = int(chars.lengths.max())
        self._searched_ids = np.array([ids[piece] for piece in sorted(ids)], np.int32)
        self._lengths = np.ones(len(self._scores), np.int32)
        self._lengths[self._searched_ids] = chars.lengths
        keys = np.zeros((len(ids), self._depth), np.uint16)
        keys[chars.owners(), concat_ranges(0, chars.lengths)] = (
            np.searchsorted(self._alphabet, chars.values) + 2
        )
        # Big-endian symbols sort bytewise. Padding a key with 0 and 0xFFFF bounds the suffixes that start with it.
        self._lowest, self._highest = (
            np.where(keys == 0, padding, keys)
            .astype(">u2")
            .view(f"S{2 * self._depth}")
            .ravel()
            for padding in (0, 0xFFFF)
        )

        # Text can be split at a character boundary if no piece contains the byte pair that spans it.
        self._may_cut = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        pair_ends = concat_ranges(encoded.offsets[:-1] + 1, encoded.lengths - 1)
        self._may_cut[
            encoded.values[pair_ends - 1].astype(int) * 256 + encoded.values[pair_ends]
        ] = False

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as a list of piece ids."""
        if self._normalizer:
            texts = pa.array(
                [self._normalizer.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        data = RaggedArray.utf8(pc.replace_substring(texts, _SPACE_MARK, " "))
        if self._adds_prefix and not self._normalizer:
            is_nonempty = data.lengths > 0
            prefixed = np.insert(data.values, data.offsets[:-1][is_nonempty], ord(" "))
            data = RaggedArray(prefixed, lengths_to_offsets(data.lengths + is_nonempty))
        byte_pairs = np.roll(data.values, 1).astype(np.uint16) << 8 | data.values
        ids = encode_by_chunks(data, self._may_cut[byte_pairs], self._encode_chunks)
        if self._byte_ids is not None:
            return ids
        # Without byte fallback, consecutive unknown characters collapse into a single id.
        is_repeated_unknown = (ids.values == self._unknown) & (
            np.roll(ids.values, 1) == self._unknown
        )
        is_repeated_unknown[ids.offsets[:-1][ids.lengths > 0]] = False
        return ids.where(~is_repeated_unknown)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each list of ids to text. Out-of-vocabulary ids decode as unknown, and invalid UTF-8 as U+FFFD."""
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < len(self._scores)),
            ids.values,
            self._unknown,
        )
        ids = RaggedArray(valid_ids, ids.offsets).where(
            (self._surfaces.lengths > 0)[valid_ids]
        )
        if self._trims_spaces:
            content_offsets = lengths_to_offsets(
                self._surfaces.lengths[ids.values] - self._opens_word[ids.values]
            )
            ids = ids.where(
                content_offsets[1:] > content_offsets[ids.offsets[ids.owners()]]
            )
        data = ids.substitute(self._surfaces)
        starts = np.zeros(len(ids), int)
        if self._adds_prefix or self._trims_spaces:
            starts[ids.lengths > 0] = self._opens_word[
                ids.values[ids.offsets[:-1][ids.lengths > 0]]
            ]
        raw = data.values.tobytes()
        bounds = zip((data.offsets[:-1] + starts).tolist(), data.offsets[1:].tolist())
        return pa.array(
            [raw[start:stop].decode(errors="replace") for start, stop in bounds],
            pa.string(),
        )

    def _encode_chunks(self, chunks: pa.Array) -> RaggedArray:
        chars = RaggedArray.code_points(chunks)
        symbol_lookup = np.ones(sys.maxunicode + 1, np.uint16)
        symbol_lookup[self._alphabet] = np.arange(len(self._alphabet)) + 2
        offsets = lengths_to_offsets(chars.lengths + 1)
        symbols = np.insert(symbol_lookup[chars.values], chars.offsets[1:], 0)
        best_ids = self._relax(
            *self._edges(symbols), concat_ranges(0, chars.lengths + 1)
        )

        # Backtrack from the end of each chunk to recover its path.
        is_end = np.zeros(len(symbols), bool)
        ends = offsets[1:] - 1
        starts = offsets[:-1]
        while len(ends):
            is_end[ends] = True
            ends = ends - self._lengths[best_ids[ends]]
            ends, starts = ends[ends > starts], starts[ends > starts]
        paths = RaggedArray(best_ids, offsets).where(is_end)
        if self._byte_ids is None:
            return paths

        is_unknown = paths.values == self._unknown
        code_points = np.insert(chars.values, chars.offsets[1:], 0)[
            np.flatnonzero(is_end)[is_unknown] - 1
        ]
        id_counts = np.ones(len(paths.values), int)
        id_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(paths.values, id_counts)
        ids[np.repeat(is_unknown, id_counts)] = self._byte_ids[
            list(code_points.tobytes().decode("utf-32-le").encode())
        ]
        return RaggedArray(ids, lengths_to_offsets(id_counts)[paths.offsets])

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of each piece match, plus an unknown edge for each character that is not a piece."""
        order, _ = suffix_array(symbols, self._depth)
        padded = np.pad(symbols, (0, self._depth)).astype(">u2")
        suffixes = np.ndarray(len(symbols), self._lowest.dtype, padded, strides=(2,))[
            order
        ]
        first_match = np.searchsorted(suffixes, self._lowest, "left")
        counts = np.searchsorted(suffixes, self._highest, "right") - first_match
        starts = order.astype(np.int32)[concat_ranges(first_match, counts)]
        ids = np.repeat(self._searched_ids, counts)

        is_unknown = symbols > 0
        is_unknown[starts[self._lengths[ids] == 1]] = False
        unknown_starts = np.flatnonzero(is_unknown).astype(np.int32)
        return np.append(starts, unknown_starts), np.append(
            ids, np.full(len(unknown_starts), self._unknown, np.int32)
        )

    def _relax(
        self, starts: np.ndarray, ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the piece id of the best edge ending at each position. ``positions`` are relative to their chunk.

        Vectorized across chunks: step ``n`` relaxes the edges that start at the ``n``-th character of any chunk.
        """
        steps = positions.astype(np.min_scalar_type(positions.max(initial=0)))[starts]
        order = np.argsort(steps, kind="stable")
        starts, ids = starts[order], ids[order]
        best_ids = np.full(len(positions), -1, np.int32)
        best_scores = np.where(positions == 0, 0, -np.inf)
        for step, (start, stop) in enumerate(
            itertools.pairwise(lengths_to_offsets(np.bincount(steps)).tolist())
        ):
            edge_starts = starts[start:stop]
            piece_ids = ids[start:stop]
            edge_ends = edge_starts + self._lengths[piece_ids]
            if self._histories:
                selected = (
                    self._histories.stay_apart(best_ids[edge_starts], piece_ids)
                    if step
                    else slice(None)
                )
            else:
                candidate_scores = best_scores[edge_starts] + self._scores[piece_ids]
                selected = candidate_scores > best_scores[edge_ends]
                best_scores[edge_ends[selected]] = candidate_scores[selected]
            best_ids[edge_ends[selected]] = piece_ids[selected]
        return best_ids
