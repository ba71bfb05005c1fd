"""Byte-level BPE tokenization, which encodes any text losslessly."""

from __future__ import annotations

import base64
import functools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.words import encode_by_chunks

# GPT-2 style pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex engine cannot handle unbounded runs of one character class, so runs are split after this many bytes.
MAX_CHUNK_BYTES = 100_000
# The pattern always splits before a space followed by a visible character. In UTF-8, non-ASCII whitespace
# starts with one of the bytes excluded here.
_IS_VISIBLE_START_BYTE = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
# This cannot occur inside a chunk, because the text would have been split at the second space.
_CHUNK_SENTINEL = " <cut> |"


class ByteBpe:
    """Byte-level BPE tokenizer built from merge ``ranks``. The id after the highest rank marks end of document."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self.end_id = max(ranks.values()) + 1
        self.id_type = np.dtype("<u2" if self.end_id < 2**16 else "<u4")

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        """Load a file with one base64 token and its rank per line. The file is only needed on the driver."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @functools.cached_property
    def _encoding(self) -> tiktoken.Encoding:
        specials = {_CHUNK_SENTINEL: self.end_id}
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=specials,
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids and append ``end_id``. Input text can never produce that id."""
        data = RaggedArray.utf8(texts)
        spaces = np.flatnonzero(data.values[:-1] == ord(" "))
        can_split = np.zeros(len(data.values), bool)
        can_split[spaces] = _IS_VISIBLE_START_BYTE[data.values[spaces + 1]]
        can_split[data.offsets[1:][data.lengths > 0] - 1] = False
        can_split[data.offsets[:-1][data.lengths > 0]] = True
        bounds = np.append(np.flatnonzero(can_split), len(can_split))
        for chunk_index in np.flatnonzero(np.diff(bounds) > MAX_CHUNK_BYTES):
            for offset in range(
                bounds[chunk_index], bounds[chunk_index + 1], MAX_CHUNK_BYTES
            ):
                while data.values[offset] & 0xC0 == 0x80:
                    offset -= 1
                can_split[offset] = True
        ids = encode_by_chunks(data, can_split, self._encode_chunks)
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], self.end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode one document's token ids back to text."""
        return self._encoding.decode(ids[ids != self.end_id].tolist())

    def _encode_chunks(self, chunks: pa.Array) -> RaggedArray:
        suffixed = pc.binary_join_element_wise(
            chunks.cast(pa.string()), "", _CHUNK_SENTINEL
        )
        ids = self._encoding.encode_to_numpy(
            RaggedArray.utf8(suffixed).values.tobytes().decode(), allowed_special="all"
        )
        is_end = ids == self.end_id
        return RaggedArray(
            ids.astype(self.id_type), np.append(0, np.flatnonzero(is_end) + 1)
        ).where(~is_end)
