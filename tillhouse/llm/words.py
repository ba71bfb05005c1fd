"""Split a batch of texts into words, and hash words and shingles."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillhouse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


class Words:
    """A batch of ``texts`` split into words on the ``separators`` bytes, which must include the newline.

    ``data`` holds the concatenated texts, each prefixed with a newline. ``prepare`` may transform these bytes but
    must preserve the length. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` starts at word ``offsets[t]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        separators: bytes = WHITE_SPACE,
        prepare: Callable[[bytes], bytes] = bytes,
    ):
        encoded = RaggedArray.utf8(texts)
        # Pad with eight bytes so the last word can be read as a 64-bit integer.
        joined = prepare(
            np.insert(encoded.values, encoded.offsets[:-1], ord("\n")).tobytes()
            + b"\n" * 8
        )
        in_word = np.frombuffer(
            joined.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.data = np.frombuffer(joined, np.uint8)
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(
            self.starts, encoded.offsets + np.arange(len(texts) + 1)
        )
        self.counts = np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        words_and_separators = RaggedArray(
            self.data, np.append(self._edges, len(self.data))
        ).to_texts()
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        blocks = (
            uint64_view[self.starts[word_idx] + offsets]
            & _PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64(blocks ^ splitmix64(offsets)),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return splitmix64(hashes + lengths.view(np.uint64))


def shingle_counts(texts: pa.Array, size: int) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct ``size``-word shingles as ascending 64-bit hashes, with their frequencies.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``size`` words
    yields one shingle, and a text with no words yields none.
    """
    words = Words(texts, prepare=bytes.lower)
    # Zero-pad each text so shingles do not cross text boundaries.
    offsets = lengths_to_offsets(words.counts + size - 1)
    padded = np.zeros(offsets[-1] + size - 1, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(size):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded[i : i + len(rolling_hashes)]
    shingles = RaggedArray(splitmix64(rolling_hashes).view(np.int64), offsets)
    return shingles.heads(
        np.maximum(words.counts - size + 1, words.counts > 0)
    ).distinct()


def encode_by_chunks(
    texts: RaggedArray,
    split_mask: np.ndarray,
    encode: Callable[[pa.Array], RaggedArray],
) -> RaggedArray:
    """Encode UTF-8 ``texts`` as token ids, applying ``encode`` to each distinct chunk only once.

    ``split_mask`` marks bytes that never share a token with the preceding byte, so chunks encode independently.
    """
    is_boundary = np.append(split_mask, True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = RaggedArray(texts.values, boundaries).to_texts().dictionary_encode()
    chunk_ids = RaggedArray(
        chunks.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
    )
    return chunk_ids.substitute(encode(chunks.dictionary))
