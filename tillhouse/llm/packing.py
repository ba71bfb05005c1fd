"""Pack documents' token ids into fixed-length sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, and no tokens are dropped. Each task packs pools of documents from
its own partition, so no shuffle is needed. A pool of thousands of sequences requires almost no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillhouse.functions.quoting import named
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.frames import limit_arrow_batch_size, sanitize_text, slice_text_batch
from tillhouse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

SEQUENCE_LENGTH = 2_048
POOL_TOKENS = 4_000_000
_TOKENS_PER_BATCH = 1_000_000


class _FreeSpaceTree:
    """An index of open sequences by free space, backed by a segment tree of the maximum free space in each range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_id: int, free_space: int) -> None:
        self._sequences[free_space].append(sequence_id)
        self._update(free_space)

    def take_best(self, required_space: int) -> tuple[int, int] | None:
        """Remove the tightest-fitting sequence and return its id and free space, or None if no sequence has room."""
        if self._largest[1] < required_space:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < required_space)
        free_space = node - self._leaves
        sequence_id = self._sequences[free_space].pop()
        self._update(free_space)
        return sequence_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_space = free_space if self._sequences[free_space] else 0
        while node and self._largest[node] != max_space:
            self._largest[node] = max_space
            node, max_space = node // 2, max(max_space, self._largest[node ^ 1])


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign a sequence id to each of ``lengths`` (from 1 to ``capacity``). Ties are packed in input order."""
    tree = _FreeSpaceTree(capacity)
    sequence_ids = np.zeros(len(lengths), np.int64)
    n_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for segment, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, free_space = tree.take_best(length) or (n_sequences, capacity)
        n_sequences += sequence_id == n_sequences
        sequence_ids[segment] = sequence_id
        tree.add(sequence_id, free_space - length)
    return sequence_ids


def position_dtype(sequence_length: int) -> np.dtype:
    """Return the NumPy dtype used to encode ``position_ids``."""
    return np.dtype("<u2" if sequence_length <= 2**16 else "<u4")


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch], tokenizer: ByteBpe, pool_tokens: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield consecutive documents' ids and tokens in pools of at least ``pool_tokens``. The last may be smaller."""
    doc_ids, tokens = [], []

    def flush() -> tuple[pa.Array, RaggedArray]:
        values = np.concatenate([t.values for t in tokens])
        lengths = np.concatenate([t.lengths for t in tokens])
        pool = pa.concat_arrays(doc_ids), RaggedArray(
            values, lengths_to_offsets(lengths)
        )
        del doc_ids[:], tokens[:]
        return pool

    for batch in batches:
        for batch_slice in slice_text_batch(batch["text"]):
            doc_ids.append(batch["id"][batch_slice])
            tokens.append(tokenizer.encode(batch["text"][batch_slice]))
            if sum(len(t.values) for t in tokens) >= pool_tokens:
                yield flush()
    if tokens:
        yield flush()


def _pack_pool(
    doc_ids: pa.Array, tokens: RaggedArray, sequence_length: int, pad_id: int
) -> dict[str, pa.Array]:
    """Pack one pool of documents into sequences and return the output columns."""
    segment_counts = -(-tokens.lengths // sequence_length)
    doc_indices = np.repeat(np.arange(len(tokens)), segment_counts)
    doc_offsets = concat_ranges(0, segment_counts) * sequence_length
    sizes = np.minimum(tokens.lengths[doc_indices] - doc_offsets, sequence_length)
    sequence_ids = best_fit_decreasing(sizes, sequence_length)
    order = np.argsort(sequence_ids, kind="stable")
    doc_indices = doc_indices[order]
    doc_offsets = doc_offsets[order]
    sizes = sizes[order]
    sequence_ids = sequence_ids[order]
    bounds = lengths_to_offsets(np.bincount(sequence_ids))
    cumulative_sizes = lengths_to_offsets(sizes)
    ends = (cumulative_sizes[1:] - cumulative_sizes[bounds[sequence_ids]]).astype(
        np.int32
    )

    input_ids = np.full((len(bounds) - 1, sequence_length), pad_id, tokens.values.dtype)
    position_ids = np.zeros(input_ids.shape, position_dtype(sequence_length))
    position_range = np.arange(sequence_length, dtype=position_dtype(sequence_length))
    for row, end, size, source_offset in np.column_stack(
        [sequence_ids, ends, sizes, tokens.offsets[doc_indices] + doc_offsets]
    ).tolist():
        input_ids[row, end - size : end] = tokens.values[
            source_offset : source_offset + size
        ]
        position_ids[row, end - size : end] = position_range[:size]

    def to_binary_rows(matrix: np.ndarray) -> pa.Array:
        rows = pa.Array.from_buffers(
            pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix)]
        )
        return rows.cast(pa.binary())

    return {
        "n_tokens": ends[bounds[1:] - 1],
        "input_ids": to_binary_rows(input_ids),
        "position_ids": to_binary_rows(position_ids),
        "cu_seqlens": RaggedArray(
            np.insert(ends, bounds[:-1], 0), bounds + np.arange(len(bounds))
        ).to_arrow(),
        "doc_ids": pa.ListArray.from_arrays(
            bounds.astype(np.int32), doc_ids.take(doc_indices)
        ),
        "doc_offsets": RaggedArray(doc_offsets, bounds).to_arrow(),
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    pool_tokens: int = POOL_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per packed sequence, keyed by ``shard`` and the ``sequence`` number within that shard.

    ``input_ids`` and ``position_ids`` are binary matrix rows of ``sequence_length`` little-endian unsigned integers,
    16-bit where the values fit. After ``n_tokens``, the sequence is padded with the end id. ``cu_seqlens`` holds the
    cumulative segment lengths starting at 0, and positions restart at each segment. ``doc_ids`` and ``doc_offsets``
    give each segment's source document and its starting token offset in that document.

    Every document ends with the tokenizer's end id, so a null or empty text becomes that single token. Every row is
    packed, even with a null or duplicate id. Other columns are ignored. Empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        named(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = f"""
        shard int, sequence bigint, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>,
        doc_ids array<{texts.schema["id"].dataType.simpleString()}>, doc_offsets array<bigint>"""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        next_sequence_id = 0
        for doc_ids, tokens in _iter_token_pools(batches, tokenizer, pool_tokens):
            columns = _pack_pool(doc_ids, tokens, sequence_length, tokenizer.end_id)
            n_sequences = len(columns["n_tokens"])
            key_columns = {
                "shard": np.full(n_sequences, shard, np.int32),
                "sequence": np.arange(next_sequence_id, next_sequence_id + n_sequences),
            }
            yield from pa.table(key_columns | columns).to_batches(
                max(1, _TOKENS_PER_BATCH // sequence_length)
            )
            next_sequence_id += n_sequences

    return texts.mapInArrow(pack_partition, schema)


def write_packed(
    docs: DataFrame, tokenizer: ByteBpe, output_dir: str, **options
) -> DataFrame:
    """Write the sequences from ``pack_documents`` as Parquet to a new ``output_dir``, and read them back."""
    sequences = pack_documents(docs, tokenizer, **options)
    sequences.write.option("parquet.block.size", 32 * 1024 * 1024).parquet(output_dir)
    return docs.sparkSession.read.schema(sequences.schema).parquet(output_dir)


def as_matrix(
    rows: Iterable[bytes], sequence_length: int, dtype: np.dtype
) -> np.ndarray:
    """Decode binary ``input_ids`` or ``position_ids`` values into a matrix for a training step."""
    return np.frombuffer(b"".join(rows), dtype).reshape(-1, sequence_length)
