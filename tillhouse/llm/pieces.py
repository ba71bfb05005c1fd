"""Encode documents as SentencePiece ids and decode ids back to text. Neither operation requires a shuffle."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.functions.quoting import named
from tillhouse.llm.frames import (
    limit_arrow_batch_size,
    make_text_udf,
    with_struct_fields,
)
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.ragged import RaggedArray, slice_by_weight

_SLICE_IDS = 1_000_000


def with_piece_ids(
    docs: DataFrame, model: PieceModel, *, text_column: str = "text"
) -> DataFrame:
    """Tokenize the full text of each document and add ``piece_ids``, ``n_pieces`` and ``round_trip`` columns.

    ``round_trip`` is true if the ids decode to the original text. It is false if normalization changes the text or
    the text contains U+2581, the SentencePiece whitespace marker. Null text is treated as empty and produces no ids.
    Merges of equal rank are applied left to right, and duplicate rows get identical ids. Existing columns with these
    three names are overwritten; all others are preserved.
    """

    def encode(texts: pa.Array) -> dict:
        ids = model.encode(texts)
        return {
            "piece_ids": ids.to_arrow(),
            "n_pieces": ids.lengths,
            "round_trip": pc.equal(model.decode(ids), texts),
        }

    schema = "piece_ids array<int>, n_pieces bigint, round_trip boolean"
    return with_struct_fields(docs, make_text_udf(encode, schema)(text_column))


def with_decoded_text(
    df: DataFrame,
    model: PieceModel,
    *,
    ids_column: str = "piece_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode ``ids_column`` into ``text_column``, overwriting that column if it exists.

    A null or empty list decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids
    decode as the unknown piece. Byte pieces that form invalid UTF-8 decode as U+FFFD.
    """
    limit_arrow_batch_size(df.sparkSession)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        batches = slice_by_weight(
            id_lists.value_lengths().fill_null(0).to_numpy(), _SLICE_IDS
        )
        return pa.concat_arrays(
            [model.decode(RaggedArray.from_arrow(id_lists[batch])) for batch in batches]
        )

    return df.withColumn(text_column, decode(named(ids_column)))
