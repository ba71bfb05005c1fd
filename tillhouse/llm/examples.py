"""Build a bounded sample of labelled documents for training a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from tillhouse.functions.quoting import named
from tillhouse.llm.frames import store, sanitize_text

MAX_EXAMPLES = 8_000
MAX_EXAMPLE_BYTES = 32 * 1024 * 1024


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample up to ``max_examples`` full documents within ``max_bytes`` total, as ``draw``, ``label`` and ``text``.

    Documents are selected in order of their id hash (``draw``), so the sample is deterministic. Any that exceed the
    remaining byte budget are skipped. Null ids and labels are dropped, and null text is treated as empty. Ids are
    deduplicated by taking the maximum label and maximum text.
    """
    valid_labels = labels.select(
        named(id_column).alias("id"), named(label_column).cast("int").alias("label")
    ).dropna()
    candidates = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("id"))
    )
    texts = docs.select(named(id_column).alias("id"), named(text_column).alias("text"))
    joined = texts.join(broadcast(candidates.orderBy("draw").limit(max_examples)), "id")
    sample = store(
        joined.groupBy("draw", "label").agg(F.max(sanitize_text("text")).alias("text"))
    )

    remaining_bytes, skipped_hashes = max_bytes, []
    for id_hash, size in sorted(sample.select("draw", octet_length("text")).collect()):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            skipped_hashes.append(str(id_hash))
    return (
        sample.where(f"draw NOT IN ({', '.join(skipped_hashes)})")
        if skipped_hashes
        else sample
    )
