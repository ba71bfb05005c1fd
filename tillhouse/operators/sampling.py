"""Reproducible random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_HASH_BITS = 53


def sample_by_key(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample rows by key, including each key with probability ``fraction``.

    Selection is based on a hash of the seed and key. Unlike ``DataFrame.sample``, the result is independent of
    file layout and partitioning, and a larger fraction yields a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    key_hash = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _HASH_BITS)
    return df.where(key_hash < int(fraction * 2**_HASH_BITS))
