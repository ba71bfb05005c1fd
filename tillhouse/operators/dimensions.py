"""Maintain slowly changing dimensions (SCD types 1 and 2) from full source extracts.

An extract has one row per non-null key and contains every key that exists on its date. All non-key
columns are tracked for changes. Applying an extract is idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when

from tillhouse.functions.text import row_hash
from tillhouse.operators.changes import join_states
from tillhouse.operators.mutations import Assign, merge, new, old, take


def sync_dimension(
    dimension: DataFrame, extract: DataFrame, keys: Sequence[str], extract_date: dt.date
) -> DataFrame:
    """Upsert new, changed or reactivated keys, and soft-delete keys missing from the extract.

    ``dimension`` has the extract's columns plus is_active, created_on, updated_on and source_hash.
    """
    tracked_cols = [name for name in extract.columns if name not in keys]
    effective_date = lit(extract_date)
    updates = {
        **take(*tracked_cols, "source_hash"),
        "is_active": lit(True),
        "updated_on": effective_date,
    }
    return merge(
        dimension,
        extract.withColumn("source_hash", row_hash(*tracked_cols)),
        keys,
        matched=[
            Assign(
                updates,
                when=~old("is_active") | (old("source_hash") != new("source_hash")),
            )
        ],
        source_only=[Assign({**take(*keys), **updates, "created_on": effective_date})],
        target_only=[
            Assign(
                {"is_active": lit(False), "updated_on": effective_date},
                when=old("is_active"),
            )
        ],
        source_is_unique=True,
    )


def apply_scd2(
    open_versions: DataFrame,
    extract: DataFrame,
    keys: Sequence[str],
    extract_date: dt.date,
) -> DataFrame:
    """Apply a full extract to the open versions of an SCD type 2 dimension.

    ``open_versions`` has the extract's columns plus valid_from. The result adds valid_to: ``extract_date`` for
    versions whose source row changed or was deleted, and null for unchanged or new versions. Previously closed
    versions are not processed, so the cost does not grow with the length of the history.
    """
    tracked_cols = [name for name in extract.columns if name not in keys]
    pairs = join_states(
        open_versions.select(*extract.columns, "valid_from"),
        extract.withColumn("valid_from", lit(extract_date)),
        keys,
    )
    before, after = col("before"), col("after")
    values_match = struct(*[before[name] for name in tracked_cols]) == struct(
        *[after[name] for name in tracked_cols]
    )
    is_unchanged = before.isNotNull() & after.isNotNull() & values_match
    existing_version = before.withField(
        "valid_to", when(~is_unchanged, lit(extract_date))
    )
    new_version = when(
        ~is_unchanged, after.withField("valid_to", lit(None).cast("date"))
    )
    versions = pairs.select(
        explode(array(existing_version, new_version)).alias("version")
    )
    return versions.where("version IS NOT NULL").select("version.*")
