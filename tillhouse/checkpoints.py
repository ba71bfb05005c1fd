"""Reliable checkpoints that let intermediate results survive executor loss.

Checkpoints are stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import functools
import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@functools.cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is created on first use and removed at process exit."""
    return tempfile.TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir().name)
    return configured_dir or sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(rows.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"]
