"""Parquet tables with atomic commits.

Spark cannot safely overwrite a directory that the same job reads, and a job that fails midway through an
overwrite leaves the table unreadable. Every write therefore goes to a new directory, and a small JSON
manifest, written last, lists the directories that make up each table::

    root/facts/_write_id=000002-1f3a9c2e/range_no=1/part-....parquet
    root/_commits/000002.json

A commit can span several tables and a job's progress metadata (``notes``). Files are never deleted, so
earlier versions stay readable. A store supports only one writer at a time.
"""

from __future__ import annotations

import bisect
import copy
import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, substring_index
from pyspark.sql.types import StructType

from tillhouse.functions.quoting import named
from tillhouse.operators.schemas import merge_schemas, conform_to_schema
from tillhouse.sources.filesystem import FileSystem, escape_glob
from tillhouse.sources.tables import as_struct, create_empty_df

log = logging.getLogger(__name__)

BEFORE_FIRST_COMMIT = -1

# A predicate on partition values, for example ``lambda partition: partition["range_no"] == 2``.
PartitionFilter = Callable[[dict[str, int]], bool]


def _parse_partition_values(folder: str) -> dict[str, int]:
    segments = (segment.split("=") for segment in folder.split("/")[1:])
    return {column: int(value) for column, value in segments}


def _read_table(
    store: TableStore,
    tables: Mapping[str, Any],
    table: str,
    only: PartitionFilter | None,
) -> DataFrame:
    if table not in tables:
        raise LookupError(f"{store.root} has no table {table!r}")
    schema = StructType.fromJson(tables[table]["schema"])
    base_path = f"{store.root}/{table}"
    folders = [
        folder
        for folder in tables[table]["folders"]
        if not only or only(_parse_partition_values(folder))
    ]
    if not folders:
        return create_empty_df(store.spark, schema)
    paths = [escape_glob(f"{base_path}/{folder}") for folder in folders]
    return (
        store.spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*paths)
        .select(*map(named, schema.names))
    )


def _write(
    df: DataFrame, path: str, partition_by: Sequence[str], cluster_by: Sequence[str]
) -> int:
    # Count rows after the shuffle, since upstream tasks may run twice.
    observation = Observation()
    rebalanced_df = df.hint("rebalance", *cluster_by) if cluster_by else df
    observed_df = rebalanced_df.observe(observation, count("*").alias("rows"))
    (
        observed_df.sortWithinPartitions(*cluster_by) if cluster_by else observed_df
    ).write.parquet(path, partitionBy=partition_by)
    return observation.get["rows"]


class TableStore:
    """The tables under ``root``, as of the latest commit found at initialization or made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.files = FileSystem(spark, root)
        self.version = self._last_version()
        self._state = self._load(self.version)

    def _last_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a directory listing."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._commit_file(version))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
            )
            - 1
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:06d}.json"

    def _load(self, version: int) -> dict[str, Any]:
        if version == BEFORE_FIRST_COMMIT:
            return {"tables": {}, "notes": {}}
        if not 0 <= version <= self.version:
            raise LookupError(f"{self.root} has no version {version}")
        return json.loads(self.files.read_text(self._commit_file(version)))

    def _state_at(self, version: int | None) -> dict[str, Any]:
        return self._state if version is None else self._load(version)

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the commit metadata. Each entry carries forward until a later commit overwrites it."""
        return dict(self._state_at(version)["notes"])

    def notes_by_version(self, schema: str) -> DataFrame:
        """Read the commit log with Spark: one row per commit, with commit_version and the metadata in ``schema``."""
        if self.version == BEFORE_FIRST_COMMIT:
            return create_empty_df(self.spark, f"commit_version bigint, {schema}")
        reader = self.spark.read.schema(
            StructType().add("notes", as_struct(schema))
        ).option("mode", "FAILFAST")
        commits_df = reader.json(f"{escape_glob(self.root)}/_commits/[0-9]*.json")
        version = substring_index("_metadata.file_name", ".", 1).cast("bigint")
        return commits_df.where(version <= self.version).select(
            version.alias("commit_version"), "notes.*"
        )

    def has(self, table: str, version: int | None = None) -> bool:
        """Return whether ``table`` exists at ``version``, which defaults to the current version."""
        return table in self._state_at(version)["tables"]

    def read(
        self,
        table: str,
        *,
        version: int | None = None,
        only: PartitionFilter | None = None,
    ) -> DataFrame:
        """Read ``table``. Partitions that do not match ``only`` are pruned before file listing."""
        return _read_table(self, self._state_at(version)["tables"], table, only)

    def read_or_empty(
        self,
        table: str,
        schema: StructType | str,
        *,
        only: PartitionFilter | None = None,
    ) -> DataFrame:
        """Read ``table``, or return an empty DataFrame with ``schema`` if the table does not exist yet."""
        return (
            self.read(table, only=only)
            if self.has(table)
            else create_empty_df(self.spark, schema)
        )

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List the directories not referenced by the last ``keep_versions`` commits, for the caller to delete.

        Directories of a commit that may still be in progress are excluded.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        states = map(
            self._load,
            range(max(self.version - keep_versions + 1, 0), self.version + 1),
        )
        tables = (entry for state in states for entry in state["tables"].items())
        referenced_dirs = {
            PurePosixPath(table, folder)
            for table, entry in tables
            for folder in entry["folders"]
        }
        ancestor_dirs = {
            parent for folder in referenced_dirs for parent in folder.parents
        }

        def find_unreferenced(folder: PurePosixPath) -> Iterator[str]:
            if folder in ancestor_dirs:
                for partition in self.files.find(f"{self.root}/{folder}", "*=*"):
                    yield from find_unreferenced(folder / partition)
            elif folder not in referenced_dirs:
                yield f"{self.root}/{folder}"

        write_dirs = map(PurePosixPath, self.files.find(self.root, "*/_write_id=*"))
        candidate_dirs = (
            write_dir
            for write_dir in write_dirs
            if int(re.split("[=-]", write_dir.name)[1]) <= self.version
        )
        return [
            path
            for write_dir in candidate_dirs
            for path in find_unreferenced(write_dir)
        ]

    def seed(self, tables: Mapping[str, DataFrame]) -> None:
        """Create and populate any of ``tables`` that do not exist yet."""
        missing_tables = [table for table in tables if not self.has(table)]
        if missing_tables:
            with self.commit() as commit:
                for table in missing_tables:
                    commit.append(table, tables[table])

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Commit]:
        """Stage writes and commit them atomically with ``notes`` if the block exits without an error."""
        commit = Commit(
            self,
            copy.deepcopy(self._state["tables"]),
            {**self._state["notes"], **notes},
        )
        yield commit
        state = {"tables": commit.tables, "notes": commit.notes}
        self.files.create_text(self._commit_file(self.version + 1), json.dumps(state))
        self.version += 1
        self._state = state
        log.info(
            "Committed version %d of %s; rows written: %s",
            self.version,
            self.root,
            dict(commit.rows_written),
        )


class Commit:
    """The staged writes of one commit. Different tables may be written from different threads.

    Partition columns must be non-null integers.
    """

    def __init__(
        self, store: TableStore, tables: dict[str, Any], notes: dict[str, Any]
    ):
        self._store = store
        self.tables = tables
        self.notes = notes
        self.rows_written: Counter[str] = Counter()

    def read(self, table: str, *, only: PartitionFilter | None = None) -> DataFrame:
        """Read ``table``, including the writes staged so far in this commit."""
        return _read_table(self._store, self.tables, table, only)

    def append(
        self,
        table: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        evolve: bool = False,
    ) -> int:
        """Append ``df`` to ``table``, matching columns by name, and return the number of rows written.

        Each task writes one file per ``partition_by`` value it holds. ``cluster_by`` first rebalances and
        sorts the rows by those columns, which costs a shuffle; Spark still splits skewed partitions.

        New columns are rejected unless ``evolve`` is set, in which case they are added to the table schema.
        Existing files are not rewritten, so their rows read as null in the new columns.
        """
        entry = self.tables.get(
            table, {"schema": df.schema.toNullable().jsonValue(), "folders": []}
        )
        schema = merge_schemas(
            StructType.fromJson(entry["schema"]), df.schema, evolve=evolve
        )

        folder = f"_write_id={self._store.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._store.root}/{table}/{folder}"
        row_count = _write(
            conform_to_schema(df, schema), path, partition_by, cluster_by
        )

        folders = [folder] if row_count else []
        if partition_by:
            pattern = "/".join(f"{column}=*" for column in partition_by)
            folders = [
                f"{folder}/{partition}"
                for partition in self._store.files.find(path, pattern)
            ]
        self.tables[table] = {
            "schema": schema.jsonValue(),
            "folders": entry["folders"] + folders,
        }
        self.rows_written[table] += row_count
        return row_count

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        replace_schema: bool = False,
    ) -> int:
        """Overwrite ``table`` with ``df``, keeping the table schema unless ``replace_schema`` is set."""
        if replace_schema:
            self.tables.pop(table, None)
        self.drop_partitions(table, lambda partition: True)
        return self.append(table, df, partition_by=partition_by)

    def partitions(self, table: str) -> list[dict[str, int]]:
        """Return the partition values of each directory that ``table`` will have after this commit."""
        return [
            _parse_partition_values(folder) for folder in self.tables[table]["folders"]
        ]

    def drop_partitions(self, table: str, predicate: PartitionFilter) -> None:
        """Drop the partitions of ``table`` that match ``predicate``, without deleting their files."""
        if table in self.tables:
            folders = self.tables[table]["folders"]
            self.tables[table]["folders"] = [
                name for name in folders if not predicate(_parse_partition_values(name))
            ]
