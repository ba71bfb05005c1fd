"""Manage a job's directories and catalog schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.checkpoints import get_checkpoint_dir
from tillhouse.concurrency import map_concurrently
from tillhouse.sources import catalog
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.formats import read_files
from tillhouse.sources.store import TableStore


class Workspace:
    """A root directory and its associated catalog schemas.

    If ``output`` is given, the workspace is persistent: schema names are unprefixed, and later runs
    can read its data. Otherwise it is a scratch workspace: a new directory under the shared
    checkpoint directory, with a unique schema name prefix to isolate it from other runs.
    """

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.is_scratch = output is None
        self._run_name = f"run_{uuid.uuid4().hex[:12]}"
        root = (
            f"{get_checkpoint_dir(spark)}/{self._run_name}"
            if output is None
            else output
        )
        self._files = FileSystem(spark, root)
        self.root = self._files.qualify(root)
        self._schemas: set[str] = set()

    def path(self, *parts: str) -> str:
        """Return a path under the workspace root."""
        return "/".join([self.root, *parts])

    def new_path(self, subdir: str) -> str:
        """Return a new, unique path under ``subdir``."""
        return self.path(subdir, uuid.uuid4().hex[:12])

    def store(self, name: str) -> TableStore:
        """Return the table store in the subdirectory ``name``."""
        return TableStore(self.spark, self.path(name))

    def schema(self, name: str) -> str:
        """Create this workspace's schema ``name`` if it does not exist, and return its name in the catalog."""
        full_name = f"{self._run_name}_{name}" if self.is_scratch else name
        if full_name not in self._schemas:
            # An in-memory catalog loses managed table metadata but leaves the data files, and Spark refuses to
            # create a table in a non-empty location. Each new schema therefore gets the next numbered directory.
            existing_dirs = self._files.find(self.path("managed", name), "[0-9]*")
            location = self.path(
                "managed", name, f"{max(map(int, existing_dirs), default=0) + 1:06d}"
            )
            catalog.create_schema(self.spark, full_name, location)
            self._schemas.add(full_name)
        return full_name

    def table(self, schema: str, name: str) -> str:
        """Return the schema-qualified name of a table or view in this workspace."""
        return f"{self.schema(schema)}.{name}"

    def read_table(self, schema: str, name: str) -> DataFrame:
        """Read a managed table, or an external table at ``schema``/``name``, written by this or an earlier run.

        Falls back to the data files if the table is not registered, e.g. after an in-memory catalog's session ends.
        """
        table_name = self.table(schema, name)
        if self.spark.catalog.tableExists(table_name):
            return self.spark.table(table_name)
        for pattern in (f"{schema}/{name}", f"managed/{schema}/*/{name}"):
            if table_dirs := self._files.find(self.root, pattern):
                return read_files(self.spark, self.path(table_dirs[-1]))
        raise LookupError(f"no run has written {table_name} to {self.root}")

    def write_reports(self, **reports: DataFrame) -> None:
        """Write each report as Parquet to a directory of the same name, overwriting any previous output."""
        map_concurrently(
            self.spark,
            lambda name: reports[name].write.parquet(self.path(name), "overwrite"),
            reports,
        )

    def remove(self, subdir: str) -> None:
        """Delete a top-level directory. Limited to scratch workspaces, so only data from this run is deleted."""
        self._require_scratch()
        if subdir in self._files.find(self.root, "*"):
            self._files.remove_tree(self.path(subdir))

    def clean_up(self) -> None:
        """Drop a scratch workspace's schemas, including their tables and views, and delete its root directory."""
        self._require_scratch()
        while self._schemas:
            catalog.drop_schema(self.spark, self._schemas.pop())
        self._files.remove_tree(self.root)

    def _require_scratch(self) -> None:
        if not self.is_scratch:
            raise ValueError(
                f"{self.root} was supplied by the caller, so nothing in it is removed"
            )
