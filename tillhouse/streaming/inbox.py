"""Ingest Parquet files from an inbox directory into a stored table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.store import Commit, TableStore


def start_inbox_stream(
    store: TableStore,
    inbox_dir: str,
    schema: str,
    batch_handler: Callable[[Commit, DataFrame], None],
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start streaming new files from ``inbox_dir`` to ``batch_handler``, with one commit per micro-batch.

    ``every`` is a trigger interval such as "1 minute". Without it, the stream processes all available files
    and stops. The checkpoint is saved under the store's root. Each commit records its batch ID, so if the
    stream stops between committing and checkpointing, the batch that Spark replays is not applied twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes().get("batch_id", -1):
            with store.commit(batch_id=batch_id) as commit:
                batch_handler(commit, batch_df)

    reader = store.spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        reader.parquet(inbox_dir)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/_progress")
        .trigger(**trigger)
        .start()
    )


def replay_deliveries(
    archive_df: DataFrame, delivery_no: Column, staging_dir: str, inbox_dir: str
) -> Iterator[int]:
    """Replay an archived feed into ``inbox_dir``, yielding the delivery number after each delivery.

    All deliveries are written in one pass to ``staging_dir``, which must not exist yet. They are then moved
    in order, so the inbox never holds a partial delivery. Deliveries already there from an earlier run are
    not moved again.
    """
    fs = FileSystem(archive_df.sparkSession, inbox_dir)
    archive_df.withColumn("delivery", delivery_no).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    fs.make_folder(inbox_dir)
    for number in sorted(
        int(name.removeprefix("delivery="))
        for name in fs.find(staging_dir, "delivery=*")
    ):
        if not fs.exists(f"{inbox_dir}/delivery_{number}"):
            fs.move(
                f"{staging_dir}/delivery={number}", f"{inbox_dir}/delivery_{number}"
            )
        yield number
