"""The landing area: raw text files, archived as a table with one row per line.

Jobs that work on files unpack the folders they need. Jobs that need line numbers read the table directly.
"""

from __future__ import annotations

import itertools
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    count,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.numbers import integer_divide
from tillhouse.functions.text import percent_decode
from tillhouse.operators.joins import Lookup
from tillhouse.sources.files import PART_PREFIX
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.tables import read_table
from tillhouse.workspace import Workspace

LINES_PER_PART = 500_000


def landing_lines(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    subfolders: bool = False,
    ending: str = "",
) -> DataFrame:
    """Return the lines of files with the suffix ``ending`` in ``folder``, or in all folders if it is None."""
    lines_df = read_table(spark, data_dir, "landing_lines").where(
        col("file_name").endswith(ending)
    )
    if folder is None:
        return lines_df
    in_folder = col("folder") == folder
    return lines_df.where(
        in_folder | col("folder").startswith(f"{folder}/") if subfolders else in_folder
    )


def original_name(unpacked_name: Column | str) -> Column:
    """Decode an unpacked file or folder name to its original name in the landing area."""
    return percent_decode(unpacked_name)


def _assign_parts(
    lines_df: DataFrame, lines_per_part: int, repeat_header: bool
) -> DataFrame:
    """Add a ``part`` number to each line, null for unsplit files. Parts have under ``2 * lines_per_part`` lines."""
    keys = ["folder", "file_name", "block"]
    with_block_df = lines_df.withColumn(
        "block", integer_divide("line_no", lines_per_part)
    )
    file_window = Window.partitionBy("folder", "file_name")
    line_offset = F.sum("lines").over(file_window.orderBy("block")) - col("lines")
    blocks_df = (
        with_block_df.groupBy(*keys)
        .agg(count("*").alias("lines"), F.min("line_no").alias("first_line_no"))
        .withColumn("part", integer_divide(line_offset, lines_per_part))
        .withColumn("last_part", F.max("part").over(file_window))
        .withColumn("first_line_no", F.min("first_line_no").over(file_window))
    )
    part_lookup = Lookup(blocks_df.where("last_part > 0"), keys)
    if part_lookup.is_empty:
        return lines_df.withColumn("part", lit(None).cast("bigint"))
    is_repeated_header = lit(repeat_header) & (col("line_no") == col("first_line_no"))
    parts = when(is_repeated_header, sequence(lit(0), "last_part")).otherwise(
        array("part")
    )
    return part_lookup.attach_to(with_block_df).select(
        *lines_df.columns, explode(parts).alias("part")
    )


def _unsafe_chars_pattern(spark: SparkSession) -> str:
    """Return a regex of characters to escape in file names. A JVM in an ASCII locale cannot open non-ASCII names."""
    is_utf8 = (
        spark.sparkContext._jvm.java.lang.System.getProperty("sun.jnu.encoding")
        == "UTF-8"
    )
    return r"\A[._@]|[\x00-\x1f\x7f%/:\\]" + ("" if is_utf8 else r"|[^\x00-\x7f]")


def _make_file_writer(
    location: str, unsafe_pattern: str
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` writer for sorted lines. It is self-contained, so executors do not need this package."""

    def escape_name(name: str) -> str:
        return re.sub(
            unsafe_pattern,
            lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()),
            name,
        )

    def build_path(folder: str, file_name: str, part: int | None) -> str:
        segments = [
            escape_name(segment)
            for segment in [*folder.split("/"), file_name]
            if segment
        ]
        if part is not None:
            segments.append(
                f"{PART_PREFIX}{part:06d}{posixpath.splitext(segments[-1])[1]}"
            )
        return "/".join(segments)

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            keys = batch.drop_columns("bytes").columns
            run_ends = sorted(
                {
                    end
                    for key in keys
                    for end in pc.run_end_encode(key).run_ends.to_pylist()
                }
            )
            for start, end in itertools.pairwise([0, *run_ends]):
                lines = batch["bytes"][start:end].to_numpy(zero_copy_only=False)
                yield build_path(*(key[start].as_py() for key in keys)), b"".join(lines)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(location)
        for path, chunks in itertools.groupby(
            iter_file_chunks(batches), key=lambda chunk: chunk[0]
        ):
            folder = posixpath.dirname(f"{root}/{path}")
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            fs.create_dir(folder)
            with fs.open_output_stream(temp_path, compression=None) as stream:
                for _, content in chunks:
                    stream.write(content)
                size = stream.tell()
            # A cancelled task attempt's input ends silently, so its truncated file must not overwrite a complete one.
            if size > (fs.get_file_info(f"{root}/{path}").size or 0):
                fs.move(temp_path, f"{root}/{path}")
        return iter(())

    return write_partition


def unpack_files(
    lines_df: DataFrame,
    root: str,
    *,
    repeat_header: bool = False,
    lines_per_part: int | None = LINES_PER_PART,
) -> None:
    """Write ``lines_df`` as UTF-8 files at ``root``/folder/file_name.

    To bound the size of any file a task writes, a large file becomes a folder of the same name with part files,
    like Spark's own output; the readers in ``sources.files`` treat such a folder as a single file.
    ``repeat_header`` starts every part with the file's first line, as CSV requires. Single-document files
    are not splittable and need ``lines_per_part=None``.

    Characters that would hide a file from Spark, or that a file system may reject, are percent-encoded;
    ``original_name`` decodes them. Each file is written under a hidden temporary name and then renamed, so a
    failed task leaves no partial output visible.
    """
    location = (
        FileSystem(lines_df.sparkSession, root)
        .qualify(root)
        .removeprefix("file:")
        .replace("s3a://", "s3://")
    )
    if lines_per_part:
        with_part_df = _assign_parts(lines_df, lines_per_part, repeat_header)
    else:
        with_part_df = lines_df.withColumn("part", lit(None).cast("bigint"))
    keys = ["folder", "file_name", "part"]
    sorted_df = with_part_df.repartition(*keys).sortWithinPartitions(*keys, "line_no")
    encoded_df = sorted_df.select(
        *keys, concat("line_text", lit("\n")).cast("binary").alias("bytes")
    )
    writer = _make_file_writer(location, _unsafe_chars_pattern(lines_df.sparkSession))
    encoded_df.mapInArrow(writer, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def unpack_folder(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    ending: str = "",
    subfolders: bool = False,
    lines_per_part: int | None = LINES_PER_PART,
    keep_in: Workspace | None = None,
) -> str:
    """Unpack one landing folder, or all of them, into a scratch folder. The returned path always exists.

    Files that back a persistent table must outlive the run; pass ``keep_in`` to write them to that workspace
    instead. They are stored in a folder named after a hash of their lines, so unchanged files are unpacked only once.
    """
    lines_df = landing_lines(
        spark, data_dir, folder, subfolders=subfolders, ending=ending
    )
    if keep_in is None:
        root = Workspace(spark).path("landing")
    else:
        digest = lines_df.agg(
            F.hex(zeroifnull(bit_xor(xxhash64(*lines_df.columns))))
        ).first()[0]
        root = keep_in.path("landing", digest)
    fs = FileSystem(spark, root)
    success_marker = f"{root}/_finished"
    if not fs.exists(success_marker):
        unpack_files(
            lines_df,
            root,
            repeat_header=ending.endswith(".csv"),
            lines_per_part=lines_per_part,
        )
        fs.create_text(success_marker, "")
    path = f"{root}/{folder}" if folder else root
    fs.make_folder(path)
    return path
