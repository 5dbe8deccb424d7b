"""File stages: folders of uploaded files exposed as DataFrames.

Spark's built-in file index lives on the driver and skips empty files and names that start with `_` or `.`. A stage
can hold many millions of files, all of which must be accounted for, so listing is distributed across the executors.
"""

import math
import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, islice
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from haulsight.functions.arrays import iter_bounded_arrays
from haulsight.operators.sizing import split_bytes, repartition_small_scan
from haulsight.session import materialize
from haulsight.sources.filesystem import Folder, escape_glob_path

FILE_IDENTITY_COLUMNS = ("relative_path", "size_bytes", "modified_at")

# By default a stream ignores files over a week older than the newest, but uploads may preserve old modification times.
_MAX_FILE_AGE = "36500d"
_DISTRIBUTED_LISTING_LEVELS = 2
_BYTES_PER_BATCH = 8 << 20
_ENTRIES_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("is_folder", pa.bool_()),
        ("size", pa.int64()),
        ("millis", pa.int64()),
    ]
)

RangeReader = Callable[[pa.NativeFile, int, int], object]


def _read_bytes(file: pa.NativeFile, start: int, size: int) -> bytes:
    return file.read_at(size, start)


class Stage:
    """The files under `root`, on a file system supported by both Hadoop and Arrow (a shared mount, HDFS, S3, GCS)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.uri = Folder(spark, root).uri.rstrip("/")

    def upload(self, files_df: DataFrame) -> "Stage":
        """Write each `(relative_path, content)` row as a file. Each write is atomic, so task retries are safe."""
        uri = self.uri

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = _resolve_filesystem(uri)
            filesystem.create_dir(f"{root}.incoming")
            for batch in batches:
                for path, content in zip(
                    batch["relative_path"].to_pylist(), batch["content"]
                ):
                    temp_path = f"{root}.incoming/{uuid.uuid4().hex}"
                    target_path = _join_path(root, path)
                    with filesystem.open_output_stream(temp_path) as stream:
                        stream.write(content.as_buffer())
                    filesystem.create_dir(posixpath.dirname(target_path))
                    filesystem.move(temp_path, target_path)
            return iter(())

        filesystem, root = _resolve_filesystem(uri)
        filesystem.create_dir(root)
        upload_df = repartition_small_scan(
            files_df.select("relative_path", F.col("content").cast("binary"))
        )
        upload_df.mapInArrow(write_files, "unused int").write.format("noop").mode(
            "append"
        ).save()
        return self

    def list_files(self) -> DataFrame:
        """List all current files recursively as `(relative_path, size_bytes, modified_at)`."""
        entries_df = self.spark.sql(
            "SELECT '' AS path, true AS is_folder, 0L AS size, 0L AS millis"
        )
        for _ in range(_DISTRIBUTED_LISTING_LEVELS):
            entries_df = self._open_folders(entries_df, recursive=False)
            entries_df = entries_df.repartition(
                self.spark.sparkContext.defaultParallelism, "path"
            )
        files_df = self._open_folders(entries_df, recursive=True).select(
            "path", "size", F.timestamp_millis("millis")
        )
        return materialize(files_df.toDF(*FILE_IDENTITY_COLUMNS))

    def watch(self, name_pattern: str, files_per_batch: int) -> DataFrame:
        """Return a stream of arriving files whose names match the glob, with the same schema as `list_files`."""
        stream_df = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(
                recursiveFileLookup=True,
                pathGlobFilter=name_pattern,
                maxFilesPerTrigger=files_per_batch,
            )
            .option("maxFileAge", _MAX_FILE_AGE)
            .load(escape_glob_path(unquote(self.uri)))
        )
        relative_path = self._relative_path(F.col("_metadata.file_path"))
        return stream_df.select(relative_path, "length", "modificationTime").toDF(
            *FILE_IDENTITY_COLUMNS
        )

    def unwatched_files(self) -> DataFrame:
        """List the files that `watch` skips: empty files and those that Spark treats as hidden."""
        return self.list_files().where(
            (F.col("size_bytes") == 0) | F.col("relative_path").rlike("(^|/)[._]")
        )

    def read(self, files_df: DataFrame) -> DataFrame:
        """Return `(relative_path, content)` for the given `list_files` rows.

        A downstream Arrow iterator UDF on `content` runs in the same worker that opens the files and receives them a
        few at a time, so a full batch of file contents is never held in memory.
        """
        uri = self.uri

        def iter_contents(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[bytes]:
            filesystem, root = _resolve_filesystem(uri)
            for paths, sizes in batches:
                for path, size in zip(paths.to_pylist(), sizes.to_pylist()):
                    with filesystem.open_input_file(f"{root}/{path}") as file:
                        yield _read_bytes(file, 0, size)

        @F.arrow_udf("binary")
        def read_contents(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            return iter_bounded_arrays(iter_contents(batches), pa.binary(), len)

        partitioned_df = self._shared_out(
            files_df.select("relative_path", "size_bytes")
        )
        return partitioned_df.select(
            "relative_path",
            read_contents("relative_path", "size_bytes").alias("content"),
        )

    def read_ranges(
        self,
        ranges: DataFrame,
        read_fn: RangeReader = _read_bytes,
        content_type: pa.DataType = pa.binary(),
    ) -> DataFrame:
        """Add a `content` column to each `(relative_path, start, size_bytes)` row.

        The content is the result of `read_fn(file, start, size)`, which defaults to the range's raw bytes.
        """
        uri = self.uri

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, contents in _fetch_ranges(uri, batches, read_fn):
                yield batch.append_column("content", pa.array(contents, content_type))

        schema = StructType([*ranges.schema]).add(
            "content", from_arrow_type(content_type)
        )
        return self._shared_out(ranges).mapInArrow(read_partition, schema)

    def parse_ranges(
        self,
        ranges: DataFrame,
        parse_fn: Callable[[dict, bytes], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `parse_fn` to each range's row and bytes in the task that reads them, and return the parsed rows."""
        uri = self.uri

        def parse_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, contents in _fetch_ranges(uri, batches, _read_bytes):
                yield pa.concat_batches(
                    list(map(parse_fn, batch.to_pylist(), contents))
                )

        return self._shared_out(ranges).mapInArrow(parse_partition, schema)

    def _shared_out(self, ranges: DataFrame) -> DataFrame:
        """Repartition the ranges, scaling the partition count with their total size in bytes."""
        total_bytes = ranges.agg(F.sum("size_bytes")).first()[0] or 0
        parallelism = self.spark.sparkContext.defaultParallelism
        return ranges.repartition(
            parallelism
            * max(1, math.ceil(total_bytes / split_bytes(ranges) / parallelism))
        )

    def _relative_path(self, file_path: Column) -> Column:
        """The path below the stage for the URL-encoded `_metadata.file_path` of Spark's readers."""
        encoded_path = F.regexp_replace(file_path, "^[^:/]+:(//[^/]*)?", "")
        decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        return F.substr(decoded_path, F.lit(len(unquote(urlsplit(self.uri).path)) + 2))

    def _open_folders(self, entries_df: DataFrame, recursive: bool) -> DataFrame:
        """Expand each folder row into its direct children, or into all files under it if `recursive`."""
        uri = self.uri

        def expand_folders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = _resolve_filesystem(uri)
            for batch in batches:
                yield batch.filter(pc.invert(batch["is_folder"])).cast(_LISTING_SCHEMA)
                for folder in batch.filter(batch["is_folder"])["path"].to_pylist():
                    entries = _list_entries(
                        filesystem, f"{root}/{folder}".rstrip("/"), recursive
                    )
                    while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
                        yield _to_listing_batch(
                            [
                                entry
                                for entry in entry_batch
                                if entry.is_file or not recursive
                            ],
                            root,
                        )

        return entries_df.mapInArrow(
            expand_folders, "path string, is_folder boolean, size bigint, millis bigint"
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem, root.rstrip("/")


def _fetch_ranges(
    uri: str, ranges: Iterator[pa.RecordBatch], read_fn: RangeReader
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Yield size-bounded batches of ranges, each paired with the contents of its ranges."""
    filesystem, root = _resolve_filesystem(uri)
    for batch in chain.from_iterable(map(_batch_by_size, ranges)):
        contents = []
        for row in batch.to_pylist():
            with filesystem.open_input_file(f"{root}/{row['relative_path']}") as file:
                contents.append(read_fn(file, row["start"], row["size_bytes"]))
        yield batch, contents


def _join_path(root: str, relative_path: str) -> str:
    if {"", ".", ".."} & set(relative_path.split("/")):
        raise ValueError(f"{relative_path!r} is not a plain path below the stage")
    return f"{root}/{relative_path}"


def _list_entries(
    filesystem: fs.FileSystem, folder: str, recursive: bool
) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Local or mounted file systems are listed lazily; Arrow lists all others eagerly."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(
            fs.FileSelector(folder, recursive=recursive)
        )
        return
    with os.scandir(folder) as dir_entries:
        for entry in (
            filesystem.get_file_info(dir_entry.path) for dir_entry in dir_entries
        ):
            yield entry
            if recursive and entry.type == fs.FileType.Directory:
                yield from _list_entries(filesystem, entry.path, recursive)


def _to_listing_batch(entries: list[fs.FileInfo], root: str) -> pa.RecordBatch:
    rows = [
        {
            "path": entry.path[len(root) + 1 :],
            "is_folder": not entry.is_file,
            "size": entry.size,
            "millis": (entry.mtime_ns or 0) // 1_000_000,
        }
        for entry in entries
        if entry.type in (fs.FileType.File, fs.FileType.Directory)
    ]
    return pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)


def _batch_by_size(ranges: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split the ranges into consecutive batches whose combined contents fit in memory."""
    batch_start, batch_bytes = 0, 0
    for row_index, size in enumerate(ranges["size_bytes"].to_pylist()):
        if batch_bytes and batch_bytes + size > _BYTES_PER_BATCH:
            yield ranges[batch_start:row_index]
            batch_start, batch_bytes = row_index, 0
        batch_bytes += size
    yield ranges[batch_start:]
