"""A store of Parquet tables with atomic multi-table commits.

Plain Parquet folders cannot be replaced atomically, let alone several at once. Spark therefore writes each change to
new folders, and a small JSON commit marker, published last, lists the folders that make up each table. A job that
fails midway commits nothing and readers keep the previous version. A store supports one writer at a time and never
deletes files: `Store.unused_folders` lists what a retention policy may remove.

A table that is looked up by one column can be hash-bucketed on it. Each write picks its bucket count from the data
size, and a lookup reads only the buckets containing its keys. Rows written for a lookup that is known in advance can
instead be partitioned into matching and non-matching rows, which avoids a shuffle.
"""

import json
import math
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulsight.operators.joins import is_in_values, filter_by_keys
from haulsight.operators.sizing import (
    input_bytes,
    split_bytes,
    materialize_if_size_unknown,
)
from haulsight.schemas import (
    get_length_limit,
    create_empty_df,
    to_storage_schema,
    to_storage_type,
)
from haulsight.sources.filesystem import Folder, escape_glob_path

# Compaction keeps a table's row folders and its deletion folders each within this limit.
MAX_FOLDERS = 16

# Maximum buckets per folder. Larger writes put more files in each bucket instead.
MAX_BUCKETS = 1 << 16

# Above this bucket count, a hot key can skew its bucket to many times the size of the others.
_MAX_EVEN_BUCKETS = 64

_WRITTEN_IN = "_written_in"
_BUCKET = "hash_bucket"
_WRITER = "_writer"
_EXPECTED = "is_expected"


@dataclass(frozen=True)
class ExpectedLookup:
    """The key values of an upcoming lookup on a bucketed table. They must be few enough to list in the commit marker.

    A task reads a limited number of files, so `rows_per_file` caps the rows per task regardless of compression ratio.
    """

    values: Sequence[str]
    rows_per_file: int


@dataclass
class _TableMetadata:
    """A table's schema, in-file sort order, row folders and deletion (tombstone) folders."""

    columns: dict[str, str]
    sorted_by: list[str] = field(default_factory=list)
    row_folders: list[str] = field(default_factory=list)
    deletion_key: list[str] = field(default_factory=list)
    deletion_folders: list[str] = field(default_factory=list)
    hashed_by: str | None = None
    bucket_counts: dict[str, int] = field(default_factory=dict)
    expected_values: dict[str, list[str]] = field(default_factory=dict)

    def bucket(self, num_buckets: int) -> Column:
        """Return each row's bucket ID. Counts are powers of two, so the ID for any smaller count follows by modulo."""
        bucket_key = F.col(self.hashed_by).cast(
            to_storage_type(self.columns[self.hashed_by])
        )
        return F.pmod(F.xxhash64(bucket_key), F.lit(num_buckets)).alias(_BUCKET)


class Snapshot:
    """A read-only view of one store version, isolated from later writes."""

    def __init__(self, spark: SparkSession, root: str, version: int, marker: Mapping):
        self.spark = spark
        self.root = root
        self.version = version
        self.properties = dict(marker.get("properties", {}))
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in marker.get("tables", {}).items()
        }

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table. Given `near`, a bucketed table may be pruned to the partitions containing those keys."""
        table = self._table(name)
        folders, bucket_ids = table.row_folders, None
        if near is not None:
            folders = [
                partition
                for folder in folders
                for partition in self._expected_parts(table, folder, near)
            ]
        if near is not None and table.bucket_counts:
            bucket_ids = (
                near.select(table.bucket(max(table.bucket_counts.values())))
                .distinct()
                .toArrow()[0]
                .to_pylist()
            )
        return self._live_rows(table, folders, bucket_ids).drop(_WRITTEN_IN)

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match a row of `keys_df`, which must include the table's bucketing column."""
        return filter_by_keys(self.read(name, near=keys_df), keys_df)

    def expects_lookup(self, name: str) -> bool:
        """Return whether the table has row folders and all of them are partitioned for an `ExpectedLookup`."""
        table = self._table(name)
        return bool(table.row_folders) and all(
            folder in table.expected_values for folder in table.row_folders
        )

    def marker(self) -> dict:
        return {
            "properties": self.properties,
            "tables": {name: asdict(t) for name, t in self._tables.items()},
        }

    def frozen(self) -> "Snapshot":
        """Return a snapshot of the current state, unaffected by later writes even within the same transaction."""
        return Snapshot(self.spark, self.root, self.version, self.marker())

    def folders(self) -> set[str]:
        """Return the data folders referenced by this version."""
        return {
            name
            for table in self._tables.values()
            for name in table.row_folders + table.deletion_folders
        }

    def _table(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise KeyError(f"no table {name!r} in {self.root}")
        return self._tables[name]

    def _live_rows(
        self,
        table: _TableMetadata,
        folders: Sequence[str],
        bucket_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        if bucket_ids is not None:
            folders = [
                partition
                for folder in folders
                for partition in self._parts(table, folder, bucket_ids)
            ]
        df = self._scan(folders, table.columns)
        if not table.deletion_folders:
            return df
        tombstones_df = self._deleted_keys(table, table.deletion_folders)
        key_conditions = [df[key] == tombstones_df[key] for key in table.deletion_key]
        return df.join(
            tombstones_df,
            [*key_conditions, df[_WRITTEN_IN] < tombstones_df[_WRITTEN_IN]],
            "left_anti",
        )

    def _deleted_keys(self, table: _TableMetadata, folders: Sequence[str]) -> DataFrame:
        return self._scan(
            folders, {key: table.columns[key] for key in table.deletion_key}
        )

    def _parts(
        self, table: _TableMetadata, folder: str, bucket_ids: Sequence[int]
    ) -> list[str]:
        if folder not in table.bucket_counts:
            return [folder]
        target_partitions = {
            f"{_BUCKET}={bucket_id % table.bucket_counts[folder]}"
            for bucket_id in bucket_ids
        }
        existing_names = Folder(self.spark, f"{self.root}/data/{folder}").names()
        return [
            f"{folder}/{name}" for name in existing_names if name in target_partitions
        ]

    def _expected_parts(
        self, table: _TableMetadata, folder: str, near: DataFrame
    ) -> list[str]:
        """Return the folder's expected-lookup partition if it covers every key in `near`, else the whole folder."""
        if folder not in table.expected_values:
            return [folder]
        if not near.where(
            ~is_in_values(near, table.hashed_by, table.expected_values[folder])
        ).isEmpty():
            return [folder]
        existing_names = Folder(self.spark, f"{self.root}/data/{folder}").names()
        return [
            f"{folder}/{name}" for name in existing_names if name == f"{_EXPECTED}=true"
        ]

    def _scan(self, folders: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
        stored_columns = {**columns, _WRITTEN_IN: "int"}
        if not folders:
            return create_empty_df(self.spark, stored_columns)
        paths = (escape_glob_path(f"{self.root}/data/{name}") for name in folders)
        return self.spark.read.schema(to_storage_schema(stored_columns)).parquet(
            *paths, recursiveFileLookup=True
        )


class Transaction(Snapshot):
    """The next, uncommitted version of a store, with read-your-writes semantics."""

    def create(
        self,
        name: str,
        columns: Mapping[str, str],
        sorted_by: Sequence[str] = (),
        hashed: bool = False,
    ) -> None:
        """Create a table, or reset it to empty. The types and lengths in `columns` are enforced on later appends.

        Each file is sorted by `sorted_by`, which enables data skipping for filters on those columns. A `hashed`
        table is also bucketed on the first sort column.
        """
        self._tables[name] = _TableMetadata(
            dict(columns), list(sorted_by), hashed_by=sorted_by[0] if hashed else None
        )

    def ensure_keyed(
        self, name: str, template_df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Create the table if missing, with the schema of `template_df`, optimised for lookups by `key_columns`."""
        if name not in self._tables:
            self.create(name, dict(template_df.dtypes), key_columns, hashed=True)

    def drop(self, name: str) -> None:
        """Drop a table from this version if it exists."""
        self._tables.pop(name, None)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with `df` and return the stored rows."""
        self.drop(name)
        return self.append(name, df)

    def append(
        self,
        name: str,
        df: DataFrame,
        num_tasks: int | None = None,
        expected_lookup: ExpectedLookup | None = None,
    ) -> DataFrame:
        """Append `df`, creating the table from its schema if needed, and return the stored rows.

        If `df` is much larger than its input, split it into even partitions that are small enough to sort and pass
        the partition count as `num_tasks`. A bucketed table is then written in partitions of about that size.

        With `expected_lookup`, each partition is instead written without a shuffle, with the matching rows stored
        separately from the rest. Lookups of other values read both sets until compaction buckets them.
        """
        if name in self._tables:
            df = _conform_to_schema(df, self._tables[name].columns)
        else:
            self.create(name, dict(df.dtypes))
        table = self._tables[name]
        if expected_lookup:
            folder = self._write_divided(name, table, df, expected_lookup)
        else:
            folder = self._write_rows(
                name, table, df.withColumn(_WRITTEN_IN, F.lit(self.version)), num_tasks
            )
        table.row_folders.append(folder)
        return self._scan([folder], table.columns).drop(_WRITTEN_IN)

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete rows from earlier versions that match `keys_df`, using tombstones instead of rewriting the table."""
        table = self._table(name)
        if table.deletion_key not in ([], keys_df.columns):
            raise ValueError(
                f"rows of {name} are deleted by {table.deletion_key}, not by {keys_df.columns}"
            )
        table.deletion_key = keys_df.columns
        typed_keys_df = _conform_to_schema(
            keys_df, {key: table.columns[key] for key in keys_df.columns}
        )
        tombstones_df = typed_keys_df.withColumn(_WRITTEN_IN, F.lit(self.version))
        table.deletion_folders.append(
            self._write(f"{name}-deleted", tombstones_df.write)
        )

    def upsert(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Upsert `df`, replacing all rows from earlier versions with the same key, and return the stored rows."""
        had_rows = self.has_rows(name)
        stored_df = self.append(name, df)
        if had_rows:
            self.delete(name, stored_df.select(*key_columns))
        return stored_df

    def has_rows(self, name: str) -> bool:
        """Return False if the metadata alone shows that the table is missing or empty."""
        return name in self._tables and bool(self._tables[name].row_folders)

    def _write_rows(
        self,
        name: str,
        table: _TableMetadata,
        df: DataFrame,
        num_tasks: int | None = None,
    ) -> str:
        df = materialize_if_size_unknown(df) if table.hashed_by else df
        num_buckets = (
            1 << (input_bytes(df) // split_bytes(df)).bit_length()
            if table.hashed_by
            else 1
        )
        if num_buckets == 1:
            return self._write(
                name,
                (
                    df.sortWithinPartitions(*table.sorted_by) if table.sorted_by else df
                ).write,
            )
        num_buckets = min(num_buckets, MAX_BUCKETS)
        bucketed_df = _repartition_by_bucket(df, table, num_buckets, num_tasks)
        folder = self._write(
            name,
            bucketed_df.sortWithinPartitions(
                _BUCKET, *table.sorted_by
            ).write.partitionBy(_BUCKET),
        )
        table.bucket_counts[folder] = num_buckets
        return folder

    def _write_divided(
        self,
        name: str,
        table: _TableMetadata,
        df: DataFrame,
        expected_lookup: ExpectedLookup,
    ) -> str:
        flagged_df = df.withColumn(
            _EXPECTED, is_in_values(df, table.hashed_by, expected_lookup.values)
        )
        # Add the version column after sorting so that it uses no sort memory.
        sorted_df = flagged_df.sortWithinPartitions(
            _EXPECTED, *table.sorted_by
        ).withColumn(_WRITTEN_IN, F.lit(self.version))
        writer = sorted_df.write.partitionBy(_EXPECTED).option(
            "maxRecordsPerFile", expected_lookup.rows_per_file
        )
        folder = self._write(name, writer)
        table.expected_values[folder] = list(expected_lookup.values)
        return folder

    def _write(self, name: str, writer: DataFrameWriter) -> str:
        folder = f"{name.lower()}-{self.version:06d}-{uuid.uuid4().hex[:12]}"
        writer.parquet(f"{self.root}/data/{folder}")
        return folder

    def _merge_folders(self, name: str, max_folders: int) -> None:
        """Compact a table's smaller folders. Row versions are preserved so that later deletes still apply."""
        table = self._tables[name]
        data_dir = Folder(self.spark, f"{self.root}/data")
        if folders_to_compact := _select_folders_to_compact(
            table.row_folders, data_dir, max_folders
        ):
            retained_folders = [
                folder
                for folder in table.row_folders
                if folder not in folders_to_compact
            ]
            table.row_folders = [
                *retained_folders,
                self._write_rows(
                    name, table, self._live_rows(table, folders_to_compact)
                ),
            ]
            if not retained_folders:
                table.deletion_folders = []
        if folders_to_compact := _select_folders_to_compact(
            table.deletion_folders, data_dir, max_folders
        ):
            grouped_keys = self._deleted_keys(table, folders_to_compact).groupBy(
                *table.deletion_key
            )
            folder = self._write(
                f"{name}-deleted",
                grouped_keys.agg(F.max(_WRITTEN_IN).alias(_WRITTEN_IN)).write,
            )
            table.deletion_folders = [
                *(f for f in table.deletion_folders if f not in folders_to_compact),
                folder,
            ]

    def _adopt(
        self, name: str, original: _TableMetadata, compacted: _TableMetadata
    ) -> None:
        """Swap in the compacted folders and keep any added since, unless the table was reset during compaction."""
        table = self._tables.get(name)
        old_folders = {*original.row_folders, *original.deletion_folders}
        if table and old_folders <= {*table.row_folders, *table.deletion_folders}:
            table.row_folders = compacted.row_folders + [
                f for f in table.row_folders if f not in old_folders
            ]
            table.deletion_folders = compacted.deletion_folders + [
                f for f in table.deletion_folders if f not in old_folders
            ]
            bucket_counts = table.bucket_counts | compacted.bucket_counts
            table.bucket_counts = {
                folder: bucket_counts[folder]
                for folder in table.row_folders
                if folder in bucket_counts
            }
            expected_values = table.expected_values
            table.expected_values = {
                folder: expected_values[folder]
                for folder in table.row_folders
                if folder in expected_values
            }


class Store:
    """A set of versioned tables under `root`, which can be on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._markers = Folder(spark, f"{self.root}/versions")
        self._newest = 0
        self._writing = threading.RLock()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        version = self._newest_version()
        return Snapshot(self.spark, self.root, version, self._marker(version))

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block as one new version, or nothing if the block raises.

        A lock serialises transactions from threads that share this instance.
        """
        with self._writing:
            version = self._newest_version()
            txn = Transaction(self.spark, self.root, version + 1, self._marker(version))
            yield txn
            self._markers.publish_text(
                _marker_filename(txn.version), json.dumps(txn.marker(), indent=1)
            )

    def compact(self, max_folders: int = MAX_FOLDERS) -> None:
        """Compact the smaller folders of each table with more than `max_folders`; 0 fully rewrites every table.

        The rewrite runs outside the write lock, so other threads can keep writing. Only the final swap takes the lock.
        """
        original = self.snapshot()
        compacted = Transaction(
            self.spark, self.root, original.version, original.marker()
        )
        for name in original.table_names:
            compacted._merge_folders(name, max_folders)
        if compacted.folders() != original.folders():
            with self.transaction() as txn:
                for name in original.table_names:
                    txn._adopt(name, original._table(name), compacted._table(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table with `df` in its own transaction and return the stored rows."""
        with self.transaction() as txn:
            return txn.replace(name, df)

    def create_views(self) -> None:
        """Register each current table as a temporary view of the same name for `spark.sql`."""
        snapshot = self.snapshot()
        for name in snapshot.table_names:
            snapshot.read(name).createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List the folders that the latest version does not reference: superseded data and uncommitted writes."""
        referenced_folders = self.snapshot().folders()
        data_path = f"{self.root}/data"
        return [
            f"{data_path}/{name}"
            for name in Folder(self.spark, data_path).names()
            if name not in referenced_folders
        ]

    def _newest_version(self) -> int:
        # Versions are consecutive, so an exponential search finds the latest in a few probes even for a long history.
        latest_version, step = self._newest, 1
        while step:
            if self._markers.contains(_marker_filename(latest_version + step)):
                latest_version += step
                step *= 2
            else:
                step //= 2
        self._newest = latest_version
        return latest_version

    def _marker(self, version: int) -> dict:
        return (
            json.loads(self._markers.read_text(_marker_filename(version)))
            if version
            else {}
        )


def _marker_filename(version: int) -> str:
    return f"{version:010d}.json"


def _repartition_by_bucket(
    df: DataFrame, table: _TableMetadata, num_buckets: int, num_tasks: int | None
) -> DataFrame:
    """Repartition by bucket, splitting large buckets across several tasks and files.

    Given `num_tasks` and few enough buckets to assume similar sizes, the tasks are divided evenly among the buckets.
    Otherwise a rebalance hint splits each bucket according to its compressed size.
    """
    df = df.select("*", table.bucket(num_buckets))
    if num_tasks is None or num_buckets > _MAX_EVEN_BUCKETS:
        return df.hint("rebalance", _BUCKET)
    tasks_per_bucket = math.ceil(num_tasks / num_buckets)
    partition_id = (
        F.col(_BUCKET) * tasks_per_bucket + F.spark_partition_id() % tasks_per_bucket
    ).cast("int")
    return (
        df.withColumn(_WRITER, partition_id)
        .repartitionById(num_buckets * tasks_per_bucket, _WRITER)
        .drop(_WRITER)
    )


def _select_folders_to_compact(
    folders: Sequence[str], data_dir: Folder, max_folders: int
) -> list[str]:
    """Select folders for size-tiered compaction, or return an empty list if there are at most `max_folders`.

    Takes the smallest folders, then each next one that is no larger than the total selected so far. A large folder
    is therefore rewritten only after as much data again has been added, which limits write amplification.
    """
    if len(folders) <= max_folders:
        return []
    sizes = {folder: data_dir.size_of(folder) for folder in folders}
    sorted_folders = sorted(folders, key=sizes.get)
    num_selected = len(folders) - max_folders // 2
    while num_selected < len(sorted_folders) and sizes[
        sorted_folders[num_selected]
    ] <= sum(map(sizes.get, sorted_folders[:num_selected])):
        num_selected += 1
    return sorted_folders[:num_selected]


def _conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Cast `df` to the declared schema with SQL INSERT semantics: a value that does not fit fails the write."""
    if sorted(df.columns) != sorted(columns):
        raise ValueError(f"expected the columns {list(columns)}, got {df.columns}")
    typed_df = df.to(StructType.fromDDL(to_storage_schema(columns)))
    return typed_df.select(
        *(_enforce_length_limit(name, sql_type) for name, sql_type in columns.items())
    )


def _enforce_length_limit(name: str, sql_type: str) -> Column | str:
    max_length = get_length_limit(sql_type)
    if max_length is None:
        return name
    length_error = F.raise_error(f"a value of {name} does not fit {sql_type}")
    return (
        F.when(F.length(name) > max_length, length_error)
        .otherwise(F.col(name))
        .alias(name)
    )
