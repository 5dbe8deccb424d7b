"""Spark session setup and management of intermediate data in the shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from haulsight.sources.filesystem import Folder

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum number of files that Spark assigns to one task under its default settings.
FILES_PER_TASK = 32

# Temporary table folders for each active `short_lived_tables` block, outermost first.
_temp_folder_scopes: ContextVar[tuple[list[Folder], ...]] = ContextVar(
    "short_lived", default=()
)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any session that you build yourself."""
    builder = SparkSession.builder.appName("haulsight").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="haulsight-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/haulsight/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(
    df: DataFrame, outlive_block: bool = False, rows_per_file: int | None = None
) -> DataFrame:
    """Write `df` to a temporary Parquet table in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    The table is deleted when the innermost `short_lived_tables` block exits, or on application exit if there is none.
    Set `outlive_block` for a block's result, so that the table belongs to the enclosing scope instead.

    A task reads a limited number of files, so `rows_per_file` caps the rows per task regardless of compression ratio.
    """
    spark = df.sparkSession
    path = new_folder_path(spark, "working")
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    writer.parquet(path)
    scopes = (
        _temp_folder_scopes.get()[:-1] if outlive_block else _temp_folder_scopes.get()
    )
    if scopes:
        scopes[-1].append(Folder(spark, path))
    else:
        Folder(spark, path).remove_on_exit()
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the block's temporary tables on exit, so that they do not accumulate in long-running jobs."""
    temp_folders: list[Folder] = []
    token = _temp_folder_scopes.set((*_temp_folder_scopes.get(), temp_folders))
    try:
        yield
    finally:
        _temp_folder_scopes.reset(token)
        for folder in temp_folders:
            folder.remove()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> None:
    """Run independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]:
            future.result()
