"""Read a directory of landed feed documents, each in a file named ``tenant_T/run_R.json``.

Listing a single directory cannot be parallelised, so a large tenant's files should be spread over numbered
subdirectories, as ``tenant_T/bucket_B/run_R.json``. Buckets may be nested, and may also contain tenant directories.
"""

import os
import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract, try_validate_utf8

from reportloom.folders import HadoopFolder
from reportloom.session import configure, staged

_FILE_NAME_PATTERN = r"/tenant_(-?[0-9]+)(?:/bucket_[0-9]+)*/run_(-?[0-9]+)\.json\z"
# Like Spark, skip paths with a component that starts with a dot or an underscore.
_HIDDEN_PATH_PATTERN = "/[._]"
_BATCH_BYTES = 4 * 2**20
_NAMES_PER_BATCH = 10_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``*.json`` file: ``path``, the ``tenant_id`` and ``run_id`` parsed from it, and ``body``.

    An empty document is a failed delivery and must be reported, but Spark's built-in sources skip empty files
    and list the rest on the driver. This reader instead lists directories breadth-first and reads the files
    in parallel on the executors. Files that are not valid UTF-8 have a null body.
    """
    configure(spark)
    feed_dir = HadoopFolder(spark, folder)
    name_col = col("name")
    system, root = feed_dir.for_tasks()
    tasks = spark.sparkContext.defaultParallelism
    path = concat(lit(feed_dir.location), name_col)
    return (
        _list_files_recursive(spark, system, root, tasks)
        .where(name_col.endswith(".json"))
        .repartition(tasks, name_col)
        .mapInArrow(
            partial(_read, system=system, root=root), "name string, content binary"
        )
        .select(
            path.alias("path"),
            regexp_extract(path, _FILE_NAME_PATTERN, 1)
            .try_cast("bigint")
            .alias("tenant_id"),
            regexp_extract(path, _FILE_NAME_PATTERN, 2)
            .try_cast("bigint")
            .alias("run_id"),
            try_validate_utf8(col("content").cast("string")).alias("body"),
        )
    )


def _list_files_recursive(
    spark: SparkSession, system: FileSystem, root: str, tasks: int
) -> DataFrame:
    """Return the ``name`` of every non-hidden file under ``root``, repartitioning the directories at each level."""
    dirs_df = spark.range(1, numPartitions=1).select(lit("").alias("name"))
    level_dfs = []
    while not dirs_df.isEmpty():
        repartitioned_df = dirs_df.repartition(tasks, "name")
        entries_df = repartitioned_df.mapInArrow(
            partial(_list, system=system, root=root), "name string, is_file boolean"
        )
        level_dfs.append(
            staged(entries_df.where(~col("name").rlike(_HIDDEN_PATH_PATTERN)))
        )
        dirs_df = level_dfs[-1].where("NOT is_file").select("name")
    return (
        reduce(lambda acc, df: acc.union(df), level_dfs).where("is_file").select("name")
    )


def _list(
    batches: Iterator[pa.RecordBatch], system: FileSystem, root: str
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the files and directories directly under each input path."""
    paths = (root + name for batch in batches for name in batch["name"].to_pylist())
    entries = (entry for path in paths for entry in _iter_directory(system, path))
    rows = (
        {"name": path.removeprefix(root), "is_file": is_file}
        for path, is_file in entries
    )
    while buffer := list(islice(rows, _NAMES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(buffer)


def _iter_directory(system: FileSystem, path: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_file)`` for each direct child of ``path``, or for ``path`` itself if it is a file."""
    if system.get_file_info(path).is_file:
        yield path, True
    elif isinstance(system, LocalFileSystem):
        # Stream entries with scandir, because Arrow materialises the entire directory listing.
        with os.scandir(path) as entries:
            yield from (
                (entry.path, entry.is_file())
                for entry in entries
                if entry.is_file() or entry.is_dir()
            )
    else:
        entries = system.get_file_info(FileSelector(path))
        yield from (
            (entry.path, entry.is_file)
            for entry in entries
            if entry.type in (FileType.File, FileType.Directory)
        )


def _read(
    batches: Iterator[pa.RecordBatch], system: FileSystem, root: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        with system.open_input_stream(root + name, compression=None) as file:
            buffer.append({"name": name, "content": file.read()})
        buffered_bytes += len(buffer[-1]["content"])
        if buffered_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
