"""An output directory with atomic multi-table commits.

Each load writes regular Spark tables to a new numbered directory, then commits by writing a small marker file::

    out/000001-full/errors/ ...  _load.json
    out/000002-batch-7/errors/ ...  _load.json
    out/000003-batch-8/errors/ ...                 (interrupted: no commit marker, so readers skip it)

A *full* load supersedes all earlier loads; any other load is incremental. Nothing is overwritten or deleted,
so the last committed state stays readable after a failure at any point. Only one job may write at a time.
"""

from __future__ import annotations

import json
import logging
import re
import time
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import reduce
from itertools import pairwise
from operator import and_, or_

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnull, lit, to_date
from pyspark.sql.types import StructType

from reportloom.folders import HadoopFolder
from reportloom.functions.common import to_utc_ntz
from reportloom.session import new_scratch_path
from reportloom.sinks.formats import (
    Table,
    read_files,
    read_parquet_folders,
    write_files,
)

log = logging.getLogger(__name__)

FULL = "full"
LOADS_PER_MERGE = 8

_MARKER = "_load.json"
_LOAD_FOLDER = re.compile(r"([0-9]{6,})-([A-Za-z0-9_.-]+)")
_TOMBSTONE_COLUMN = "_deleted"
_MAX_CONCURRENT_WRITES = 8
_MAX_RANGES_PER_FILTER = 16


@dataclass
class Load:
    """The tables in one numbered directory. Covers ``merged`` loads, starting at load number ``covers_from``."""

    spark: SparkSession
    path: str
    name: str
    covers_from: int
    merged: int = 1
    tables: dict[str, dict] = field(default_factory=dict)

    def write(self, outputs: Mapping[Table, DataFrame]) -> None:
        """Write tables concurrently so that small ones do not leave the cluster idle."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), *out)
                for out in outputs.items()
            ]
        for future in futures:
            future.result()
        for table, df in outputs.items():
            self.tables[table.name] = {
                "layout": asdict(table),
                "schema": df.schema.jsonValue(),
            }

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str) -> Table:
        layout = self.tables[name]["layout"]
        return Table(
            **{
                **layout,
                "partition_by": tuple(layout["partition_by"]),
                "key": tuple(layout["key"]),
            }
        )

    def read(self, name: str) -> DataFrame:
        """Read the rows this load wrote to a table, excluding tombstones."""
        return _drop_tombstones(self.changes(name))

    def changes(self, name: str) -> DataFrame:
        """Like :meth:`read`, but include tombstones."""
        schema = StructType.fromJson(self.tables[name]["schema"])
        return read_files(self.spark, self.table(name), self.folder(name), schema)

    def _write(self, table: Table, df: DataFrame) -> None:
        start_time = time.monotonic()
        self.spark.sparkContext.setJobDescription(f"write {table.name} ({self.name})")
        write_files(df, table, self.folder(table.name))
        log.info(
            "wrote %s in %.1f s", self.folder(table.name), time.monotonic() - start_time
        )


class Store:
    """A table store at ``root``, which defaults to a new path in the session's shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        self._folder = HadoopFolder(spark, self.root)
        self._finished: dict[str, Load] = {}
        # There is only one writer, so the directory listing can be cached while a load is in progress.
        self._listing: list[tuple[int, str]] | None = None

    def publish(self, outputs: Mapping[Table, DataFrame]) -> Store:
        """Replace the store's contents with the given tables."""
        with self.load(FULL) as load:
            load.write(outputs)
        return self

    @contextmanager
    def load(self, name: str) -> Iterator[Load]:
        """Start a load. Its tables are committed and become visible when the block exits without an error."""
        all_loads = self._begun()
        number = max((number for number, _ in all_loads), default=0) + 1
        folder = _folder_name(number, name)
        if not _LOAD_FOLDER.fullmatch(folder):
            raise ValueError(
                f"a load name may hold letters, digits, '_', '.' and '-', unlike {name!r}"
            )
        load = Load(
            self.spark,
            f"{self.root}/{folder}",
            name,
            covers_from=0 if name == FULL else number,
        )
        self._listing = [*all_loads, (number, name)]
        try:
            yield load
        finally:
            self._listing = None
        marker = {
            "covers_from": load.covers_from,
            "merged": load.merged,
            "tables": load.tables,
        }
        self._folder.write_text(f"{folder}/{_MARKER}", json.dumps(marker))
        self._finished[folder] = load
        log.info(
            "finished %s with %s", load.path, ", ".join(load.tables) or "no tables"
        )

    def has_load(self, name: str) -> bool:
        """Return whether a load with this name was committed, even if it was later compacted or superseded."""
        return self.finished_load(name) is not None

    def finished_load(self, name: str) -> Load | None:
        return next(
            filter(
                None,
                (
                    self._open(number, name)
                    for number, load_name in self._begun()
                    if load_name == name
                ),
            ),
            None,
        )

    def load_names(self) -> list[str]:
        """Return the names of the committed loads that make up the current state, oldest first."""
        return [load.name for load in self._live_loads()]

    def table_names(self) -> list[str]:
        return sorted({name for load in self._live_loads() for name in load.tables})

    def path(self, name: str) -> str:
        """Return the directory with a table's latest files. After :meth:`publish`, it contains the whole table."""
        return self._loads_with(name)[-1].folder(name)

    def read(
        self, name: str, predicate: Column | None = None, keys_in: str | None = None
    ) -> DataFrame:
        """Read a table's current committed state. A predicate on its key is pushed down to every file scan.

        Newer loads are scanned a second time to find the keys they supersede. ``keys_in`` can name another table
        to scan for those keys instead, provided it contains the same keys in each load.
        """
        return _drop_tombstones(
            _merge_loads(self._loads_with(name), name, predicate, keys_in)
        )

    def read_during(self, name: str, df: DataFrame, time_col: str) -> DataFrame:
        """Read the stored rows whose ``time_col`` falls within the time ranges covered by ``df``.

        Loads arrive roughly in time order, so Parquet statistics let the scan skip the rest. A late-arriving
        row adds a separate range instead of pulling in all the history since its timestamp.
        """
        predicates = (
            col(time_col).between(to_utc_ntz(start), to_utc_ntz(end))
            for start, end in _covering_time_ranges(df, time_col)
        )
        return self.read(name, reduce(or_, predicates, lit(False)))

    def history(
        self,
        name: str,
        df: DataFrame,
        join_keys: Sequence[str],
        time_col: str | None = None,
    ) -> DataFrame:
        """Return the stored rows that match ``df`` on ``join_keys``, pruning the scan by ``time_col`` if given.

        Rows with matching keys are assumed to have the same ``time_col`` value.
        ``df`` must have the table's columns. A table that does not exist yet is treated as empty.
        """
        if name not in self.table_names():
            return df.where("false")
        stored_df = (
            self.read_during(name, df, time_col) if time_col else self.read(name)
        )
        return stored_df.join(df.select(*join_keys), list(join_keys), "left_semi")

    def compact(self) -> None:
        """Run size-tiered compaction: merge the latest loads once enough of the same size have accumulated.

        For n loads, readers open O(log n) directories and each row is rewritten O(log n) times. Cascading merges
        are combined into one, so a call rewrites each row at most once.
        """
        live_loads = self._live_loads()
        sizes = [load.merged for load in live_loads]
        while len(sizes) >= LOADS_PER_MERGE and sizes[-LOADS_PER_MERGE] <= sizes[-1]:
            sizes[-LOADS_PER_MERGE:] = [sum(sizes[-LOADS_PER_MERGE:])]
        if len(sizes) < len(live_loads):
            loads_to_merge = live_loads[len(sizes) - 1 :]
            tables = {
                load.table(name) for load in loads_to_merge for name in load.tables
            }
            with self.load("merged") as load:
                load.covers_from, load.merged = loads_to_merge[0].covers_from, sizes[-1]
                load.write(
                    {
                        table: _merge_loads(loads_to_merge, table.name)
                        for table in tables
                    }
                )

    def obsolete_paths(self) -> list[str]:
        """Return the directories new readers no longer open. Deletion is left to the storage retention policy."""
        live_paths = [load.path for load in self._live_loads()]
        paths = [f"{self.root}/{_folder_name(*entry)}" for entry in self._begun()]
        return (
            [
                path
                for path in paths[: paths.index(live_paths[-1])]
                if path not in live_paths
            ]
            if live_paths
            else []
        )

    def _begun(self) -> list[tuple[int, str]]:
        """Return the number and name of every load, committed or not, oldest first."""
        if self._listing:
            return self._listing
        matches = filter(None, map(_LOAD_FOLDER.fullmatch, self._folder.names()))
        return sorted((int(match[1]), match[2]) for match in matches)

    def _open(self, number: int, name: str) -> Load | None:
        folder = _folder_name(number, name)
        if folder not in self._finished and self._folder.exists(f"{folder}/{_MARKER}"):
            marker = json.loads(self._folder.read_text(f"{folder}/{_MARKER}"))
            self._finished[folder] = Load(
                self.spark, f"{self.root}/{folder}", name, **marker
            )
        return self._finished.get(folder)

    def _live_loads(self) -> list[Load]:
        """Return the committed loads that have not been superseded, oldest first."""
        live_loads: list[Load] = []
        for number, name in reversed(self._begun()):
            if (not live_loads or number < live_loads[0].covers_from) and (
                load := self._open(number, name)
            ):
                live_loads.insert(0, load)
        return live_loads

    def _loads_with(self, name: str) -> list[Load]:
        loads = [load for load in self._live_loads() if name in load.tables]
        if not loads:
            raise KeyError(
                f"no table {name!r} in {self.root}; it has {self.table_names()}"
            )
        return loads


def with_deletes(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Append tombstones to a keyed table's rows, deleting any rows that earlier loads have for ``keys``."""
    return df.unionByName(
        keys.withColumn(_TOMBSTONE_COLUMN, lit(True)), allowMissingColumns=True
    )


def publish_table(df: DataFrame, name: str, root: str | None) -> DataFrame:
    """Publish a job's only table as Parquet and read it back."""
    return Store(df.sparkSession, root).publish({Table(name): df}).read(name)


def _merge_loads(
    loads: Sequence[Load],
    name: str,
    predicate: Column | None = None,
    keys_in: str | None = None,
) -> DataFrame:
    """Merge a table across loads, including tombstones. Keyed tables keep only the rows from each key's latest load.

    Older loads are only anti-joined against the keys of newer ones. While that key set is small, stored rows
    are not shuffled.
    """
    newest_first = [load for load in reversed(loads) if name in load.tables]
    dfs = [
        df if predicate is None else df.where(predicate)
        for df in _scan_loads(newest_first, name)
    ]
    key_cols = newest_first[0].table(name).key
    if len(dfs) == 1 or not key_cols:
        return _union(dfs)
    newer_dfs = (
        [load.changes(keys_in) for load in newest_first[:-1]] if keys_in else dfs[:-1]
    )
    newer_keys_df = (
        _union(_add_load_age(newer_dfs))
        .groupBy(*key_cols)
        .min("_age")
        .toDF(*(f"_newer_{column}" for column in (*key_cols, "age")))
    )
    key_conditions = (equal_null(column, f"_newer_{column}") for column in key_cols)
    is_superseded = reduce(and_, key_conditions, col("_newer_age") < col("_age"))
    retained_df = _union(_add_load_age(dfs)[1:]).join(
        newer_keys_df, is_superseded, "left_anti"
    )
    return _union([dfs[0], retained_df.drop("_age")])


def _add_load_age(newest_first: Sequence[DataFrame]) -> list[DataFrame]:
    return [df.withColumn("_age", lit(age)) for age, df in enumerate(newest_first)]


def _scan_loads(loads: Sequence[Load], name: str) -> list[DataFrame]:
    """Read a table's changes per load, or in one scan for append-only Parquet with the same layout and schema."""
    table_specs = [(load.table(name), load.tables[name]["schema"]) for load in loads]
    table, schema = table_specs[0]
    if (
        len(loads) == 1
        or table.key
        or table.format != "parquet"
        or any(spec != table_specs[0] for spec in table_specs)
    ):
        return [load.changes(name) for load in loads]
    return [
        read_parquet_folders(
            loads[0].spark,
            [load.folder(name) for load in loads],
            StructType.fromJson(schema),
        )
    ]


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return (
        df.where(isnull(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
        if _TOMBSTONE_COLUMN in df.columns
        else df
    )


def _covering_time_ranges(
    df: DataFrame, time_col: str
) -> list[tuple[datetime, datetime]]:
    """Return ranges covering all of ``time_col``: one per day, merged across the smallest gaps to cap the count."""
    bounds = (agg_func(time_col).cast("string") for agg_func in (F.min, F.max))
    daily_bounds_df = df.dropna(subset=time_col).groupBy(to_date(time_col)).agg(*bounds)
    ranges = sorted(
        (datetime.fromisoformat(start), datetime.fromisoformat(end))
        for _, start, end in daily_bounds_df.collect()
    )
    indices_by_gap = sorted(
        range(1, len(ranges)),
        key=lambda i: ranges[i][0] - ranges[i - 1][1],
        reverse=True,
    )
    split_points = sorted(
        {0, *indices_by_gap[: _MAX_RANGES_PER_FILTER - 1], len(ranges)}
    )
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise(split_points)
    ]


def _folder_name(number: int, name: str) -> str:
    return f"{number:06d}-{name}"
