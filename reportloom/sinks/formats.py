"""File formats and layouts for output tables, with readers and writers that round-trip losslessly."""

import csv
import io
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    substring_index,
    to_csv,
    to_json,
)
from pyspark.sql.types import StructType

from reportloom.functions.common import quoted
from reportloom.functions.json_text import (
    member,
    strip_object_braces,
    build_json_object,
    coalesce_json_null,
)
from reportloom.session import PARQUET_OPTIONS
from reportloom.sinks.block_files import write_block_files

# Metadata columns of a CSV table, not written to its files: each row's file and its sort key within that file.
FILE, LINE = "_file", "_line"

ROWS_PER_LOOKUP_PAGE = 16

_PAGE_LIMITS = (
    "parquet.page.row.count.limit",
    "parquet.page.size.row.check.min",
    "parquet.page.size.row.check.max",
)
_SMALL_PAGE_OPTIONS = dict.fromkeys(_PAGE_LIMITS, ROWS_PER_LOOKUP_PAGE)
# Longer IN lists are checked against Parquet's page index only as a min/max range.
_MAX_IN_FILTER_VALUES = 10
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_FORMAT_OPTIONS = {
    "parquet": PARQUET_OPTIONS,
    "json": {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS},
    # Use spreadsheet-compatible quoting. Spark's defaults would trim values and escape with backslashes.
    "csv": {
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_TIMESTAMP_OPTIONS,
    },
}


@dataclass(frozen=True)
class Table:
    """An output table definition.

    ``format`` is parquet, json (one object per line) or csv (one file with a header per value of
    ``FILE``). For json, ``nested`` may name a column of single-line JSON text that is written as a nested value
    rather than as a quoted string. If ``key`` is set, loads are upserts: a load's rows replace all earlier
    rows with the same key. If ``lookup_by`` is set, Parquet files are sorted by that column and written
    with small pages, so that the page index can skip pages that do not match an :func:`isin_pushdown` filter.
    """

    name: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    nested: str | None = None
    key: tuple[str, ...] = ()
    lookup_by: str | None = None


def write_files(df: DataFrame, table: Table, path: str) -> None:
    """Write ``df`` to ``path``, which must not already exist."""
    if table.format == "csv":
        _write_csv(df, path)
    elif table.nested:
        _to_json_lines(df, table).write.partitionBy(*table.partition_by).text(path)
    elif table.lookup_by:
        sorted_df = df.sortWithinPartitions(*table.partition_by, table.lookup_by)
        sorted_df.write.partitionBy(*table.partition_by).options(
            **PARQUET_OPTIONS | _SMALL_PAGE_OPTIONS
        ).parquet(path)
    else:
        df.write.partitionBy(*table.partition_by).options(
            **_FORMAT_OPTIONS[table.format]
        ).save(path, table.format)


def read_files(
    spark: SparkSession, table: Table, path: str, schema: StructType
) -> DataFrame:
    """Read a table written by :func:`write_files`, preserving column order. ``FILE`` is returned as a full path."""
    if table.format == "csv":
        df = _read_csv(spark, path, schema)
    elif table.nested:
        df = _from_json_lines(spark.read.text(path), table, schema)
    else:
        df = spark.read.options(**_FORMAT_OPTIONS[table.format]).load(
            path, table.format, schema
        )
    return df if df.columns == schema.names else df.select(*map(quoted, schema.names))


def read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet folders with the same schema and layout in a single scan.

    With a union, Spark would plan the downstream steps separately for each folder.
    """
    # Without this option, Spark rejects partition folders under multiple root paths.
    df = (
        spark.read.schema(schema)
        .option("ignoreInvalidPartitionPaths", True)
        .parquet(*paths)
    )
    return df if df.columns == schema.names else df.select(*map(quoted, schema.names))


def isin_pushdown(name: str, values: Sequence[object]) -> Column:
    """Build an ``isin`` filter as an OR of short IN lists, so that each value is pushed down to Parquet."""
    if len(values) <= _MAX_IN_FILTER_VALUES:
        return col(name).isin(*values)
    return isin_pushdown(name, values[: len(values) // 2]) | isin_pushdown(
        name, values[len(values) // 2 :]
    )


def _write_csv(df: DataFrame, path: str) -> None:
    names = [name for name in df.columns if name not in (FILE, LINE)]
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(names)
    columns = [col(quoted(name)) for name in names]
    if (
        len(columns) == 1
    ):  # A null in the only column would produce a blank line, which readers skip.
        columns = [coalesce(columns[0].cast("string"), lit(""))]
    lines = df.select(
        FILE, LINE, concat(to_csv(struct(*columns), _FORMAT_OPTIONS["csv"]), lit("\n"))
    )
    write_block_files(lines.toDF("file", "line", "text"), path, header.getvalue())


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV table. Each multi-line file is read sequentially by one task, so increasing ids preserve row order."""
    data_schema = StructType(
        [field for field in schema if field.name not in (FILE, LINE)]
    )
    # Each small file gets its own parser, whose default buffers would be larger than the file.
    buffer_options = {"inputBufferSize": 2**15, "maxColumns": len(data_schema) + 1}
    reader = spark.read.options(
        **_FORMAT_OPTIONS["csv"],
        **buffer_options,
        header=True,
        multiLine=True,
        recursiveFileLookup=True,
    )
    return reader.csv(path, data_schema).withColumns(
        {FILE: col("_metadata.file_path"), LINE: monotonically_increasing_id()}
    )


def _to_json_lines(df: DataFrame, table: Table) -> DataFrame:
    outer_json = to_json(
        struct(*(quoted(name) for name in df.columns if name != table.nested)),
        _FORMAT_OPTIONS["json"],
    )
    line = build_json_object(
        strip_object_braces(outer_json),
        member(table.nested, coalesce_json_null(table.nested)),
    )
    return df.select(*table.partition_by, line.alias("value"))


def _from_json_lines(lines: DataFrame, table: Table, schema: StructType) -> DataFrame:
    # Split on the nested value's key. This is safe because unescaped quotes cannot occur inside a JSON string.
    delimiter = f',"{table.nested}":'
    outer_json = substring_index("value", delimiter, 1)
    outer_schema = StructType(
        [
            field
            for field in schema
            if field.name not in (table.nested, *table.partition_by)
        ]
    )
    nested_start = length(outer_json) + len(delimiter) + 1
    # An empty table has no partition folders, so its partition columns are not discovered.
    partition_cols = {
        name: col(name) if name in lines.columns else lit(None)
        for name in table.partition_by
    }
    return lines.select(
        *(
            value.cast(schema[name].dataType).alias(name)
            for name, value in partition_cols.items()
        ),
        from_json(concat(outer_json, lit("}")), outer_schema, _TIMESTAMP_OPTIONS).alias(
            "plain"
        ),
        substring("value", nested_start, length("value") - nested_start).alias(
            table.nested
        ),
    ).select(*table.partition_by, "plain.*", table.nested)
