"""Transform the weekly cash-inflow ``periods`` into a category-by-week matrix."""

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    create_map,
    exists,
    from_json,
    get,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_keys,
    max_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from reportloom.catalog import Catalog, Handling
from reportloom.functions.common import built_once
from reportloom.functions.field_types import as_amount_or_zero
from reportloom.functions.json_text import (
    build_json_array,
    strip_object_braces,
    build_json_object,
)
from reportloom.functions.json_values import Json, members_type
from reportloom.operators.columns import round_amounts
from reportloom.operators.envelope import (
    LARGE_JSON_OPTIONS,
    UnwrapRule,
    raw_member_json,
    read_payload,
)
from reportloom.operators.keys import RUN_KEY, SERIES_ORDER


class Category(NamedTuple):
    metric: str
    label: str
    column: str


# Matrix rows in output order: upstream metric name, row label, and column name in the weekly tables.
CATEGORIES = (
    Category("accountsReceivable", "Cuentas por Cobrar", "receivable"),
    Category("salesOrders", "Órdenes de Venta", "sales_orders"),
    Category("totalInflow", "Total", "total"),
)
LABEL_COLUMN = "categoriaCuenta"
AMOUNTS = tuple(category.column for category in CATEGORIES)

_METRICS_TYPE = members_type(category.metric for category in CATEGORIES)


def read_periods(decoded: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``periods``, an array of ``week_start`` and the three unrounded amounts, to matrix report rows.

    A period's week is its first key in source order. A malformed period has at least one null amount.
    """
    is_matrix = catalog.report_is(lambda report: report.handling is Handling.MATRIX)
    period_maps = read_payload(
        Handling.MATRIX, lambda periods: periods.cast("array<map<string, variant>>")
    )
    return decoded.withColumn("periods", when(is_matrix, period_maps)).withColumn(
        "periods", _typed_periods()
    )


def has_malformed_period() -> Column:
    """Return whether any of a row's ``periods`` failed to parse."""
    return exists(
        "periods", lambda period: isnull(sum(period[name] for name in AMOUNTS))
    )


def explode_periods(
    pages: DataFrame, run_columns: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Explode valid pages into one row per period, with a 0-based ``pos``. A run without periods gets one null row."""
    return pages.select(
        *run_columns, posexplode_outer("periods").alias("pos", "period")
    ).select(*run_columns, "pos", "period.*")


def weekly_amounts(pages: DataFrame, run_columns: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return one row per run and week with rounded amounts. ``run_columns`` lists a run's keys and attributes.

    A duplicate week keeps its first position and its last amounts. ``week_pos`` is the 1-based position
    within the run; a run without periods has one row with ``week_pos`` 0 and nulls.
    """
    week_pos = (
        count("pos").over(Window.partitionBy(*run_columns).orderBy("pos")).cast("int")
    )
    return (
        explode_periods(pages, run_columns)
        .groupBy(*run_columns, "week_start")
        .agg(
            F.min("pos").alias("pos"),
            *(max_by(name, "pos").alias(name) for name in AMOUNTS),
        )
        .transform(round_amounts, AMOUNTS)
        .withColumn("week_pos", week_pos)
        .drop("pos")
    )


def unpivot_categories(weeks: DataFrame) -> DataFrame:
    """Unpivot the three amount columns into three labelled rows with ``ord`` and ``amount``."""
    category_structs = (
        struct(
            lit(ordinal).alias("ord"),
            lit(label).alias(LABEL_COLUMN),
            col(name).alias("amount"),
        )
        for ordinal, (_, label, name) in enumerate(CATEGORIES, 1)
    )
    return weeks.select("*", inline(array(*category_structs))).drop(*AMOUNTS)


def matrix_json(weeks: DataFrame, run_columns: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return one row per run with ``matrix``, a JSON array of three objects, each with a label then a key per week.

    All weeks collected for a run come from a single response, so no group is larger than one input row.
    """

    def build_cell_json(key: Column, value: Column) -> Column:
        return strip_object_braces(to_json(create_map(key, value)))

    def build_row_json(category: Category) -> Column:
        cells = transform(
            "weeks",
            lambda week: build_cell_json(week.week_start, week[category.column]),
        )
        return build_json_object(
            build_cell_json(lit(LABEL_COLUMN), lit(category.label)), cells
        )

    week_struct = when(col("week_pos") > 0, struct("week_pos", "week_start", *AMOUNTS))
    return (
        weeks.groupBy(*run_columns)
        .agg(sort_array(collect_list(week_struct)).alias("weeks"))
        .select(
            *run_columns,
            build_json_array(*map(build_row_json, CATEGORIES)).alias("matrix"),
        )
    )


def discover_weeks(weeks: DataFrame) -> list[str]:
    """Return the distinct weeks in first-seen order. Raise ``ValueError`` if there are too many to pivot."""
    max_weeks = int(weeks.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    week_rows = (
        weeks.where(isnotnull("week_start"))
        .groupBy("week_start")
        .agg(F.min(struct(*SERIES_ORDER, "week_pos")).alias("first_seen"))
        .orderBy("first_seen")
        .take(max_weeks + 1)
    )
    if len(week_rows) > max_weeks:
        raise ValueError(
            f"more than {max_weeks} distinct weeks: name the weeks, or raise spark.sql.pivotMaxValues"
        )
    return [row.week_start for row in week_rows]


def week_columns(week_starts: Sequence[str]) -> dict[str, str]:
    """Map each week to a unique, sanitized column name, such as ``week_2026_03_02``."""
    names: dict[str, str] = {}
    name_counts: Counter[str] = Counter()
    for week in dict.fromkeys(week_starts):
        name = re.sub("[^0-9a-z]+", "_", f"week {week}".lower())
        name_counts[name] += 1
        names[week] = name if name_counts[name] == 1 else f"{name}__{name_counts[name]}"
    return names


def pivot_weeks(weeks: DataFrame, week_starts: Sequence[str]) -> DataFrame:
    """Pivot to three rows per run and one column per requested week, with nulls for weeks the run lacks.

    Each week column stores the original week string in its metadata.
    """
    names = week_columns(week_starts)
    group_keys = ("run_id", "ord", "scope", LABEL_COLUMN)
    return (
        unpivot_categories(weeks)
        .groupBy(*group_keys)
        .pivot("week_start", list(names))
        .agg(F.max("amount"))
        .toDF(*group_keys, *names.values())
        .select(
            *group_keys,
            *(
                col(name).alias(name, metadata={"week": week})
                for week, name in names.items()
            ),
        )
    )


@built_once
def _typed_periods() -> Column:
    """Convert ``periods`` from week-to-metrics maps into structs of week and amounts."""

    def extract_week(period: Column, week_key: Column) -> Column:
        metrics = period[week_key]
        has_metrics = isnotnull(metrics) & ~is_variant_null(metrics)
        return when(
            has_metrics,
            struct(
                week_key.alias("start"),
                Json(metrics).cast(_METRICS_TYPE).alias("metrics"),
            ),
        )

    def cast_amounts(week: Column) -> Column:
        amounts = (
            as_amount_or_zero(Json(week.metrics[metric])).alias(name)
            for metric, _, name in CATEGORIES
        )
        return when(isnotnull(week), struct(week.start.alias("week_start"), *amounts))

    return transform(zip_with("periods", _first_keys(), extract_week), cast_amounts)


def _first_keys() -> Column:
    """Return each period's first key. Variants sort keys, so the rare multi-key case re-parses the raw JSON."""
    uses_data = UnwrapRule.TRUTHY_DATA_OR_SELF.takes_data
    parent_json = when(uses_data, raw_member_json("body", "data")).otherwise(
        col("body")
    )
    raw_periods = from_json(
        raw_member_json(parent_json, "periods"), "array<string>", LARGE_JSON_OPTIONS
    )
    return when(
        exists("periods", lambda period: size(period) > 1),
        transform(raw_periods, lambda period: get(json_object_keys(period), 0)),
    ).otherwise(transform("periods", lambda period: get(map_keys(period), 0)))
