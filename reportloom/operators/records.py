"""Extract record rows from decoded pages."""

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    ifnull,
    posexplode,
    struct,
    transform,
    when,
)

from reportloom.catalog import Catalog, Field, Handling, Report
from reportloom.functions.common import built_once, column
from reportloom.functions.field_types import FIELD_TYPES
from reportloom.functions.json_values import Json, members_type
from reportloom.operators.envelope import DATA, read_payload
from reportloom.operators.keys import PAGE_KEY, RUN_KEY
from reportloom.operators.ordering import last_per_group


def explode_records(
    pages: DataFrame,
    catalog: Catalog,
    element_type: str = "variant",
    keep: Sequence[str] = PAGE_KEY,
) -> DataFrame:
    """Explode pages into one row per untyped ``record``, with its 0-based position in the page as ``pos``."""
    return pages.select(
        *keep, posexplode(record_array(catalog, element_type)).alias("pos", "record")
    )


def typed_records(
    pages: DataFrame, catalog: Catalog, keep: Sequence[str] = PAGE_KEY
) -> DataFrame:
    """Explode pages into one row per record, with ``pos`` and a typed column per declared field.

    Records are not filtered or deduplicated. ``page_no`` and ``pos`` preserve the upstream order.
    """
    layout = RecordLayout(catalog)
    passthrough_columns = dict.fromkeys((*keep, "report"))
    return (
        pages.select(
            *passthrough_columns, posexplode(layout.records).alias("pos", "record")
        )
        .select(*passthrough_columns, "pos", *layout.typed_slots)
        .select(*keep, "pos", *layout.named_columns)
    )


def identified_records(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return :func:`typed_records` with a ``record_id`` taken from each report's id field."""
    return with_record_id(typed_records(pages, catalog), catalog)


def with_record_id(records: DataFrame, catalog: Catalog) -> DataFrame:
    record_id = catalog.per_report(lambda report: report.record_id.name, column)
    return records.withColumn("record_id", record_id.cast("string"))


@built_once
def packed_records(catalog: Catalog) -> Column:
    """Pack a decoded page's typed records into one array, which is far smaller than the response and pre-parsed."""
    layout = RecordLayout(catalog)

    def cast_record(record: Column) -> Column:
        return struct(*(slot.typed(record).alias(slot.name) for slot in layout.slots))

    return transform(layout.records, cast_record)


def unpack_records(
    pages: DataFrame, catalog: Catalog, keep: Sequence[str] = PAGE_KEY
) -> DataFrame:
    """Return :func:`typed_records` from pages whose ``records`` were packed for this catalog or a superset of it."""
    passthrough_columns = dict.fromkeys((*keep, "report"))
    return (
        pages.select(*passthrough_columns, posexplode("records").alias("pos", "record"))
        .select(*passthrough_columns, "pos", "record.*")
        .select(*keep, "pos", *RecordLayout(catalog).named_columns)
    )


def keyed_records(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return typed records that have an id, keeping the last occurrence of each id within a run."""
    return deduplicate_by_record_id(identified_records(pages, catalog))


def deduplicate_by_record_id(records: DataFrame) -> DataFrame:
    """Keep the last record per run and ``record_id``, dropping records with a null or empty id."""
    return last_per_group(
        records.where(col("record_id") != ""),
        (*RUN_KEY, "record_id"),
        ("page_no", "pos"),
    )


def record_array(catalog: Catalog, element_type: str) -> Column:
    """Return a page's records as an array of ``element_type``, or null if the payload is a scalar."""
    return catalog.per_handling(
        lambda handling: _extract_records(handling, element_type)
    )


class Slot(NamedTuple):
    """The n-th field of a given type in a record, shared across reports."""

    type: str
    number: int

    @property
    def name(self) -> str:
        return f"_{self.type}_{self.number}"

    def raw(self, record: Column) -> Json:
        """Return this slot's raw JSON value from an element of ``RecordLayout.records``."""
        return Json(record[self.name])

    def typed(self, record: Column) -> Column:
        return FIELD_TYPES[self.type](self.raw(record))


class RecordLayout:
    """Maps the declared fields of a catalog's reports to shared slots.

    For example, the first string field of a customer and of a ledger line are cast by the same expression.
    This casts the records of all reports in one pass, with no more generated code than the widest report
    needs. It also keeps labels out of column names, which Spark treats as case-insensitive.
    """

    def __init__(self, catalog: Catalog) -> None:
        self.catalog = catalog
        self.fields: dict[str, dict[Slot, Field]] = {
            report.name: {} for report in catalog
        }
        for report in catalog:
            slot_map = self.fields[report.name]
            for field in report.fields:
                slot_map[
                    Slot(field.type, sum(slot.type == field.type for slot in slot_map))
                ] = field
        self.slots = sorted(
            {slot for slot_map in self.fields.values() for slot in slot_map}
        )

    @property
    def records(self) -> Column:
        """A decoded page's records as an array of structs with one field per slot. Non-object elements are null."""
        schema = f"array<{members_type(slot.name for slot in self.slots)}>"
        return self.catalog.per_report(
            lambda report: (report.handling, self._by_label(report)),
            lambda args: _extract_records(*args).cast(schema),
        )

    @property
    def typed_slots(self) -> list[Column]:
        """The typed value of each slot, for rows whose ``record`` column holds an element of ``records``."""
        return [_typed_slot(slot) for slot in self.slots]

    @property
    def named_columns(self) -> list[Column]:
        """One column per field name, selected from ``typed_slots``; null for reports without that field."""
        names = dict.fromkeys(
            name for report in self.catalog for name in report.columns
        )
        return [self._slot_of(name).alias(name) for name in names]

    def describe(self, slot: Slot, getter: Callable[[Field], Hashable]) -> Column:
        """Return an attribute of the field that each row's report maps to ``slot``, or null if the slot is unused."""
        values = {
            report: getter(slot_map[slot])
            for report, slot_map in self.fields.items()
            if slot in slot_map
        }
        return self.catalog.per_report(lambda report: values.get(report.name))

    def _slot_of(self, name: str) -> Column:
        def find_slot_name(report: Report) -> str | None:
            return next(
                (
                    slot.name
                    for slot, field in self.fields[report.name].items()
                    if field.name == name
                ),
                None,
            )

        return self.catalog.per_report(find_slot_name, col)

    def _by_label(self, report: Report) -> str:
        slot_map = self.fields[report.name]
        return members_type(
            slot_map[slot].label if slot in slot_map else f"(unused {slot.name})"
            for slot in self.slots
        )


@built_once
def _typed_slot(slot: Slot) -> Column:
    return slot.typed(col("record")).alias(slot.name)


@built_once
def _extract_records(handling: Handling, element_type: str) -> Column:
    def to_array(payload: Json) -> Column:
        wrapped_object = when(payload.is_object, array(payload.cast(element_type)))
        return ifnull(payload.cast(f"array<{element_type}>"), wrapped_object)

    if handling is Handling.SINGLE_ROW:
        return array(DATA.cast(element_type))
    return read_payload(handling, to_array)
