"""Report catalog: the available reports, their payload locations and their record schemas."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from reportloom.functions.common import first_match
from reportloom.functions.field_types import FIELD_TYPES

Setting = TypeVar("Setting", bound=Hashable)

# Records per page or block, maximum pages per run, feed timeout, and default subsidiary.
CHUNK_SIZE = 3900
MAX_PAGES = 200
FEED_TIMEOUT_MS = 30000
DEFAULT_SUBSIDIARY = "2"

_RECORD_COLUMNS = (
    "run_id",
    "tenant_id",
    "report",
    "scope",
    "requested_at",
    "page_no",
    "pos",
    "record_id",
)


class Handling(Enum):
    """How a report's payload is extracted from the response and delivered."""

    PAGED = "paged"  # `data` of each page
    DIRECTORY = "directory"  # `data`, which must be an array without nulls
    MATRIX = "matrix"  # `periods` of `data`, or of the document if `data` is falsy
    DATA_ONLY = "data_only"  # `data`
    SINGLE_ROW = "single_row"  # a one-element array holding `data`
    DATA_OR_SELF = (
        "data_or_self"  # `data`, or the document if `data` is null or missing
    )
    UNCHANGED = "unchanged"  # the document


@dataclass(frozen=True)
class Field:
    """A record field: its JSON key (``label``), output column (``name``) and type from ``FIELD_TYPES``."""

    label: str
    name: str
    type: str = "string"
    is_required: bool = False
    is_record_id: bool = False

    def __post_init__(self) -> None:
        if self.type not in FIELD_TYPES:
            raise ValueError(
                f"field {self.name!r} has type {self.type!r}; expected one of {sorted(FIELD_TYPES)}"
            )
        if self.name.lower() in _RECORD_COLUMNS:
            raise ValueError(
                f"field name {self.name!r} is taken by a column that every record has"
            )


@dataclass(frozen=True)
class Report:
    """A report definition. Without ``fields``, its payload is passed through untyped."""

    name: str
    handling: Handling
    takes_subsidiary: bool = False
    max_pages: int = MAX_PAGES
    fields: tuple[Field, ...] = ()

    def __post_init__(self) -> None:
        if len({field.label for field in self.fields}) < len(self.fields):
            raise ValueError(f"report {self.name!r} declares a label twice")

    @property
    def is_paged(self) -> bool:
        return self.handling is Handling.PAGED

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def record_id(self) -> Field:
        """The field that identifies a record within a tenant."""
        for field in self.fields:
            if field.is_record_id:
                return field
        raise ValueError(f"report {self.name!r} declares no record id")


@dataclass(frozen=True)
class Catalog:
    """The reports a job processes. Expressions are built only for these reports to keep query plans small."""

    reports: tuple[Report, ...]

    def __iter__(self) -> Iterator[Report]:
        return iter(self.reports)

    def __getitem__(self, name: str) -> Report:
        for report in self:
            if report.name == name:
                return report
        raise KeyError(f"unknown report {name!r}; the catalog has {self.names}")

    @property
    def names(self) -> list[str]:
        return [report.name for report in self]

    @property
    def has_paged(self) -> bool:
        return any(report.is_paged for report in self)

    @property
    def page_cap(self) -> Column:
        """The maximum number of pages per run for each row's report."""
        return self.per_report(lambda report: report.max_pages)

    def only(self, *names: str) -> Catalog:
        return Catalog(tuple(self[name] for name in dict.fromkeys(names)))

    def where(self, predicate: Callable[[Report], object]) -> Catalog:
        return Catalog(tuple(report for report in self if predicate(report)))

    def handled_as(self, *handlings: Handling) -> Catalog:
        return self.where(lambda report: report.handling in handlings)

    def with_fields(self, fields: Mapping[str, Sequence[Field]]) -> Catalog:
        """Return a catalog with the fields of the named reports set or replaced."""
        return Catalog(
            tuple(
                replace(report, fields=tuple(fields.get(report.name, report.fields)))
                for report in self
            )
        )

    def with_only_fields(self, *names: str) -> Catalog:
        """Prune each report to its record id and the named fields, so no other field is extracted."""
        return self.with_fields(
            {
                report.name: [
                    f for f in report.fields if f.is_record_id or f.name in names
                ]
                for report in self
            }
        )

    def report_is(self, predicate: Callable[[Report], object]) -> Column:
        """Return a boolean column indicating whether each row's report satisfies ``predicate``."""
        matching = self.where(predicate)
        return lit(True) if matching == self else col("report").isin(matching.names)

    def per_report(
        self,
        get_setting: Callable[[Report], Setting],
        build: Callable[[Setting], Column] = lit,
    ) -> Column:
        """Build a CASE expression from each report's setting, so a single scan can process many reports.

        Reports with the same setting share a branch. A setting of None yields null.
        """
        names_by_setting: dict[Setting, list[str]] = {}
        for report in self:
            if (value := get_setting(report)) is not None:
                names_by_setting.setdefault(value, []).append(report.name)
        if not names_by_setting:
            return lit(None)
        if list(names_by_setting.values()) == [self.names]:
            return build(*names_by_setting)
        return first_match(
            (col("report").isin(names), build(value))
            for value, names in names_by_setting.items()
        )

    def per_handling(self, build: Callable[[Handling], Column]) -> Column:
        """Build an expression that dispatches on the handling mode of each row's report."""
        return self.per_report(lambda report: report.handling, build)


# Maps upstream partner labels to partner directory columns.
PARTNER_FIELDS = (
    Field("ID", "id"),
    Field("ID interno", "internalId", is_record_id=True),
    Field("Nombre", "name"),
    Field("Acceso de inicio de sesión", "hasLoginAccess", "flag"),
    Field("Departamento", "departamento", "string_or_blank"),
)

STANDARD_CATALOG = Catalog(
    (
        Report("cash_inflow", Handling.MATRIX, takes_subsidiary=True),
        Report("partners", Handling.DIRECTORY, fields=PARTNER_FIELDS),
        Report("customers", Handling.PAGED),
        Report("region_sales_accumulated", Handling.PAGED),
        Report("region_item_sales_accumulated", Handling.PAGED),
        Report("sales_orders", Handling.DATA_ONLY),
        Report("purchase_orders", Handling.SINGLE_ROW, takes_subsidiary=True),
        Report("entered_orders", Handling.DATA_OR_SELF),
        Report("sales_funnel", Handling.DATA_OR_SELF),
        Report("region_sales", Handling.DATA_OR_SELF),
        Report("region_item_sales", Handling.DATA_OR_SELF),
        Report("general_ledger", Handling.UNCHANGED),
    )
)

PAGED_REPORTS = tuple(report.name for report in STANDARD_CATALOG if report.is_paged)
