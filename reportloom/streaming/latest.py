"""Latest-snapshot tables for partner directories and cash inflow cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from reportloom.functions.common import integer_divide
from reportloom.operators import paging
from reportloom.operators.columns import round_amounts
from reportloom.operators.faults import VALIDATION_COLUMNS, collect_errors
from reportloom.operators.keys import ATTEMPT_ORDER, PAGE_KEY, SERIES_ORDER
from reportloom.operators.landed import Landed
from reportloom.operators.matrix import AMOUNTS
from reportloom.operators.ordering import last_per_group
from reportloom.operators.records import RecordLayout
from reportloom.session import checkpointed
from reportloom.sinks.formats import Table, isin_pushdown
from reportloom.sinks.store import Load, Store, with_deletes

# Tables are range-partitioned and sorted by tenant hash, so a batch can skip most data for other tenants.
TENANT_BUCKETS = 32
# Batches with more tenants than this use a full table scan instead of point lookups.
MAX_LOOKUPS = 2000

_SCOPE_KEY = ("tenant_id", "scope")
_ENTRY_ORDER = (*SERIES_ORDER, "entry_no")
_LAYOUT_COLUMNS = ("bucket", "tenant_hash")
_TENANT_LAYOUT = {"partition_by": ("bucket",), "lookup_by": "tenant_hash"}

ATTEMPTS = Table("attempts", **_TENANT_LAYOUT)
ERRORS = Table("errors", key=("run_id",))
DIRECTORIES = Table(
    "directories", key=(*_SCOPE_KEY, *_LAYOUT_COLUMNS), **_TENANT_LAYOUT
)
CELLS = Table(
    "cells", key=(*_SCOPE_KEY, "week_start", *_LAYOUT_COLUMNS), **_TENANT_LAYOUT
)


def partner_directory(batch: DataFrame, store: Store, load: Load) -> None:
    """Update ``directories``. A tenant's partners are stored in one row, so they are replaced atomically."""
    landed = Landed(batch).only("partners")
    layout = RecordLayout(landed.catalog)

    def parse_partner(record: Column) -> Column:
        return struct(
            *(
                slot.typed(record).alias(field.name)
                for slot, field in layout.fields["partners"].items()
            )
        )

    directory = struct(transform(layout.records, parse_partner).alias("partners"))
    _upsert_latest_entries(landed, array(directory), DIRECTORIES, store, load)


def read_directory(store: Store) -> DataFrame:
    """Read the stored directories, exploded to one row per partner."""
    partners_df = store.read(DIRECTORIES.name).select(
        "*", posexplode("partners").alias("pos", "partner")
    )
    return partners_df.select("tenant_id", "pos", "run_id", "partner.*")


def cash_inflow_cells(batch: DataFrame, store: Store, load: Load) -> None:
    """Upsert the latest amounts per subsidiary and week into ``cells``, retaining weeks that newer runs omit."""
    _upsert_latest_entries(
        Landed(batch).only("cash_inflow"), col("periods"), CELLS, store, load
    )


def read_cells(store: Store) -> DataFrame:
    """Read the stored cells with their source run IDs, rounding amounts to cents."""
    return round_amounts(store.read(CELLS.name), AMOUNTS).select(
        *_SCOPE_KEY, "week_start", "run_id", *AMOUNTS
    )


def read_tenant_rows(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Read a table's rows for the tenants in ``df``, using partition pruning and predicate pushdown."""
    prefiltered_df = store.read(table.name, _build_tenant_filter(df))
    return prefiltered_df.join(
        df.select("tenant_id").distinct(), "tenant_id", "left_semi"
    )


def _build_tenant_filter(df: DataFrame) -> Column:
    """Build a pushdown predicate that matches all tenants in ``df``, and possibly others."""
    tenants = (
        df.select(*_LAYOUT_COLUMNS)
        .distinct()
        .orderBy("tenant_hash")
        .take(MAX_LOOKUPS + 1)
    )
    if len(tenants) > MAX_LOOKUPS:
        return lit(True)
    buckets = {row.bucket for row in tenants}
    hashes = [row.tenant_hash for row in tenants]
    return col("bucket").isin(*buckets) & isin_pushdown("tenant_hash", hashes)


def _add_tenant_bucket(df: DataFrame) -> DataFrame:
    hashed_df = df.withColumn("tenant_hash", pmod(xxhash64("tenant_id"), lit(2**32)))
    return hashed_df.withColumn(
        "bucket", integer_divide(col("tenant_hash") * TENANT_BUCKETS, 2**32).cast("int")
    )


def _repartition_by_bucket(df: DataFrame) -> DataFrame:
    """Rebalance by bucket to avoid every task writing a small file to every partition."""
    return df.hint("rebalance", "bucket")


def _upsert_latest_entries(
    landed: Landed, entries: Column, table: Table, store: Store, load: Load
) -> None:
    """Upsert each key of ``table`` from the latest snapshot that contains it, and update ``errors``.

    ``entries`` is the array of entries in a response. New entries are compared only with the stored ones. A
    tenant's full attempt history is read only if a retry has superseded the source attempt of a stored entry.
    """
    attempts_df = landed.counted().pages(
        entries=when(isnull("fault") & ~col("declined"), entries)
    )
    load.write(
        {
            ATTEMPTS: _repartition_by_bucket(
                _add_tenant_bucket(
                    attempts_df.select(
                        *PAGE_KEY, *ATTEMPT_ORDER, *VALIDATION_COLUMNS, "entries"
                    )
                )
            )
        }
    )
    incoming_df = load.read(ATTEMPTS.name)
    if table.name in store.table_names():
        history_df = store.history(
            ATTEMPTS.name, incoming_df, ["run_id"], "requested_at"
        ).where(_build_tenant_filter(incoming_df))
        all_attempts_df = incoming_df.unionByName(history_df)
        latest_attempts_df = checkpointed(
            paging.latest_attempts(all_attempts_df, landed.catalog)
        )
        changes_df = _compute_changes(latest_attempts_df, table, store)
    else:
        latest_attempts_df = incoming_df
        changes_df = _get_latest_entries(_explode_entries(incoming_df), table)
    errors_df = collect_errors(paging.run_outcomes(latest_attempts_df, landed.catalog))
    load.write(
        {
            table: _repartition_by_bucket(changes_df),
            ERRORS: with_deletes(errors_df, incoming_df.select("run_id")),
        }
    )


def _compute_changes(
    latest_attempts_df: DataFrame, table: Table, store: Store
) -> DataFrame:
    """Compute the upserts and deletes for ``table`` from the latest attempts of a batch's runs.

    ``stands`` flags stored entries whose source attempt has not been superseded. These are ranked with the new
    entries but not rewritten. Superseded entries are retracted and replaced by the latest remaining entry, if any.
    """
    existing_df = checkpointed(
        read_tenant_rows(store, table, latest_attempts_df)
        .join(
            latest_attempts_df.select("run_id", col("response_id").alias("counted_id")),
            "run_id",
            "left",
        )
        .withColumn(
            "stands", isnull("counted_id") | (col("counted_id") == col("response_id"))
        )
        .select(*table.key, *_ENTRY_ORDER, "stands")
    )
    superseded_df = existing_df.where("NOT stands")
    if not superseded_df.isEmpty():
        history_df = read_tenant_rows(store, ATTEMPTS, superseded_df)
        latest_attempts_df = last_per_group(
            latest_attempts_df.unionByName(history_df), ["run_id"], ATTEMPT_ORDER
        )
    candidates_df = _explode_entries(latest_attempts_df).unionByName(
        existing_df.where("stands"), allowMissingColumns=True
    )
    upserts_df = (
        _get_latest_entries(candidates_df, table).where("stands IS NULL").drop("stands")
    )
    return with_deletes(upserts_df, superseded_df.select(*table.key))


def _explode_entries(attempts_df: DataFrame) -> DataFrame:
    exploded_df = attempts_df.select(
        "*", posexplode("entries").alias("entry_no", "entry")
    )
    return exploded_df.select(
        *_SCOPE_KEY, *_LAYOUT_COLUMNS, *_ENTRY_ORDER, "response_id", "entry.*"
    )


def _get_latest_entries(entries_df: DataFrame, table: Table) -> DataFrame:
    return last_per_group(entries_df, table.key, _ENTRY_ORDER)
