"""Archive old runs from the landing table while preserving every attempt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, sha2

from reportloom.functions.common import to_utc_ntz
from reportloom.operators.ordering import last_per_group
from reportloom.session import staged
from reportloom.sinks.formats import Table
from reportloom.sinks.store import Store
from reportloom.sources.tables import read_landed_responses

LIVE = Table("responses", partition_by=("report",))
ARCHIVED_ATTEMPTS = Table("archived_attempts")
ARCHIVED_BODIES = Table("archived_bodies")

_BODY_KEY = ["tenant_id", "body_sha256"]


def archive_old_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2026-03-01",
) -> DataFrame:
    """Archive runs requested before ``cutoff``, except current snapshots, and return all live and archived attempts.

    The remaining runs form a new ``responses`` landing table. Reports are often unchanged between runs, so archived
    bodies are deduplicated per tenant; ``shared_by`` counts the archived attempts that reference each body.
    """
    landed = read_landed_responses(spark, data_dir)
    is_old = col("requested_at") < to_utc_ntz(cutoff)
    retained_runs = staged(landed.current_snapshots().where(is_old).select("run_id"))
    old_attempts = landed.responses.where(is_old)
    live = landed.responses.where(~is_old).unionByName(
        old_attempts.join(retained_runs, "run_id", "left_semi")
    )
    archived = old_attempts.withColumn("body_sha256", sha2("body", 256)).join(
        retained_runs, "run_id", "left_anti"
    )
    store = Store(spark, out_dir).publish(
        {
            LIVE: _deduplicate_attempts(live),
            ARCHIVED_ATTEMPTS: _deduplicate_attempts(archived.drop("body")),
            ARCHIVED_BODIES: archived.select(*_BODY_KEY, "body")
            .dropna(subset="body")
            .dropDuplicates(_BODY_KEY),
        }
    )
    digest = sha2("body", 256).alias("body_sha256")
    return restore_attempts(store).select(
        "response_id", "run_id", "tenant_id", "tier", digest, "shared_by"
    )


def restore_attempts(store: Store) -> DataFrame:
    """Return every attempt with its original landing columns, plus ``tier`` and ``shared_by``."""
    attempts = store.read(ARCHIVED_ATTEMPTS.name)
    ref_counts = staged(attempts.groupBy(_BODY_KEY).agg(count("*").alias("shared_by")))
    restored = attempts.join(ref_counts, _BODY_KEY, "left").join(
        store.read(ARCHIVED_BODIES.name), _BODY_KEY, "left"
    )
    live = store.read(LIVE.name).withColumn("tier", lit("live"))
    return live.unionByName(
        restored.withColumn("tier", lit("archive")).drop("body_sha256"),
        allowMissingColumns=True,
    )


def _deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    return last_per_group(attempts, ["response_id"], ["fetched_at"])
