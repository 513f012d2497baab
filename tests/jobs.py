"""Batch jobs that only require an input directory, and their reference implementations, keyed by name."""

from reportloom.cli import discover_batch_jobs
from tests.brute_force import analysis, ingestion

# Jobs in these modules require a transport, a directory of files or a load name, and are tested separately.
_EXCLUDED_MODULES = ("reportloom.plans.scans", "reportloom.plans.incremental")

JOBS = {
    name: job
    for name, job in discover_batch_jobs().items()
    if job.__module__ not in _EXCLUDED_MODULES
}
REFERENCE_IMPLEMENTATIONS = {**vars(ingestion), **vars(analysis)}
