"""Reference DuckDB SQL queries for the jobs, written against views named after the input tables.

The jobs never run these queries. Each one specifies a job's expected output, which the tests compare against.
"""

from importlib.resources import files

_SHARED_DEFINITIONS = "runs_and_records"


def list_sql_jobs(package: str = __name__) -> list[str]:
    """Return the names of the jobs that have a reference query in ``package``."""
    names = (
        file.name.removesuffix(".sql")
        for file in files(package).iterdir()
        if file.name.endswith(".sql")
    )
    return sorted(set(names) - {_SHARED_DEFINITIONS})


def load_job_sql(job: str, package: str = __name__) -> str:
    """Return a job's query, prefixed with the shared definitions of runs, snapshots and records."""
    shared_sql = (files(__name__) / f"{_SHARED_DEFINITIONS}.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{(files(package) / f'{job}.sql').read_text('utf-8')})"
