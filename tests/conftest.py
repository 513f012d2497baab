import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from reportloom import build_session
from reportloom.folders import HadoopFolder
from tests.brute_force.model import Tables
from tests.odd_sample import build_edge_case_sample
from tests.samples import Sample


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose unintended conversions to local time.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        # Keep the working directory off the workers' sys.path: tasks must run where this package is not installed.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
    }
    os.environ.setdefault(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.driver.memory=4g pyspark-shell"
    )
    session = build_session("local[*]", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def sample():
    return Sample()


@pytest.fixture(scope="session")
def odd_rows():
    return build_edge_case_sample()


@pytest.fixture(scope="session")
def odd(odd_rows, tmp_path_factory):
    """The edge-case sample from the ``odd_rows`` fixture, saved as tables."""
    return Tables(odd_rows.save(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the supplied test data, with one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied(data_root):
    return Tables(data_root / "sf0.01")


@pytest.fixture(scope="session")
def side_by_side():
    """Run a check on several inputs concurrently; Spark jobs this small leave most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        yield lambda check, inputs: list(pool.map(check, inputs))


@pytest.fixture
def with_settings(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that fails the named load after its tables are written, before it is marked complete."""

    @contextmanager
    def inject_failure(load_name):
        write_text = HadoopFolder.write_text

        def failing_write_text(folder, name, text):
            if f"-{load_name}/" in name:
                raise RuntimeError("stopped by the test")
            write_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(HadoopFolder, "write_text", failing_write_text)
            yield

    return inject_failure
