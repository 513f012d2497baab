import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import SCHEMA


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def supplied_rows(data_dir):
    documents = pq.read_table(f"{data_dir}/documents.parquet", columns=SCHEMA.names)
    return [tuple(row.values()) for row in documents.to_pylist()]
