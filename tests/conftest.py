import os

import pytest

from fleetcare.session import local_session
from fleetcare.sources.schemas import SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="fleetcare-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture
def folder(spark, tmp_path):
    """Writes tables from rows given as dictionaries; what a row leaves out is null, ids count from 1."""

    def write(**tables):
        for name, schema in SCHEMAS.items():
            rows = [{"id": i, **row} for i, row in enumerate(tables.get(name, []), 1)]
            names = {f.name for f in schema}
            assert all(set(r) <= names for r in rows)
            plain = ", ".join(f"{f.name} {'double' if 'decimal' in f.dataType.simpleString() else f.dataType.simpleString()}" for f in schema)
            df = spark.createDataFrame([[r.get(f.name) for f in schema] for r in rows], plain)
            df.select(*[df[f.name].cast(f.dataType) for f in schema]).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write
