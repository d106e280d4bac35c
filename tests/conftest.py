import os

import duckdb
import pytest

from sensorlog.session import build_session

TABLES = ["stations", "index_pages", "fetches", "landed_lines", "readings"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "sensorlog-tests", 8)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


def duck_for(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
