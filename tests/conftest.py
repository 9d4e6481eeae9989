import os
import tempfile

import duckdb
import pytest

from voltline.session import build_session

TABLES = ["countries", "make_aliases", "monthly_registrations", "make_totals",
          "csv_lines", "sheet_rows"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "voltline-tests", master="local[*]", shuffle_partitions=8,
        extra_conf={"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="voltline-test-"))
    yield session
    session.stop()


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.1")
