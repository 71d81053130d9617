import os
import tempfile

import duckdb
import pytest

from cardiolens.session import local_session

TABLES = ["exam_records", "archive_members", "collection_sites", "model_predictions", "filter_requests"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cardiolens-test-")
    session = local_session(scratch, cores=8, shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if v != v else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same_rows(df, con, sql):
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    expected = rows_of(res.fetchall())
    got = rows_of(df.select(*cols).collect())
    assert got == expected
