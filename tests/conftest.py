import math
import os
import tempfile

import pytest

from holdwise.session import build_session


def data_dir(sf: str = "sf0.01") -> str:
    """A table folder below TEST_DATA_DIR (which holds sf0.001, sf0.01 and sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "holdwise-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="holdwise-test-"))
    yield session


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


@pytest.fixture()
def folder():
    """A new, empty scratch folder for one test."""
    return tempfile.mkdtemp(prefix="holdwise-case-")


def duck(root_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``root_dir`` registered as a view."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root_dir):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{root_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, root_dir, sql):
    """The DataFrame holds exactly the rows of ``sql`` (as a multiset, columns in order)."""
    cols, expected = duck(root_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = normalize_rows(got), normalize_rows(expected)
    for a, b in zip(g, e):
        assert a == b, (a, b)


def rows_of(df, *cols):
    """Sorted tuples of the given columns (all columns when none given)."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
