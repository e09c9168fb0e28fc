import math
import os
import tempfile

import duckdb
import pytest

from pitwall.session import build_session

RAW_TABLES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
              "lap_times", "qualifying")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "pitwall-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def raw_dir(data_root: str, name: str) -> str:
    return os.path.join(data_root, name)


def duck(raw: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw}/{t}.parquet')")
    return con


def normalise(value):
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def _sort_key(row) -> str:
    return repr(tuple(round(v, 2) if isinstance(v, float) else v for v in row))


def rows_of(records) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (a != a and b != b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list, want: list) -> bool:
    return len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))


def assert_same_rows(spark_df, con, sql: str):
    got = rows_of(spark_df.collect())
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == spark_df.columns
    want = rows_of(rel.fetchall())
    if not same_rows(got, want):
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; only in Spark: {extra}; "
                             f"only in SQL: {missing}")
