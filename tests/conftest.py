"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf*`` table sets comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from clinstar.session import build_session

TABLES = ("patients", "encounters", "lab_results", "appointments",
          "diagnosis_codes", "formulary", "lab_panels",
          "drug_interactions")


#: Made up for the tests.
TEST_SECRET = "a secret of the tests"


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="clinstar-tests-")
    session = build_session("local[4]", app_name="clinstar-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoints,
                                   # Treat every key above its share as hot, so the
                                   # salted and balanced paths run on small tables.
                                   "spark.clinstar.hotKeyMinRows": "0",
                                   "spark.clinstar.pseudonymise.secret": TEST_SECRET,
                                   "spark.sql.warehouse.dir": os.path.join(checkpoints, "wh")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                        f"read_parquet('{folder}/{table}.parquet')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v, digits)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, _norm(v, digits)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in row) for row in df.collect()]


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v, digits) for v in row) for row in cur.fetchall()]


def assert_matches_sql(df, sql: str, folder: str, ordered: bool = False, digits: int = 6):
    """The DataFrame equals the SQL result over ``folder``: names, rows and values."""
    names, expected = duck_rows(duck(folder), sql.replace("$secret", TEST_SECRET), digits)
    assert df.columns == names
    actual = spark_rows(df, digits)
    if not ordered:
        actual, expected = sorted(actual, key=repr), sorted(expected, key=repr)
    assert len(actual) == len(expected)
    assert actual == expected
