"""Every job that has reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import os

import duckdb
import pytest

from billing_ledger.plans import books, columns, documents, maintenance, reports, requests
from billing_ledger.plans.reference_sql import reference_sql
from billing_ledger.sources import schemas
from tests.helpers import rows_of_python, rows_of_spark

JOB_MODULES = [reports, books, requests, columns, maintenance, documents]
TABLES = list(schemas.LEDGER_TABLES) + list(schemas.REQUEST_TABLES) + ["issuer_profile"]


# Jobs whose function name differs from the query name.
RENAMED = {"escape_markup": columns.escape_notes}


def _job(name):
    if name in RENAMED:
        return RENAMED[name]
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)


# sf0.01, and a small copy of the tables with nulls, repeated rows and repeated keys
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, folder, name):
    path, duck = folder
    sql = reference_sql()[name]
    rel = duck.sql(sql)
    expected_columns = list(rel.columns)
    want = rows_of_python(rel.fetchall())
    actual = _job(name)(spark, path)
    assert list(actual.columns) == expected_columns
    got = rows_of_spark(actual)
    assert len(got) == len(want)
    assert got == want
