"""Forecasts against what really happened, and blind to everything later."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from billing_ledger.operators import forecasts
from billing_ledger.plans import forecasts as jobs
from billing_ledger.sources.ledger import read_ledger


@pytest.fixture(scope="module")
def large(data_dir):
    """The smallest tables with enough rows to measure an error on."""
    path = os.path.join(data_dir, "sf0.1")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("invoices", "payments", "session_logs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    yield path, con
    con.close()


def test_settlements_are_foreseen_better_than_by_their_share(spark, large):
    path, duck = large
    paid = "SELECT invoice_id, SUM(amount) FILTER (WHERE created_at < TIMESTAMPTZ '2026-01-01') AS known, SUM(amount) AS paid FROM payments WHERE created_at < TIMESTAMPTZ '2026-04-01' GROUP BY 1"
    rows = duck.sql(f"""SELECT i.id, amount - COALESCE(known, 0) AS balance, amount - COALESCE(paid, 0) <= 0.001 AS settled
        FROM invoices i LEFT JOIN ({paid}) p ON p.invoice_id = i.id
        WHERE created_at < TIMESTAMPTZ '2026-01-01' AND user_id <> '' AND amount - COALESCE(known, 0) > 0.001""").fetchall()
    got = {r.invoice_id: r for r in jobs.collections_forecast(spark, path).collect()}
    assert {k: r.balance for k, r in got.items()} == {k: b for k, b, _ in rows}
    assert len(rows) >= 500 and all(0 <= r.settle_probability <= 1 for r in got.values())
    share = sum(s for *_, s in rows) / len(rows)
    error = sum((got[k].settle_probability - s) ** 2 for k, _, s in rows)
    assert error <= 0.7 * sum((share - s) ** 2 for *_, s in rows)


def test_income_is_foreseen_better_than_by_the_last_quarter(spark, large):
    path, duck = large
    rows = duck.sql("""SELECT user_id, client_id,
          COALESCE(SUM(fee_amount) FILTER (WHERE created_at < TIMESTAMPTZ '2026-01-01' AND session_date BETWEEN DATE '2025-10-03' AND DATE '2025-12-31'), 0)::DOUBLE AS plain,
          COALESCE(SUM(fee_amount) FILTER (WHERE session_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'), 0)::DOUBLE AS brought
        FROM session_logs WHERE user_id <> '' GROUP BY 1, 2
        HAVING COUNT(*) FILTER (WHERE created_at < TIMESTAMPTZ '2026-01-01' AND session_date < DATE '2026-01-01') > 0""").fetchall()
    got = {(r.user_id, r.client_id): r.expected_fees for r in jobs.income_forecast(spark, path).collect()}
    assert set(got) == {(u, c) for u, c, *_ in rows} and len(rows) >= 500 and min(got.values()) >= 0
    error = sum((got[u, c] - y) ** 2 for u, c, _, y in rows)
    plain = sum((p - y) ** 2 for *_, p, y in rows)
    assert error <= 0.95 * plain, error / plain


def test_later_rows_change_no_forecast(spark, ledger_dir):
    ledger = read_ledger(spark, ledger_dir)
    known = ledger.with_tables(**{
        t: getattr(ledger, t).filter(F.col("created_at") < F.lit(jobs.AS_OF)) for t in ("invoices", "payments", "session_logs")
    })
    for forecast in (forecasts.collections_forecast, forecasts.income_forecast):
        def rounded(df):
            return sorted((*r[:-1], round(r[-1], 6)) for r in df.collect())
        assert rounded(forecast(ledger, jobs.AS_OF)) == rounded(forecast(known, jobs.AS_OF))


def test_forecasts_without_a_past(spark, ledger_dir):
    ledger = read_ledger(spark, ledger_dir)
    early = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)
    assert all(r.expected_fees >= 0 for r in forecasts.income_forecast(ledger, early).collect())
    assert all(0 <= r.settle_probability <= 1 for r in forecasts.collections_forecast(ledger, early).collect())
