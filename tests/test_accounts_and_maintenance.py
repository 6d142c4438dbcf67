"""Accounts, migration, offboarding, audit and snapshot publishing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from billing_ledger.operators import  maintenance
from billing_ledger.plans import requests as jobs
from tests import brute
from tests.helpers import make_ledger
from tests.test_requests import T0, _client, _invoice


def test_sign_in_matches_sequential(spark, ledger_dir):
    want = brute.identity_sign_in(ledger_dir)
    rows = jobs.identity_sign_in(spark, ledger_dir).collect()
    # the simulation names a created account after its request
    created = {r["user_id"]: "new:" + r["request_id"] for r in rows if r["outcome"] == "created"}
    got = {r["request_id"]: (r["reason"], r["outcome"], created.get(r["user_id"], r["user_id"])) for r in rows}
    assert got == want


def test_ownership_backfill(spark):
    later = T0 + dt.timedelta(days=1)
    ledger = make_ledger(
        spark,
        tenants=[dict(id="t2", email="b@x.test", display_name="", created_at=later),
                 dict(id="t1", email="a@x.test", display_name="", created_at=T0)],
        practice_clients=[_client(id="c0", user_id=""), _client(id="c1", user_id="t2")],
        invoices=[_invoice(id="i0", client_id="c0", user_id=None), _invoice(id="i1", client_id="c1", user_id=""),
                  _invoice(id="i2", client_id="gone", user_id=None), _invoice(id="i3", client_id="c1", user_id="t1")],
    )
    _, filled = maintenance.ownership_backfill(ledger)
    got = {(r["table_name"], r["row_id"]): (r["user_id"], r["source"]) for r in filled.collect()}
    assert got == {
        ("practice_clients", "c0"): ("t1", "earliest_tenant"),
        ("invoices", "i0"): ("t1", "client"),
        ("invoices", "i1"): ("t2", "client"),
        ("invoices", "i2"): ("t1", "earliest_tenant"),
    }


def test_backfill_without_tenants_writes_empty(spark):
    ledger = make_ledger(spark, practice_clients=[_client(id="c0", user_id=None)])
    _, filled = maintenance.ownership_backfill(ledger)
    assert [(r["user_id"], r["source"]) for r in filled.collect()] == [("", "earliest_tenant")]


def test_schema_conform_fills_defaults(spark):
    legacy = spark.createDataFrame([("i1", "u1", "c1", "N-0001", None)],
                                   "id string, user_id string, client_id string, invoice_number string, invoice_kind string")
    row = maintenance.schema_conform(legacy, "invoices").first()
    assert (row["invoice_kind"], row["quantity"], row["gst_rate"], row["supply_type"], row["rate"]) == (
        "manual", 1.0, 18.0, "intra", Decimal("0.00"))


def test_cascade_delete(spark):
    ledger = make_ledger(
        spark,
        tenants=[dict(id="t1", email="a@x.test", display_name="", created_at=T0),
                 dict(id="t2", email="b@x.test", display_name="", created_at=T0)],
        practice_clients=[_client(id="c1", user_id="t1"), _client(id="c2", user_id="t2")],
        invoices=[_invoice(id="i1", client_id="c1", user_id="t1"), _invoice(id="i2", client_id="c2", user_id="t2")],
        session_logs=[dict(id="s1", user_id="t2", client_id="c2", session_type="therapy",
                           session_date=dt.date(2024, 1, 1), duration_minutes=50, fee_amount=Decimal("1"),
                           notes="", invoice_id="i1", created_at=T0)],
        payments=[dict(id="p1", invoice_id="i1", amount=Decimal("1"), payment_date=dt.date(2024, 1, 2),
                       method="", created_at=T0)],
    )
    out, affected = maintenance.cascade_delete(ledger, ledger.tenants.filter(F.col("id") == "t1"))
    got = {(r["table_name"], r["row_id"], r["effect"]) for r in affected.collect()}
    assert got == {("tenants", "t1", "deleted"), ("practice_clients", "c1", "deleted"),
                   ("invoices", "i1", "deleted"), ("payments", "p1", "deleted"),
                   ("session_logs", "s1", "invoice_id_nulled")}
    assert out.session_logs.first()["invoice_id"] is None
