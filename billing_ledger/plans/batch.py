"""The service entry job: apply a whole request batch to a ledger snapshot and
publish the next snapshot.

Account requests touch no client, session or invoice, and so are applied by themselves.
All others take effect in the order they arrived, whatever their kind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billing_ledger.operators import accounts, batch
from billing_ledger.operators.common import first_arrivals
from billing_ledger.plans.requests import load_issuer
from billing_ledger.sources.ledger import Ledger, ensure_checkpoint_dir, read_ledger, read_requests
from billing_ledger.sources.snapshot import publish

AS_OF = dt.date(2026, 4, 15)
NOW = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)


def apply_batch(spark: SparkSession, path: str, as_of: dt.date = AS_OF, now: dt.datetime = NOW) -> tuple[Ledger, DataFrame]:
    """Apply all four request tables; return the final ledger and one outcome
    row per request (request_table, action, request_id, seq, reason)."""
    ensure_checkpoint_dir(spark)
    ledger = read_ledger(spark, path)
    posts = read_requests(spark, path, "account_requests")
    registered = accounts.account_registration(ledger, posts)
    signed_in = accounts.identity_sign_in(registered.ledger, posts)
    cleaned = accounts.login_cleanup(signed_in.ledger, posts, now)
    # a logout always succeeds: without a login to end there is nothing to do
    logouts = first_arrivals(posts, "logout").withColumn("reason", F.lit(None).cast("string"))
    ledger, outcomes = batch.apply_requests(
        cleaned.ledger,
        *[read_requests(spark, path, name) for name in ("client_requests", "session_requests", "invoice_requests")],
        load_issuer(spark, path),
        as_of,
    )
    kinds = [(registered.results, "register"), (signed_in.results, "google"), (logouts, "logout")]
    tables = [("account_requests", r.withColumn("action", F.lit(action))) for r, action in kinds] + list(outcomes.items())
    out = None
    for table, results in tables:
        rows = results.select(F.lit(table).alias("request_table"), "action", "request_id", "seq", "reason")
        out = rows if out is None else out.unionByName(rows)
    return ledger, out


def request_batch_apply(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every request of the batch (reason null when accepted)."""
    return apply_batch(spark, path)[1]


def publish_request_batch(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    """Apply the batch and publish the next snapshot with the request outcomes."""
    ledger, outcomes = apply_batch(spark, path)
    return publish(spark, ledger, root, snapshot_id, source_path=path, extra={"request_outcomes": outcomes})
