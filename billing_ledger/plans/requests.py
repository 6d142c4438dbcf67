"""Request jobs: apply a batch of raw requests to the ledger snapshot at ``path``.

Each ``<name>(spark, path)`` returns the per-request results. Each
``publish_<name>(spark, path, root, snapshot_id)`` also writes the changed
ledger and the results (rejected requests with their reason) as one new
committed snapshot. Ids of new rows derive from request ids, so rerunning a
job on the snapshot it already produced adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession

from billing_ledger.operators import accounts, audits, batch, billing, corrections, intake, payments
from billing_ledger.operators.intake import Applied
from billing_ledger.sources.ledger import Ledger, only_row, read_issuer_profile, read_ledger, read_requests
from billing_ledger.sources.snapshot import publish

AS_OF = dt.date(2026, 4, 15)
NOW = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)
BACKLOG_MONTH = "2026-03"


def load_issuer(spark: SparkSession, path: str) -> Row:
    """The issuer record as a driver-side row; the table must have exactly one row."""
    return only_row(read_issuer_profile(spark, path), "issuer_profile")


def _apply(spark: SparkSession, path: str) -> tuple[Ledger, dict[str, DataFrame]]:
    ledger = read_ledger(spark, path)
    reqs = {name: read_requests(spark, path, name) for name in
            ("client_requests", "session_requests", "invoice_requests", "account_requests")}
    return ledger, reqs


# The ledger tables each job changes; the others are not rewritten.
CHANGES = {
    "month_end_billing": {"invoices", "session_logs", "practice_clients"},
    "invoice_void": {"invoices", "session_logs", "invoice_share_links"},
    "share_link_publish": {"invoice_share_links"},
    "client_removal": {"practice_clients"},
    "payment_reversal": {"payments"},
    "client_onboarding": {"practice_clients"},
    "session_logging": {"session_logs"},
    "session_correction": {"session_logs"},
    "session_removal": {"session_logs"},
    "payment_posting": {"payments"},
    "account_registration": {"tenants"},
    "identity_sign_in": {"tenants", "logins"},
    "login_cleanup": {"logins"},
    "invoice_desk_run": {"invoices", "payments", "session_logs", "practice_clients", "invoice_share_links"},
}


def _publish(spark: SparkSession, path: str, applied: Applied, root: str, snapshot_id: str, name: str) -> str:
    return publish(
        spark, applied.ledger, root, snapshot_id, source_path=path, extra={name: applied.results},
        changed=CHANGES[name],
    )


# month-end billing -----------------------------------------------------------

def billing_run(spark: SparkSession, path: str) -> Applied:
    ledger, reqs = _apply(spark, path)
    return billing.month_end_billing(ledger, reqs["invoice_requests"], load_issuer(spark, path))


def month_end_billing(spark: SparkSession, path: str) -> DataFrame:
    return billing_run(spark, path).results


def publish_month_end_billing(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    return _publish(spark, path, billing_run(spark, path), root, snapshot_id, "month_end_billing")


def billing_rollup(spark: SparkSession, path: str) -> DataFrame:
    return billing.billing_rollup(read_ledger(spark, path))


def unbilled_sessions(spark: SparkSession, path: str, month: str = BACKLOG_MONTH) -> DataFrame:
    return billing.unbilled_sessions(read_ledger(spark, path), month)


# corrections -------------------------------------------------------------------

def void_run(spark: SparkSession, path: str) -> Applied:
    ledger, reqs = _apply(spark, path)
    return corrections.invoice_void(ledger, reqs["invoice_requests"])


def invoice_void(spark: SparkSession, path: str) -> DataFrame:
    return void_run(spark, path).results


def publish_invoice_void(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    return _publish(spark, path, void_run(spark, path), root, snapshot_id, "invoice_void")


def share_run(spark: SparkSession, path: str) -> tuple[DataFrame, Applied]:
    ledger, reqs = _apply(spark, path)
    return corrections.share_link_publish(ledger, reqs["invoice_requests"])


def share_link_publish(spark: SparkSession, path: str) -> DataFrame:
    return share_run(spark, path)[0]


def publish_share_links(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    return _publish(spark, path, share_run(spark, path)[1], root, snapshot_id, "share_link_publish")


def client_removal_run(spark: SparkSession, path: str) -> Applied:
    ledger, reqs = _apply(spark, path)
    return corrections.client_removal(ledger, reqs["client_requests"])


def client_removal(spark: SparkSession, path: str) -> DataFrame:
    return client_removal_run(spark, path).results


def publish_client_removal(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    return _publish(spark, path, client_removal_run(spark, path), root, snapshot_id, "client_removal")


def payment_reversal_run(spark: SparkSession, path: str) -> Applied:
    ledger, reqs = _apply(spark, path)
    return corrections.payment_reversal(ledger, reqs["invoice_requests"])


def payment_reversal(spark: SparkSession, path: str) -> DataFrame:
    return payment_reversal_run(spark, path).results


def publish_payment_reversal(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    return _publish(spark, path, payment_reversal_run(spark, path), root, snapshot_id, "payment_reversal")


def desk_run(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> Applied:
    ledger, reqs = _apply(spark, path)
    return batch.invoice_desk_run(ledger, reqs["invoice_requests"], load_issuer(spark, path), as_of)


def invoice_desk_run(spark: SparkSession, path: str) -> DataFrame:
    return desk_run(spark, path).results


def publish_invoice_desk_run(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    return _publish(spark, path, desk_run(spark, path), root, snapshot_id, "invoice_desk_run")


# intake ------------------------------------------------------------------------

def onboarding_run(spark: SparkSession, path: str) -> Applied:
    ledger, reqs = _apply(spark, path)
    return intake.client_onboarding(ledger, reqs["client_requests"])


def client_onboarding(spark: SparkSession, path: str) -> DataFrame:
    return onboarding_run(spark, path).results


def publish_client_onboarding(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    return _publish(spark, path, onboarding_run(spark, path), root, snapshot_id, "client_onboarding")


def session_logging_run(spark: SparkSession, path: str) -> Applied:
    ledger, reqs = _apply(spark, path)
    return intake.session_logging(ledger, reqs["session_requests"])


def session_logging(spark: SparkSession, path: str) -> DataFrame:
    return session_logging_run(spark, path).results


def publish_session_logging(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    return _publish(spark, path, session_logging_run(spark, path), root, snapshot_id, "session_logging")


def session_correction_run(spark: SparkSession, path: str) -> Applied:
    ledger, reqs = _apply(spark, path)
    return intake.session_correction(ledger, reqs["session_requests"])


def session_correction(spark: SparkSession, path: str) -> DataFrame:
    return session_correction_run(spark, path).results


def publish_session_correction(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    return _publish(spark, path, session_correction_run(spark, path), root, snapshot_id, "session_correction")


def session_removal_run(spark: SparkSession, path: str) -> Applied:
    ledger, reqs = _apply(spark, path)
    return intake.session_removal(ledger, reqs["session_requests"])


def session_removal(spark: SparkSession, path: str) -> DataFrame:
    return session_removal_run(spark, path).results


def publish_session_removal(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    return _publish(spark, path, session_removal_run(spark, path), root, snapshot_id, "session_removal")


# payments ----------------------------------------------------------------------

def payment_posting_run(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> Applied:
    ledger, reqs = _apply(spark, path)
    return payments.payment_posting(ledger, reqs["invoice_requests"], as_of)


def payment_posting(spark: SparkSession, path: str) -> DataFrame:
    return payment_posting_run(spark, path).results


def publish_payment_posting(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    return _publish(spark, path, payment_posting_run(spark, path), root, snapshot_id, "payment_posting")


# accounts ----------------------------------------------------------------------

def registration_run(spark: SparkSession, path: str) -> Applied:
    ledger, reqs = _apply(spark, path)
    return accounts.account_registration(ledger, reqs["account_requests"])


def account_registration(spark: SparkSession, path: str) -> DataFrame:
    return registration_run(spark, path).results


def publish_account_registration(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    return _publish(spark, path, registration_run(spark, path), root, snapshot_id, "account_registration")


def sign_in_run(spark: SparkSession, path: str) -> Applied:
    ledger, reqs = _apply(spark, path)
    return accounts.identity_sign_in(ledger, reqs["account_requests"])


def identity_sign_in(spark: SparkSession, path: str) -> DataFrame:
    return sign_in_run(spark, path).results


def publish_identity_sign_in(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    return _publish(spark, path, sign_in_run(spark, path), root, snapshot_id, "identity_sign_in")


def login_cleanup_run(spark: SparkSession, path: str, now: dt.datetime = NOW) -> Applied:
    ledger, reqs = _apply(spark, path)
    return accounts.login_cleanup(ledger, reqs["account_requests"], now)


def login_cleanup(spark: SparkSession, path: str) -> DataFrame:
    return login_cleanup_run(spark, path).results


def publish_login_cleanup(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    return _publish(spark, path, login_cleanup_run(spark, path), root, snapshot_id, "login_cleanup")


# audits ------------------------------------------------------------------------

def ownership_check(spark: SparkSession, path: str) -> DataFrame:
    ledger, reqs = _apply(spark, path)
    return audits.ownership_check(ledger, reqs["invoice_requests"])


def request_replay_audit(spark: SparkSession, path: str) -> DataFrame:
    _, reqs = _apply(spark, path)
    return audits.request_replays(reqs)


