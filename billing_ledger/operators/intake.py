"""Intake of client and session requests: validate, clean and append.

Requests arrive as raw text exactly as typed. Each request_id counts once, at
its first arrival, and requests take effect in ``seq`` order. Where an earlier
acceptance changes a later check (a code taken, a session deleted), the rule
is expressed as "the first valid request per target wins", a window over the
target key ordered by ``seq``, so no request-by-request loop is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billing_ledger.functions.dates import parse_date
from billing_ledger.functions.money import MONEY_TYPE, money, parse_number, round_half_up
from billing_ledger.functions.text import clean_code, clean_session_type, clean_text, clean_upper
from billing_ledger.operators.common import first_arrivals, targeted
from billing_ledger.sources.ledger import Ledger, uuid_from

_INT_MAX = 2147483647
_NEVER = 2**63 - 1


@dataclass(frozen=True)
class Applied:
    """Outcome of applying a batch of requests: one result row per request
    (``reason`` null when accepted) and the ledger after the batch."""

    results: DataFrame
    ledger: Ledger


def _reason(*checks: tuple[Column, str]) -> Column:
    """The first failing check's reason, or null when all pass."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def without_removed(df: DataFrame, removed_clients: DataFrame | None) -> DataFrame:
    """Requests joined to their client (``_cid``), which is missing (null) where
    the same batch deleted it, by ``removed_clients`` (client_id, seq), before they arrived."""
    if removed_clients is None:
        return df
    gone = removed_clients.select(F.col("client_id").alias("_gone_client"), F.col("seq").alias("_gone_seq"))
    joined = df.join(gone, df.client_id == gone._gone_client, "left")
    there = F.coalesce(F.col("_gone_seq") > F.col("seq"), F.lit(True))
    return joined.withColumn("_cid", F.when(there, F.col("_cid"))).drop("_gone_client", "_gone_seq")


def client_onboarding(ledger: Ledger, requests: DataFrame, removed_clients: DataFrame | None = None) -> Applied:
    """Clean and validate new-client requests; append the accepted clients.

    Reasons, first failing: 'missing_name_or_code', then 'duplicate_code' (the
    tenant already has the cleaned code, counting earlier acceptances; other
    tenants' codes never clash). Fees that are not numbers become 0. A client in
    ``removed_clients`` (client_id, seq) frees its code for later requests.
    """
    req = first_arrivals(requests, "create")
    cleaned = req.select(
        "request_id",
        "seq",
        "user_id",
        "received_at",
        clean_text(F.col("name")).alias("name"),
        clean_code(F.col("code")).alias("code"),
        clean_session_type(F.col("client_type")).alias("client_type"),
        money(parse_number(F.col("default_therapy_fee"))).alias("default_therapy_fee"),
        money(parse_number(F.col("default_supervision_fee"))).alias("default_supervision_fee"),
        clean_text(F.col("address")).alias("address"),
        clean_text(F.col("city")).alias("city"),
        clean_text(F.col("state")).alias("state"),
        clean_text(F.col("pincode")).alias("pincode"),
        clean_upper(F.col("gstin")).alias("gstin"),
        clean_upper(F.col("pan")).alias("pan"),
    )
    holders = targeted(ledger.practice_clients, cleaned, ["user_id", "code"], ["user_id", "code"])
    if removed_clients is None:
        until = F.lit(_NEVER)
    else:
        gone = removed_clients.select(F.col("client_id").alias("_gone_client"), F.col("seq").alias("_gone_seq"))
        holders = holders.join(gone, holders.id == gone._gone_client, "left")
        until = F.coalesce(F.col("_gone_seq"), F.lit(_NEVER))
    taken = holders.groupBy(F.col("user_id").alias("_uid"), F.col("code").alias("_code")).agg(
        F.max(until).alias("_taken_until")
    )
    missing = (F.col("name") == "") | (F.col("code") == "")
    df = cleaned.join(taken, (cleaned.user_id == taken._uid) & (cleaned.code == taken._code), "left")
    # rank among complete requests for the same tenant and code
    df = df.withColumn("_taken", F.coalesce(F.col("_taken_until") > F.col("seq"), F.lit(False)))
    df = df.withColumn("_complete", ~missing & ~F.col("_taken"))
    df = df.withColumn(
        "_rank",
        F.row_number().over(Window.partitionBy("user_id", "code", "_complete").orderBy(F.col("seq").asc())),
    )
    df = df.withColumn(
        "reason",
        _reason(
            (missing, "missing_name_or_code"),
            (F.col("_taken") | (F.col("_rank") > 1), "duplicate_code"),
        ),
    )
    accepted = F.col("reason").isNull()
    df = df.withColumn("client_id", F.when(accepted, uuid_from(F.lit("practice_clients"), F.col("request_id"))))
    results = df.select(
        "request_id",
        "seq",
        "user_id",
        "reason",
        "client_id",
        "name",
        "code",
        "client_type",
        "default_therapy_fee",
        "default_supervision_fee",
        "address",
        "city",
        "state",
        "pincode",
        "gstin",
        "pan",
        "received_at",
    )
    new_clients = results.filter(accepted).select(
        F.col("client_id").alias("id"),
        "user_id",
        "name",
        "code",
        "client_type",
        "default_therapy_fee",
        "default_supervision_fee",
        "address",
        "city",
        "state",
        "pincode",
        "gstin",
        "pan",
        F.lit(1).alias("next_invoice_sequence"),
        F.col("received_at").alias("created_at"),
    )
    clients = _append_new(ledger.practice_clients, new_clients)
    return Applied(results.drop("received_at"), ledger.with_tables(practice_clients=clients))


def _append_new(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append rows whose id is not stored yet, so a rerun adds nothing.

    The stored ids are semi-joined with the (small) new ids, so the join can
    broadcast the new side; the stored id column is never shuffled.
    """
    new_ids = new_rows.select(F.col("id").alias("_new_id"))
    stored = table.select("id").join(new_ids, F.col("id") == F.col("_new_id"), "left_semi")
    fresh = new_rows.join(stored.select(F.col("id").alias("_stored")), F.col("id") == F.col("_stored"), "left_anti")
    return table.unionByName(fresh.select(*table.columns))


def _duration(raw: Column) -> tuple[Column, Column]:
    """Duration in minutes (50 when empty or null) and whether it is valid:
    a number above 0 whose half-up rounding fits an int."""
    text = F.when(raw.isNull() | (raw == ""), F.lit("50")).otherwise(raw)
    value = parse_number(text)
    rounded = F.floor(value + F.lit(0.5))
    ok = value.isNotNull() & (value > 0) & (rounded <= _INT_MAX)
    return F.when(ok, rounded.cast("int")), ok


def session_logging(ledger: Ledger, requests: DataFrame, removed_clients: DataFrame | None = None) -> Applied:
    """Validate new-session requests, resolve fees and append sessions unbilled.

    Reasons, first failing: 'unknown_client' (no client with that id and the
    request's user_id), 'invalid_date', 'invalid_duration', 'invalid_fee'
    (resolved fee not above 0). ``removed_clients`` (client_id, seq) lists
    clients deleted by other requests of the same batch: a request arriving
    after the deletion finds no client. A fee above 0 in the request wins, rounded;
    otherwise the client's default fee for the session's type. Sessions dated
    in already billed months are accepted and stay unbilled.
    """
    req = first_arrivals(requests, "create")
    clients = targeted(ledger.practice_clients, req, ["id"], ["client_id"]).select(
        F.col("id").alias("_cid"),
        F.col("user_id").alias("_cuid"),
        "default_therapy_fee",
        "default_supervision_fee",
    )
    df = req.join(clients, (req.client_id == clients._cid) & (req.user_id == clients._cuid), "left")
    df = without_removed(df, removed_clients)
    stype = clean_session_type(F.col("session_type"))
    manual = parse_number(F.col("fee_amount"))
    default_fee = F.when(stype == "supervision", F.col("default_supervision_fee")).otherwise(
        F.col("default_therapy_fee")
    )
    fee = F.when(manual.isNotNull() & (manual > 0), round_half_up(manual)).otherwise(
        F.coalesce(default_fee, F.lit(0).cast(MONEY_TYPE))
    )
    duration, duration_ok = _duration(F.col("duration_minutes"))
    date = parse_date(F.col("session_date"))
    df = df.withColumns(
        {
            "_type": stype,
            "_date": date,
            "_duration": duration,
            "_duration_ok": duration_ok,
            "_fee": fee,
            "_notes": clean_text(F.col("notes")),
        }
    )
    df = df.withColumn(
        "reason",
        _reason(
            (F.col("_cid").isNull(), "unknown_client"),
            (F.col("_date").isNull(), "invalid_date"),
            (~F.col("_duration_ok"), "invalid_duration"),
            (F.col("_fee").isNull() | (F.col("_fee") <= 0), "invalid_fee"),
        ),
    )
    ok = F.col("reason").isNull()
    results = df.select(
        "request_id",
        "seq",
        "user_id",
        "reason",
        F.when(ok, uuid_from(F.lit("session_logs"), F.col("request_id"))).alias("session_id"),
        "client_id",
        F.when(ok, F.col("_type")).alias("session_type"),
        F.when(ok, F.col("_date")).alias("session_date"),
        F.when(ok, F.col("_duration")).alias("duration_minutes"),
        F.when(ok, F.col("_fee")).alias("fee_amount"),
        F.when(ok, F.col("_notes")).alias("notes"),
        "received_at",
    )
    new_sessions = session_rows(results)
    sessions = _append_new(ledger.session_logs, new_sessions)
    return Applied(results.drop("received_at"), ledger.with_tables(session_logs=sessions))


def session_rows(results: DataFrame) -> DataFrame:
    """The accepted rows of session_logging, with received_at, as unbilled sessions."""
    return results.filter(F.col("reason").isNull()).select(
        F.col("session_id").alias("id"),
        "user_id",
        "client_id",
        "session_type",
        "session_date",
        "duration_minutes",
        "fee_amount",
        "notes",
        F.lit(None).cast("string").alias("invoice_id"),
        F.col("received_at").alias("created_at"),
    )


def session_correction(ledger: Ledger, requests: DataFrame, removed_clients: DataFrame | None = None) -> Applied:
    """Apply edits to unbilled sessions, with no default-fee fallback.

    Reasons, first failing: 'unknown_session', 'invoiced_session',
    'unknown_client', 'invalid_date_or_duration', 'invalid_fee'. The fee is
    checked before rounding, so 0.004 is accepted and stored as 0.00. Per
    session, the accepted edit with the highest seq wins. ``removed_clients``
    is as in session_logging.
    """
    req = first_arrivals(requests, "edit")
    sessions = targeted(ledger.session_logs, req, ["id"], ["id"]).select(
        F.col("id").alias("_sid"), F.col("user_id").alias("_suid"), F.col("invoice_id").alias("_sinv")
    )
    clients = targeted(ledger.practice_clients, req, ["id"], ["client_id"]).select(
        F.col("id").alias("_cid"), F.col("user_id").alias("_cuid")
    )
    df = req.join(sessions, (req.id == sessions._sid) & (req.user_id == sessions._suid), "left")
    df = df.join(clients, (df.client_id == clients._cid) & (df.user_id == clients._cuid), "left")
    df = without_removed(df, removed_clients)
    duration, duration_ok = _duration(F.col("duration_minutes"))
    fee_text = F.when(F.col("fee_amount").isNull() | (F.col("fee_amount") == ""), F.lit("0")).otherwise(
        F.col("fee_amount")
    )
    fee_value = parse_number(fee_text)
    df = df.withColumns(
        {
            "_date": parse_date(F.col("session_date")),
            "_duration": duration,
            "_duration_ok": duration_ok,
            "_fee_value": fee_value,
            "_fee": round_half_up(fee_value),
        }
    )
    df = df.withColumn(
        "reason",
        _reason(
            (F.col("_sid").isNull(), "unknown_session"),
            (F.col("_sinv").isNotNull(), "invoiced_session"),
            (F.col("_cid").isNull(), "unknown_client"),
            (F.col("_date").isNull() | ~F.col("_duration_ok"), "invalid_date_or_duration"),
            # a fee too large for the ledger's money has no rounded value
            (F.col("_fee").isNull() | (F.col("_fee_value") <= 0), "invalid_fee"),
        ),
    )
    ok = F.col("reason").isNull()
    results = df.select(
        "request_id",
        "seq",
        F.col("id").alias("session_id"),
        "reason",
        F.when(ok, F.col("client_id")).alias("client_id"),
        F.when(ok, clean_session_type(F.col("session_type"))).alias("session_type"),
        F.when(ok, F.col("_date")).alias("session_date"),
        F.when(ok, F.col("_duration")).alias("duration_minutes"),
        F.when(ok, F.col("_fee")).alias("fee_amount"),
        F.when(ok, clean_text(F.col("notes"))).alias("notes"),
    )
    last_edit = (
        results.filter(F.col("reason").isNull())
        .groupBy("session_id")
        .agg(
            F.max_by(
                F.struct("client_id", "session_type", "session_date", "duration_minutes", "fee_amount", "notes"),
                F.col("seq"),
            ).alias("_edit")
        )
    )
    s = ledger.session_logs
    joined = s.join(last_edit, s.id == last_edit.session_id, "left")
    edited = F.col("_edit").isNotNull()
    updated = joined.select(
        *[
            F.when(edited, F.col(f"_edit.{c}")).otherwise(F.col(c)).alias(c)
            if c in ("client_id", "session_type", "session_date", "duration_minutes", "fee_amount", "notes")
            else F.col(c)
            for c in s.columns
        ]
    )
    return Applied(results, ledger.with_tables(session_logs=updated))


def session_removal(ledger: Ledger, requests: DataFrame) -> Applied:
    """Delete sessions on request when they belong to the tenant and are on no invoice.

    Reasons: 'unknown_session' (no session with that id and user_id, including
    one deleted by an earlier request), 'invoiced_session'.
    """
    req = first_arrivals(requests, "delete")
    sessions = targeted(ledger.session_logs, req, ["id"], ["id"]).select(
        F.col("id").alias("_sid"), F.col("user_id").alias("_suid"), F.col("invoice_id").alias("_sinv")
    )
    df = req.join(sessions, (req.id == sessions._sid) & (req.user_id == sessions._suid), "left")
    found = F.col("_sid").isNotNull()
    df = df.withColumn("_rank", F.row_number().over(Window.partitionBy("id", "user_id", F.col("_sid").isNull()).orderBy("seq")))
    df = df.withColumn(
        "reason",
        _reason(
            (~found, "unknown_session"),
            (F.col("_sinv").isNotNull(), "invoiced_session"),
            (F.col("_rank") > 1, "unknown_session"),
        ),
    )
    results = df.select("request_id", "seq", F.col("id").alias("session_id"), "reason")
    removed = results.filter(F.col("reason").isNull()).select(F.col("session_id").alias("_removed"))
    s = ledger.session_logs
    remaining = s.join(removed, s.id == removed._removed, "left_anti")
    return Applied(results, ledger.with_tables(session_logs=remaining))
