"""Ledger tables that keep amounts, dates and links but identify nobody."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billing_ledger.sources.ledger import Ledger

_BLOCK = 64


def keyed(secret: str, value: Column) -> Column:
    """The HMAC-SHA-256 of an id under ``secret``, in hex; null for null and ''.

    Equal ids have equal keys everywhere, and only who has the secret can tell the id.
    """
    if not secret:
        raise ValueError("an empty secret would let anyone trace keys to ids")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    once = F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))
    return F.when(value != "", F.sha2(F.concat(outer, once), 256))


# per table: the ids that become keys, and the columns that stay; all others may identify someone
_KEPT = {
    "session_logs": (
        {"session_key": "id", "tenant_key": "user_id", "client_key": "client_id", "invoice_key": "invoice_id"},
        ["session_type", "session_date", "duration_minutes", "fee_amount"],
    ),
    "tenants": ({"tenant_key": "id"}, ["created_at"]),
    "practice_clients": (
        {"client_key": "id", "tenant_key": "user_id"},
        ["client_type", "default_therapy_fee", "default_supervision_fee", "created_at"],
    ),
    "invoices": (
        {"invoice_key": "id", "tenant_key": "user_id", "client_key": "client_id"},
        ["invoice_kind", "billing_month", "issue_date", "due_date", "amount", "quantity", "rate", "gst_rate", "created_at"],
    ),
    "payments": ({"payment_key": "id", "invoice_key": "invoice_id"}, ["amount", "payment_date", "created_at"]),
}


def deidentified(ledger: Ledger, secret: str) -> dict[str, DataFrame]:
    """Sessions, tenants, clients, invoices and payments under keys instead of ids."""
    return {
        name: getattr(ledger, name).select(*[keyed(secret, F.col(c)).alias(k) for k, c in keys.items()], *kept)
        for name, (keys, kept) in _KEPT.items()
    }
