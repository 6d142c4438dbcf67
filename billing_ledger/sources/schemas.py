"""Fixed schemas of the ledger tables, the request tables and the issuer profile.

Every table is read with an explicit schema so that a missing column or a
wrong physical type fails at the scan instead of deep inside a job, and so
that CSV or JSON exports of the same tables read identically.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TENANTS = _struct(
    ("id", StringType()),
    ("email", StringType()),
    ("google_sub", StringType()),
    ("display_name", StringType()),
    ("created_at", TimestampType()),
)

LOGINS = _struct(
    ("id", StringType()),
    ("user_id", StringType()),
    ("expires_at", TimestampType()),
    ("created_at", TimestampType()),
)

PRACTICE_CLIENTS = _struct(
    ("id", StringType()),
    ("user_id", StringType()),
    ("name", StringType()),
    ("code", StringType()),
    ("client_type", StringType()),
    ("default_therapy_fee", MONEY),
    ("default_supervision_fee", MONEY),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("pincode", StringType()),
    ("gstin", StringType()),
    ("pan", StringType()),
    ("next_invoice_sequence", IntegerType()),
    ("created_at", TimestampType()),
)

SESSION_LOGS = _struct(
    ("id", StringType()),
    ("user_id", StringType()),
    ("client_id", StringType()),
    ("session_type", StringType()),
    ("session_date", DateType()),
    ("duration_minutes", IntegerType()),
    ("fee_amount", MONEY),
    ("notes", StringType()),
    ("invoice_id", StringType()),
    ("created_at", TimestampType()),
)

INVOICES = _struct(
    ("id", StringType()),
    ("user_id", StringType()),
    ("client_id", StringType()),
    ("invoice_number", StringType()),
    ("invoice_kind", StringType()),
    ("billing_month", StringType()),
    ("issue_date", DateType()),
    ("due_date", DateType()),
    ("amount", MONEY),
    ("description", StringType()),
    ("item_name", StringType()),
    ("hsn_sac", StringType()),
    ("quantity", DoubleType()),
    ("rate", MONEY),
    ("gst_rate", DoubleType()),
    ("country_of_supply", StringType()),
    ("place_of_supply", StringType()),
    ("supply_type", StringType()),
    ("created_at", TimestampType()),
)

PAYMENTS = _struct(
    ("id", StringType()),
    ("invoice_id", StringType()),
    ("amount", MONEY),
    ("payment_date", DateType()),
    ("method", StringType()),
    ("created_at", TimestampType()),
)

INVOICE_SHARE_LINKS = _struct(
    ("id", StringType()),
    ("invoice_id", StringType()),
    ("token", StringType()),
    ("created_at", TimestampType()),
)

BANK_DETAILS = _struct(
    ("accountName", StringType()),
    ("accountNumber", StringType()),
    ("ifsc", StringType()),
    ("accountType", StringType()),
    ("bankName", StringType()),
)

ISSUER_PROFILE = _struct(
    ("companyName", StringType()),
    ("addressLines", ArrayType(StringType())),
    ("gstin", StringType()),
    ("pan", StringType()),
    ("countryOfSupply", StringType()),
    ("stateName", StringType()),
    ("stateCode", StringType()),
    ("bankDetails", BANK_DETAILS),
    ("signatoryName", StringType()),
    ("brandTagline", StringType()),
)

_REQUEST_HEAD = (
    ("request_id", StringType()),
    ("seq", LongType()),
    ("received_at", TimestampType()),
)

CLIENT_REQUESTS = _struct(
    *_REQUEST_HEAD,
    ("user_id", StringType()),
    ("action", StringType()),
    ("id", StringType()),
    ("name", StringType()),
    ("code", StringType()),
    ("client_type", StringType()),
    ("default_therapy_fee", StringType()),
    ("default_supervision_fee", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("pincode", StringType()),
    ("gstin", StringType()),
    ("pan", StringType()),
)

SESSION_REQUESTS = _struct(
    *_REQUEST_HEAD,
    ("user_id", StringType()),
    ("action", StringType()),
    ("id", StringType()),
    ("client_id", StringType()),
    ("session_type", StringType()),
    ("session_date", StringType()),
    ("duration_minutes", StringType()),
    ("fee_amount", StringType()),
    ("notes", StringType()),
)

INVOICE_REQUESTS = _struct(
    *_REQUEST_HEAD,
    ("user_id", StringType()),
    ("action", StringType()),
    ("id", StringType()),
    ("client_id", StringType()),
    ("billing_month", StringType()),
    ("issue_date", StringType()),
    ("due_date", StringType()),
    ("description", StringType()),
    ("invoice_id", StringType()),
    ("amount", StringType()),
    ("payment_date", StringType()),
    ("method", StringType()),
    ("token", StringType()),
)

ACCOUNT_REQUESTS = _struct(
    *_REQUEST_HEAD,
    ("action", StringType()),
    ("user_id", StringType()),
    ("email", StringType()),
    ("sub", StringType()),
    ("email_verified", BooleanType()),
    ("name", StringType()),
    ("login_id", StringType()),
)

LEDGER_TABLES: dict[str, StructType] = {
    "tenants": TENANTS,
    "logins": LOGINS,
    "practice_clients": PRACTICE_CLIENTS,
    "session_logs": SESSION_LOGS,
    "invoices": INVOICES,
    "payments": PAYMENTS,
    "invoice_share_links": INVOICE_SHARE_LINKS,
}

REQUEST_TABLES: dict[str, StructType] = {
    "client_requests": CLIENT_REQUESTS,
    "session_requests": SESSION_REQUESTS,
    "invoice_requests": INVOICE_REQUESTS,
    "account_requests": ACCOUNT_REQUESTS,
}

# Declared column defaults of the current ledger schema. A legacy snapshot
# that lacks a column, or holds null where the schema has a default, takes
# these values when it is conformed.
DEFAULTS: dict[str, dict[str, object]] = {
    "tenants": {"display_name": ""},
    "logins": {},
    "practice_clients": {
        "client_type": "therapy",
        "default_therapy_fee": 0,
        "default_supervision_fee": 0,
        "address": "",
        "city": "",
        "state": "",
        "pincode": "",
        "gstin": "",
        "pan": "",
        "next_invoice_sequence": 1,
    },
    "session_logs": {"duration_minutes": 50, "notes": ""},
    "invoices": {
        "invoice_kind": "manual",
        "billing_month": "",
        "description": "",
        "item_name": "",
        "hsn_sac": "",
        "quantity": 1.0,
        "rate": 0,
        "gst_rate": 18.0,
        "country_of_supply": "India",
        "place_of_supply": "",
        "supply_type": "intra",
    },
    "payments": {"method": ""},
    "invoice_share_links": {},
}

# Columns that may legitimately hold null in the current schema.
NULLABLE: dict[str, set[str]] = {
    "tenants": {"google_sub"},
    "logins": set(),
    "practice_clients": {"user_id"},
    "session_logs": {"user_id", "invoice_id"},
    "invoices": {"user_id"},
    "payments": set(),
    "invoice_share_links": set(),
}
