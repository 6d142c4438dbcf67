"""Maintenance jobs over the ledger snapshot at ``path``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billing_ledger.operators import maintenance
from billing_ledger.operators.deidentify import deidentified
from billing_ledger.sources.ledger import read_issuer_profile, read_ledger, single_row
from billing_ledger.sources.snapshot import publish, publish_outputs

# Tenants closed by the offboarding run: accounts of the calmspace.test practice.
OFFBOARD_DOMAIN = "@calmspace.test"
# The tenant whose ledger the extract job exports: the large clinic account.
EXTRACT_EMAIL = "frontdesk@harborlight-collective.test"


def ledger_migration(spark: SparkSession, path: str) -> DataFrame:
    """Rows whose owner was filled, with the new user_id and where it came from."""
    ledger = maintenance.conform_ledger(read_ledger(spark, path))
    return maintenance.ownership_backfill(ledger)[1]


def publish_ledger_migration(spark: SparkSession, path: str, root: str, snapshot_id: str) -> str:
    """Conform all seven tables, fill owners and publish the snapshot only when
    every table is written."""
    ledger = maintenance.conform_ledger(read_ledger(spark, path))
    migrated, filled = maintenance.ownership_backfill(ledger)
    return publish(spark, migrated, root, snapshot_id, source_path=path, extra={"ledger_migration": filled})


def constraint_audit(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.constraint_audit(read_ledger(spark, path))


def _offboarded(spark: SparkSession, path: str, domain: str):
    ledger = read_ledger(spark, path)
    removed = ledger.tenants.filter(F.lower(F.col("email")).endswith(domain))
    return maintenance.cascade_delete(ledger, removed)


def tenant_offboarding(spark: SparkSession, path: str, domain: str = OFFBOARD_DOMAIN) -> DataFrame:
    return _offboarded(spark, path, domain)[1]


def publish_tenant_offboarding(
    spark: SparkSession, path: str, root: str, snapshot_id: str, domain: str = OFFBOARD_DOMAIN
) -> str:
    ledger, affected = _offboarded(spark, path, domain)
    return publish(spark, ledger, root, snapshot_id, source_path=path, extra={"tenant_offboarding": affected})


def _extracted(spark: SparkSession, path: str, email: str):
    ledger = read_ledger(spark, path)
    return maintenance.tenant_extract(ledger, ledger.tenants.filter(F.col("email") == email))


def tenant_ledger_extract(spark: SparkSession, path: str, email: str = EXTRACT_EMAIL) -> DataFrame:
    return _extracted(spark, path, email)[1]


def publish_tenant_ledger_extract(
    spark: SparkSession, path: str, root: str, snapshot_id: str, email: str = EXTRACT_EMAIL
) -> str:
    ledger, rows = _extracted(spark, path, email)
    return publish(spark, ledger, root, snapshot_id, source_path=path, extra={"tenant_ledger_extract": rows})


def issuer_profile_load(spark: SparkSession, path: str) -> DataFrame:
    """The issuer record flattened to one row; fails unless there is exactly one."""
    p = single_row(read_issuer_profile(spark, path), "issuer_profile")
    country = F.when(F.coalesce(F.col("countryOfSupply"), F.lit("")) == "", F.lit("India")).otherwise(
        F.col("countryOfSupply")
    )
    return p.select(
        F.col("companyName").alias("company_name"),
        F.col("addressLines").alias("address_lines"),
        "gstin",
        "pan",
        country.alias("country_of_supply"),
        F.col("stateName").alias("state_name"),
        F.col("stateCode").alias("state_code"),
        F.col("bankDetails.accountName").alias("bank_account_name"),
        F.col("bankDetails.accountNumber").alias("bank_account_number"),
        F.col("bankDetails.ifsc").alias("bank_ifsc"),
        F.col("bankDetails.accountType").alias("bank_account_type"),
        F.col("bankDetails.bankName").alias("bank_name"),
        F.col("signatoryName").alias("signatory_name"),
        F.col("brandTagline").alias("brand_tagline"),
    )


def ledger_deidentify(spark: SparkSession, path: str, secret: str | None = None) -> DataFrame:
    """Every session under keys instead of ids. Without a secret the keys are of this
    run alone: nobody can trace them, and no other run has them."""
    return deidentified(read_ledger(spark, path), secret or secrets.token_hex())["session_logs"]


def publish_deidentified(spark: SparkSession, path: str, root: str, run_id: str, secret: str) -> str:
    """Write sessions, tenants, clients, invoices and payments under the same keys."""
    return publish_outputs(spark, deidentified(read_ledger(spark, path), secret), root, run_id)
