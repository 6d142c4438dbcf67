"""The books as jobs over the ledger snapshot at ``path``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billing_ledger.operators import books
from billing_ledger.sources.ledger import read_ledger
from billing_ledger.sources.snapshot import publish_outputs

SPAN = ("2023-04", "2026-03")


def month_end_close(spark: SparkSession, path: str, first: str = SPAN[0], last: str = SPAN[1]) -> DataFrame:
    return books.month_end_close(read_ledger(spark, path), first, last)


def client_statement(spark: SparkSession, path: str) -> DataFrame:
    return books.client_statement(read_ledger(spark, path))


def accounting_journal(spark: SparkSession, path: str) -> DataFrame:
    return books.accounting_journal(read_ledger(spark, path))


def publish_journal(spark: SparkSession, path: str, root: str, run_id: str) -> str:
    """Write the postings and their trial balance together."""
    journal = accounting_journal(spark, path)
    return publish_outputs(spark, {"accounting_journal": journal, "trial_balance": books.trial_balance(journal)}, root, run_id)


def credit_allocation(spark: SparkSession, path: str) -> DataFrame:
    return books.credit_allocation(read_ledger(spark, path))


def client_retention(spark: SparkSession, path: str) -> DataFrame:
    return books.client_retention(read_ledger(spark, path))
