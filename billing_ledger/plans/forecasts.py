"""Forecasts as jobs over the ledger snapshot at ``path``; each can be written with its total per tenant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from billing_ledger.operators import forecasts
from billing_ledger.sources.ledger import read_ledger
from billing_ledger.sources.snapshot import publish_outputs

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def collections_forecast(spark: SparkSession, path: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return forecasts.collections_forecast(read_ledger(spark, path), as_of)


def income_forecast(spark: SparkSession, path: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return forecasts.income_forecast(read_ledger(spark, path), as_of)


def publish_forecasts(spark: SparkSession, path: str, root: str, run_id: str, as_of: dt.datetime = AS_OF) -> str:
    """Write both forecasts and what each tenant can expect, together."""
    collections, income = collections_forecast(spark, path, as_of), income_forecast(spark, path, as_of)
    outputs = {
        "collections_forecast": collections,
        "expected_collections": forecasts.expected_collections(collections),
        "income_forecast": income,
        "expected_income": forecasts.expected_income(income),
    }
    return publish_outputs(spark, outputs, root, run_id)
