"""Row normalisation and ledger builders for tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from billing_ledger.sources import schemas
from billing_ledger.sources.ledger import Ledger


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df: DataFrame) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x) for x in r))
    return sorted(out, key=repr)


def rows_of_python(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NaT or (isinstance(x, float) and math.isnan(x))) else _norm(x) for x in rec))
    return sorted(out, key=repr)


def make_ledger(spark: SparkSession, **tables: list[dict]) -> Ledger:
    """A ledger from small lists of row dicts; unspecified tables are empty and
    unspecified columns are null."""
    dfs = {}
    for name, schema in schemas.LEDGER_TABLES.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        dfs[name] = spark.createDataFrame(data, schema)
    return Ledger(**dfs)


def make_requests(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schemas.REQUEST_TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
