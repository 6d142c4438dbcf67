"""Request audits: replayed deliveries and target ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billing_ledger.operators.common import first_arrivals, targeted
from billing_ledger.sources.ledger import Ledger


def request_replays(requests: dict[str, DataFrame]) -> DataFrame:
    """Requests that arrived more than once, by retry or repeated delivery.

    One row per table and request_id seen in several rows: copies, distinct
    seq values, first and last seq, and whether any two copies differ in a
    column other than seq and received_at (nulls equal each other).
    """
    out = None
    for name, df in requests.items():
        fields = [c for c in df.columns if c not in ("request_id", "seq", "received_at")]
        agg = (
            df.groupBy("request_id")
            .agg(
                F.count(F.lit(1)).alias("copies"),
                F.countDistinct("seq").alias("arrivals"),
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"),
                F.countDistinct(F.struct(*fields)).alias("_variants"),
            )
            .filter(F.col("copies") > 1)
            .select(
                F.lit(name).alias("table_name"),
                "request_id",
                "copies",
                "arrivals",
                "first_seq",
                "last_seq",
                (F.col("_variants") > 1).alias("fields_differ"),
            )
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def ownership_check(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """For invoice-desk requests, whether the target exists and belongs to the
    requesting tenant. 'pay' and 'share' target invoice_id; 'void' and
    'unpay' target id. A payment is owned through its invoice."""
    req = first_arrivals(requests, ["pay", "share", "void", "unpay"]).withColumn(
        "target_id", F.when(F.col("action").isin("pay", "share"), F.col("invoice_id")).otherwise(F.col("id"))
    )
    invoices = targeted(ledger.invoices, req, ["id"], ["target_id"])
    payments = targeted(ledger.payments, req, ["id"], ["target_id"])
    inv = invoices.select(F.col("id").alias("_oid"), F.col("user_id").alias("_ouser"), F.lit("invoice").alias("_kind"))
    pay = payments.join(
        ledger.invoices.select(F.col("id").alias("_pinv"), F.col("user_id").alias("_ouser")),
        F.col("invoice_id") == F.col("_pinv"),
        "inner",
    ).select(F.col("id").alias("_oid"), "_ouser", F.lit("payment").alias("_kind"))
    targets = inv.unionByName(pay).distinct()
    kind = F.when(F.col("action") == "unpay", F.lit("payment")).otherwise(F.lit("invoice"))
    df = req.withColumn("_want", kind)
    found = df.join(
        targets,
        (df.target_id == targets._oid) & (df.user_id == targets._ouser) & (df._want == targets._kind),
        "left_semi",
    ).select("request_id", F.lit(True).alias("_found"))
    return df.join(found, "request_id", "left").select(
        "request_id", "action", "target_id", F.coalesce(F.col("_found"), F.lit(False)).alias("found")
    )
