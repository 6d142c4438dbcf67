"""Document jobs: invoice documents and their bulk renderings."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from billing_ledger.operators import documents, pdf
from billing_ledger.plans.requests import load_issuer
from billing_ledger.sources.ledger import read_ledger

AS_OF = dt.date(2026, 4, 15)


def _docs(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return documents.invoice_documents(read_ledger(spark, path), load_issuer(spark, path), as_of)


def party_blocks(spark: SparkSession, path: str) -> DataFrame:
    return documents.party_blocks(read_ledger(spark, path), load_issuer(spark, path))


def invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    return documents.invoice_lines(read_ledger(spark, path))


def invoice_document_build(spark: SparkSession, path: str) -> DataFrame:
    return _docs(spark, path).select(*documents.DOCUMENT_COLUMNS)


def invoice_statement_lines(spark: SparkSession, path: str) -> DataFrame:
    return documents.statement_lines(_docs(spark, path))


def invoice_html_export(spark: SparkSession, path: str) -> DataFrame:
    return documents.invoice_html(_docs(spark, path), load_issuer(spark, path))


def invoice_pdf_export(spark: SparkSession, path: str) -> DataFrame:
    return pdf.invoice_pdfs(_docs(spark, path))


def write_exports(spark: SparkSession, path: str, out_dir: str) -> str:
    """Write every invoice's HTML page and PDF as Parquet archives
    (invoice_id, file_name, content) under ``out_dir``; executors write in
    parallel and no document passes through the Spark driver."""
    invoice_html_export(spark, path).write.mode("overwrite").parquet(os.path.join(out_dir, "html"))
    invoice_pdf_export(spark, path).write.mode("overwrite").parquet(os.path.join(out_dir, "pdf"))
    return out_dir
