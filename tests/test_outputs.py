"""Jobs that write their outputs: dashboards and bulk document exports."""

from __future__ import annotations

import os

from billing_ledger.plans import documents


def test_exports_write_one_file_record_per_invoice(spark, sf001, scratch_dir):
    out = documents.write_exports(spark, sf001, scratch_dir)
    html = spark.read.parquet(os.path.join(out, "html"))
    pdfs = spark.read.parquet(os.path.join(out, "pdf"))
    invoices = documents.invoice_document_build(spark, sf001).count()
    assert html.count() == pdfs.count() == invoices
    assert html.select("invoice_id").distinct().count() == invoices
    first = pdfs.first()
    assert bytes(first["pdf"]).startswith(b"%PDF-1.4") and first["file_name"].endswith(".pdf")
