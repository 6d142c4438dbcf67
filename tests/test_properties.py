"""Whole-job properties: tenant isolation, partition independence and plan shape."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from billing_ledger.operators import reports
from billing_ledger.plans import reports as report_jobs
from billing_ledger.sources.ledger import read_ledger


def test_other_tenants_reports_do_not_change(spark, sf001):
    ledger = read_ledger(spark, sf001)
    victim = ledger.tenants.orderBy("created_at").first()["id"]
    without = ledger.with_tables(
        session_logs=ledger.session_logs.filter(~F.col("user_id").eqNullSafe(victim)),
        invoices=ledger.invoices.filter(~F.col("user_id").eqNullSafe(victim)),
    )
    before = {tuple(r) for r in reports.monthly_metrics(ledger, "2026-03").collect() if r["user_id"] != victim}
    after = {tuple(r) for r in reports.monthly_metrics(without, "2026-03").collect() if r["user_id"] != victim}
    assert before == after


def test_partitioning_changes_nothing(spark, sf001):
    first = {tuple(r) for r in report_jobs.client_month_report(spark, sf001).collect()}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {tuple(r) for r in report_jobs.client_month_report(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert first == second


REPORTS = ["invoice_status", "client_month_report", "monthly_metrics", "income_by_month", "portfolio_summary",
           "pending_invoices", "client_directory", "invoice_register", "recent_sessions", "payment_history",
           "receivables_by_status", "gst_liability_by_month", "unbilled_backlog"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_on_the_jvm(spark, sf001, name):
    plan = getattr(report_jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"EvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    # every window is partitioned by a key
    assert "Exchange SinglePartition" not in plan
