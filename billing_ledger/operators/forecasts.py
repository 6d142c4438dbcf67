"""Forecasts learned from how the same ledger went on after earlier dates.

Each forecast puts itself back to several earlier dates, sees only what was known then,
and learns from what came after. All dates are taken in one pass over the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billing_ledger.functions.money import as_money, sum_money
from billing_ledger.operators.common import owned
from billing_ledger.operators.receivables import OWING
from billing_ledger.sources.ledger import Ledger

HORIZON_DAYS = 90
EARLIER_DATES = 4
OLDEST_WEEK = 26
# how many observations the rate of all invoices of an age weighs against those of its own group
PRIOR_WEIGHT = 5.0


def collections_forecast(ledger: Ledger, as_of: dt.datetime) -> DataFrame:
    """Open invoices as known at ``as_of`` with the chance that they settle within 90 days.

    An invoice that owes money settled in the past as often as others of its age in
    weeks, paid in part or not at all. These rates come from the invoices that were open
    90, 180, 270 and 360 days earlier. Rows created at ``as_of`` or later change nothing.
    """
    dates = [as_of - dt.timedelta(days=HORIZON_DAYS * k) for k in range(EARLIER_DATES + 1)]
    invoices = owned(ledger.invoices).filter(F.col("created_at") < F.lit(as_of)).select(F.col("id").alias("invoice_id"), "user_id", "amount", "created_at")
    paid = ledger.payments.filter(F.col("created_at") < F.lit(as_of)).groupBy("invoice_id").agg(
        F.array(*[sum_money(F.when(F.col("created_at") < F.lit(d), F.col("amount"))) for d in dates]).alias("paid")
    )
    rows = invoices.join(paid, "invoice_id", "left").select(
        "*", F.posexplode(F.array(*[F.lit(d) for d in dates])).alias("k", "date")
    )

    def owed(k: Column) -> Column:
        return F.col("amount") - F.coalesce(F.get("paid", k), F.lit(0))

    week = F.least(F.floor(F.datediff("date", "created_at") / 7), F.lit(OLDEST_WEEK))
    rows = rows.filter("created_at < date").withColumn("balance", as_money(owed(F.col("k")))).filter(F.col("balance") > OWING)
    rows = rows.select("invoice_id", "user_id", "balance", "k", week.alias("week"), (F.col("balance") < F.col("amount")).alias("part_paid"),
                       (owed(F.col("k") - 1) <= OWING).cast("double").alias("settled"))
    past = rows.filter("k > 0")
    everyone = past.agg(F.avg("settled").alias("rate_of_all"))
    by_age = past.groupBy("week").agg(F.avg("settled").alias("rate_of_age"))
    by_group = past.groupBy("week", "part_paid").agg(F.sum("settled").alias("times"), F.count(F.lit(1)).alias("of"))
    # at most two rows for each week of age
    now = rows.filter("k = 0").join(F.broadcast(by_group), ["week", "part_paid"], "left").join(F.broadcast(by_age), "week", "left").crossJoin(F.broadcast(everyone))
    usual = F.coalesce("rate_of_age", "rate_of_all", F.lit(0.5))
    chance = (F.coalesce("times", F.lit(0.0)) + PRIOR_WEIGHT * usual) / (F.coalesce("of", F.lit(0)) + PRIOR_WEIGHT)
    return now.select("invoice_id", "user_id", "balance", chance.alias("settle_probability"))


def expected_collections(forecast: DataFrame) -> DataFrame:
    """How much of what each tenant is owed it can expect."""
    return forecast.groupBy("user_id").agg(F.round(F.sum(F.col("balance") * F.col("settle_probability")), 2).alias("expected_amount"))


def _months_before(day: dt.date, months: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, day.day)


def income_forecast(ledger: Ledger, as_of: dt.datetime) -> DataFrame:
    """The fees each client is expected to bring in the three months from ``as_of``, the
    first of a month.

    A linear model of the fees of the last thirty, sixty and ninety days and of how lately
    the client came, fitted to what clients brought in the quarters before. Clients who
    stayed away for ninety days are expected to bring 0. Sessions logged at ``as_of`` or
    later change nothing.
    """
    sessions = owned(ledger.session_logs).filter(F.col("created_at") < F.lit(as_of))
    dates = [_months_before(as_of.date(), 3 * k) for k in range(EARLIER_DATES + 1)]

    def measured(date: dt.date, until: dt.date) -> Column:
        start = F.lit(dt.datetime.combine(date, dt.time(), dt.timezone.utc))
        ago = F.datediff(F.lit(date), "session_date")
        known = (F.col("created_at") < start) & (ago > 0)

        def fees(first: int, last: int) -> Column:
            return F.coalesce(F.sum(F.when(known & ago.between(first, last), F.col("fee_amount"))), F.lit(0)).cast("double")

        later = F.when((F.col("session_date") >= F.lit(date)) & (F.col("session_date") < F.lit(until)), F.col("fee_amount"))
        return F.struct(
            fees(1, 30).alias("last_30"), fees(31, 60).alias("last_60"), fees(61, 90).alias("last_90"),
            F.min(F.when(known, ago)).alias("away"), F.coalesce(F.sum(later), F.lit(0)).cast("double").alias("brought"),
        )

    clients = sessions.groupBy("user_id", "client_id").agg(
        F.array(*[measured(d, _months_before(d, -3)) for d in dates]).alias("dates")
    )
    rows = clients.select("user_id", "client_id", F.posexplode("dates").alias("k", "seen")).select("user_id", "client_id", "k", "seen.*").filter("away IS NOT NULL")
    for days in (7, 14, 30):
        rows = rows.withColumn(f"came_{days}", (F.col("away") <= days).cast("double"))
    rows = rows.withColumn("regular", F.col("last_30") * F.col("came_14"))
    inputs = ["last_30", "last_60", "last_90", "regular", "came_7", "came_14", "came_30"]
    rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(rows)
    past, now = rows.filter("k > 0 AND away <= 90"), rows.filter("k = 0")
    if past.isEmpty():
        expected = F.col("last_30") + F.col("last_60") + F.col("last_90")
    else:
        model = LinearRegression(labelCol="brought", fitIntercept=False, regParam=1e-6, solver="normal").fit(past)
        parts = F.zip_with(vector_to_array("features"), F.array(*[F.lit(float(w)) for w in model.coefficients]), lambda x, w: x * w)
        expected = F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0))
    return now.select("user_id", "client_id", F.when(F.col("away") <= 90, expected).otherwise(F.lit(0.0)).alias("expected_fees"))


def expected_income(forecast: DataFrame) -> DataFrame:
    """The session fees each tenant can plan with."""
    return forecast.groupBy("user_id").agg(F.round(F.sum("expected_fees"), 2).alias("expected_income"))
