"""Shared operators: numbering and first arrivals."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from billing_ledger.operators.common import first_arrivals, number_rows


def _rows(n_hot=400, n_cold=60):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(0, 50), f"h{i:04d}") for i in range(n_hot)]
    rows += [(f"k{i % 7}", rnd.randint(0, 50), f"c{i:04d}") for i in range(n_cold)]
    rows += [(None, 3, "null-key-1"), (None, 1, "null-key-2")]
    # a large key that is null
    rows += [(None, rnd.randint(0, 50), f"n{i:04d}") for i in range(300)]
    return rows


def test_numbering_with_a_dominant_key_equals_a_window(spark):
    day = F.date_add(F.lit("2024-01-01").cast("date"), "d")
    df = spark.createDataFrame(_rows(), "k string, d int, id string").withColumn("day", F.when(F.col("d") != 7, day)).repartition(5)
    for newest_first in (True, False):
        order = [F.col("day").desc() if newest_first else F.col("day").asc(), F.col("id").asc()]
        for keys in (["k"], []):
            expected = df.withColumn("p", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
            got = number_rows(df, keys, order, day="day", newest_first=newest_first)
            assert {(r["id"], r["position"]) for r in got.collect()} == {(r["id"], r["p"]) for r in expected.collect()}


def test_first_arrivals_keeps_lowest_seq(spark):
    rows = [("r1", 5, "x"), ("r1", 3, "y"), ("r1", 3, "y"), ("r2", 9, "z")]
    df = spark.createDataFrame(rows, "request_id string, seq long, v string").withColumn("action", F.lit("a"))
    got = {(r["request_id"], r["seq"], r["v"]) for r in first_arrivals(df, "a").collect()}
    assert got == {("r1", 3, "y"), ("r2", 9, "z")}
