"""Helpers shared by operators: tenancy filters, first arrivals and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billing_ledger.functions.text import has_owner


def owned(df: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Rows that belong to a tenant (user_id neither null nor '')."""
    return df.filter(has_owner(F.col(user_col)))


def first_arrivals(requests: DataFrame, action: str | Sequence[str] | None = None) -> DataFrame:
    """One row per request_id, at its lowest seq.

    Clients retry (a request_id recurs with a later seq) and delivery repeats
    rows exactly (same seq); only the first arrival of each request counts.
    Implemented as a grouped ``min_by`` so the hot tenant's retries are
    combined map-side before the shuffle.
    """
    if action is not None:
        actions = [action] if isinstance(action, str) else list(action)
        requests = requests.filter(F.col("action").isin(actions))
    cols = [c for c in requests.columns if c != "request_id"]
    first = requests.groupBy("request_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("seq")).alias("_first")
    )
    return first.select("request_id", *[F.col(f"_first.{c}").alias(c) for c in cols])


def targeted(table: DataFrame, targets: DataFrame, table_cols: Sequence[str], target_cols: Sequence[str]) -> DataFrame:
    """Rows of a (large) ledger table that a (small) request batch refers to.

    A semi join against the target keys: the key side can be
    broadcast when it is measured small, so the large table is filtered in
    place instead of being shuffled, and a request job's cost follows the
    batch rather than the ledger.
    """
    # A semi join keeps each table row once however often a key repeats, so
    # the keys need no de-duplicating shuffle.
    keys = targets.select(*[F.col(t).alias(f"_target_{i}") for i, t in enumerate(target_cols)])
    cond = None
    for i, c in enumerate(table_cols):
        term = table[c] == keys[f"_target_{i}"]
        cond = term if cond is None else cond & term
    return table.join(keys, cond, "left_semi")


def distinct_seq(requests: DataFrame, action: str | Sequence[str]) -> DataFrame:
    """One row per distinct seq (rows equal in seq are delivery copies)."""
    actions = [action] if isinstance(action, str) else list(action)
    return requests.filter(F.col("action").isin(actions)).dropDuplicates(["seq"])


def number_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    day: str,
    name: str = "position",
    newest_first: bool = False,
    running: tuple[str, str] | None = None,
) -> DataFrame:
    """Number rows from 1 within each partition key in the given order.

    ``day`` is the date or timestamp column that ``order_by`` starts with. Rows
    are numbered within a key's day, and each day starts where the key's earlier
    ones end, so a key of any size is spread over as many groups as it has
    days. Without keys all rows are numbered together. The order columns must
    identify rows uniquely within a key. ``running`` (column, name) also sums a
    money column over the rows so far.
    """
    keys = list(partition_by)
    rows = df.withColumn("_day", F.to_date(day))
    within = Window.partitionBy(*keys, "_day").orderBy(*order_by)
    earlier = Window.partitionBy(*keys).orderBy(F.col("_day").desc() if newest_first else F.col("_day").asc())
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    money = F.col(running[0]) if running else F.lit(0)
    starts = (
        rows.groupBy(*keys, "_day")
        .agg(F.count(F.lit(1)).alias("_size"), F.sum(money).alias("_money"))
        .withColumns({"_start": F.coalesce(F.sum("_size").over(before), F.lit(0)), "_base": F.coalesce(F.sum("_money").over(before), F.lit(0))})
        .select("_start", "_base", *[F.col(c).alias(f"_of_{c}") for c in (*keys, "_day")])
    )
    numbered = rows.withColumn("_nth", F.row_number().over(within))
    sums = []
    if running:
        numbered = numbered.withColumn("_so_far", F.sum(money).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        sums = [(F.col("_base") + F.col("_so_far")).cast(df.schema[running[0]].dataType).alias(running[1])]
    # null-safe, so a null key or day is numbered like any other
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*keys, "_day")]
    return numbered.join(starts, same).select(*df.columns, (F.col("_start") + F.col("_nth")).cast("int").alias(name), *sums)


def top_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each partition, numbered.

    The rank filter plans as a window group limit, so every task keeps only
    its own top ``k`` per key before the shuffle and a hot key costs no more
    than any other.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
