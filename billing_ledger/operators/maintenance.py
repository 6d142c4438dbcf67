"""Ledger maintenance: schema conformance, ownership backfill, constraint
audit, cascading tenant removal and single-tenant extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billing_ledger.functions.text import has_owner
from billing_ledger.sources import schemas
from billing_ledger.sources.ledger import Ledger


def schema_conform(df: DataFrame, table: str) -> DataFrame:
    """Bring rows of a legacy snapshot to the current schema of ``table``:
    missing columns and nulls take the declared defaults; columns without a
    default keep their value (or null when missing); types are cast."""
    target = schemas.LEDGER_TABLES[table]
    defaults = schemas.DEFAULTS[table]
    present = set(df.columns)
    cols = []
    for field in target.fields:
        value = F.col(field.name) if field.name in present else F.lit(None)
        if field.name in defaults:
            value = F.coalesce(value.cast(field.dataType), F.lit(defaults[field.name]).cast(field.dataType))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_ledger(ledger: Ledger) -> Ledger:
    return Ledger(**{name: schema_conform(df, name) for name, df in ledger.tables().items()})


def earliest_tenant(ledger: Ledger) -> DataFrame:
    """One row (or none): the tenant created first, ties broken by id."""
    return ledger.tenants.orderBy(F.col("created_at").asc(), F.col("id").asc()).limit(1).select(
        F.col("id").alias("_earliest")
    )


def ownership_backfill(ledger: Ledger) -> tuple[Ledger, DataFrame]:
    """Fill a null or '' user_id. Clients take the earliest tenant; invoices
    and sessions then take their client's user_id (after that fill) when the
    client exists and has one, else the earliest tenant. With no tenants the
    value is ''. Returns the new ledger and one row per filled row
    (table_name, row_id, user_id, source)."""
    # Exactly one row (null when there are no tenants), so broadcasting it is
    # bounded by construction.
    earliest_one = F.broadcast(earliest_tenant(ledger).groupBy().agg(F.max("_earliest").alias("_earliest")))
    fallback_id = F.coalesce(F.col("_earliest"), F.lit(""))

    c = ledger.practice_clients.crossJoin(earliest_one)
    missing_c = ~has_owner(F.col("user_id"))
    clients = c.withColumn("_filled", missing_c).withColumn(
        "user_id", F.when(missing_c, fallback_id).otherwise(F.col("user_id"))
    )
    client_fills = clients.filter(F.col("_filled")).select(
        F.lit("practice_clients").alias("table_name"),
        F.col("id").alias("row_id"),
        "user_id",
        F.lit("earliest_tenant").alias("source"),
    )
    owners = clients.select(F.col("id").alias("_cid"), F.col("user_id").alias("_client_user"))

    def fill(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
        joined = df.join(owners, df.client_id == owners._cid, "left").crossJoin(earliest_one)
        missing = ~has_owner(F.col("user_id"))
        from_client = has_owner(F.col("_client_user"))
        new_user = F.when(from_client, F.col("_client_user")).otherwise(fallback_id)
        marked = joined.withColumns(
            {
                "_filled": missing,
                "_source": F.when(from_client, F.lit("client")).otherwise(F.lit("earliest_tenant")),
                "user_id": F.when(missing, new_user).otherwise(F.col("user_id")),
            }
        )
        fills = marked.filter(F.col("_filled")).select(
            F.lit(table).alias("table_name"), F.col("id").alias("row_id"), "user_id", F.col("_source").alias("source")
        )
        return marked.select(*df.columns), fills

    invoices, invoice_fills = fill(ledger.invoices, "invoices")
    sessions, session_fills = fill(ledger.session_logs, "session_logs")
    filled = client_fills.unionByName(invoice_fills).unionByName(session_fills)
    out = ledger.with_tables(
        practice_clients=clients.select(*ledger.practice_clients.columns),
        invoices=invoices,
        session_logs=sessions,
    )
    return out, filled


def _violations(df: DataFrame, table: str, rule: str, column: str, row_id: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column"),
        (row_id if row_id is not None else F.col("id")).alias("row_id"),
    )


# Uniqueness rules beyond the primary key: table -> column sets.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "tenants": [["email"]],
    "practice_clients": [["user_id", "code"]],
    "invoices": [["user_id", "invoice_number"]],
    "invoice_share_links": [["invoice_id"], ["token"]],
}

# Foreign keys: (child table, column, parent table). Parents are keyed by id.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("logins", "user_id", "tenants"),
    ("practice_clients", "user_id", "tenants"),
    ("invoices", "user_id", "tenants"),
    ("session_logs", "user_id", "tenants"),
    ("invoices", "client_id", "practice_clients"),
    ("session_logs", "client_id", "practice_clients"),
    ("payments", "invoice_id", "invoices"),
    ("invoice_share_links", "invoice_id", "invoices"),
    ("session_logs", "invoice_id", "invoices"),
]


def constraint_audit(ledger: Ledger) -> DataFrame:
    """Rows that break the schema's key, uniqueness, not-null and foreign-key
    rules: one row per (table, rule, column, row id)."""
    tables = ledger.tables()
    parts: list[DataFrame] = []
    for name, df in tables.items():
        # primary key: null ids, and ids shared by several rows
        parts.append(_violations(df.filter(F.col("id").isNull()), name, "primary_key", "id"))
        dup_ids = df.filter(F.col("id").isNotNull()).groupBy("id").count().filter(F.col("count") > 1)
        parts.append(_violations(dup_ids, name, "primary_key", "id"))
        # not null: one scan of the table flags every null column of a row
        checked = [c for c in df.columns if c not in schemas.NULLABLE[name]]
        flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked])
        nulls = df.select("id", F.explode(flags).alias("_column")).filter(F.col("_column").isNotNull())
        parts.append(
            nulls.select(
                F.lit(name).alias("table_name"), F.lit("not_null").alias("rule"), F.col("_column").alias("column"),
                F.col("id").alias("row_id"),
            )
        )
        for key in UNIQUE_KEYS.get(name, []):
            present = df
            for k in key:
                present = present.filter(F.col(k).isNotNull())
            clashing = present.groupBy(*key).count().filter(F.col("count") > 1).drop("count")
            rows = present.join(clashing, key, "left_semi")
            parts.append(_violations(rows, name, "unique", ",".join(key)))
    for child, column, parent in FOREIGN_KEYS:
        df = tables[child]
        parent_ids = tables[parent].select(F.col("id").alias("_parent"))
        refs = df.filter(F.col(column).isNotNull())
        orphans = refs.join(parent_ids, refs[column] == parent_ids._parent, "left_anti")
        parts.append(_violations(orphans, child, "foreign_key", column))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def cascade_delete(ledger: Ledger, removed_tenants: DataFrame) -> tuple[Ledger, DataFrame]:
    """Delete tenants and, by the schema's cascade rules, their logins,
    clients, invoices and sessions; invoices and sessions of removed clients;
    payments and share links of removed invoices. Surviving sessions that
    pointed to a removed invoice get invoice_id null. Returns the new ledger
    and one row per affected row (table_name, row_id, effect)."""
    gone_users = removed_tenants.select(F.col("id").alias("_uid")).distinct()

    def by_user(df: DataFrame) -> DataFrame:
        return df.join(gone_users, df.user_id == gone_users._uid, "left_semi")

    gone_clients = by_user(ledger.practice_clients).select(F.col("id").alias("_cid"))

    def by_user_or_client(df: DataFrame) -> DataFrame:
        a = by_user(df).select("id")
        b = df.join(gone_clients, df.client_id == gone_clients._cid, "left_semi").select("id")
        return a.unionByName(b).distinct()

    gone_invoices = by_user_or_client(ledger.invoices).select(F.col("id").alias("_iid"))
    gone_sessions = by_user_or_client(ledger.session_logs).select(F.col("id").alias("_sid"))
    gone_logins = by_user(ledger.logins).select("id")
    gone_payments = ledger.payments.join(gone_invoices, F.col("invoice_id") == F.col("_iid"), "left_semi").select("id")
    gone_links = ledger.invoice_share_links.join(
        gone_invoices, F.col("invoice_id") == F.col("_iid"), "left_semi"
    ).select("id")

    s = ledger.session_logs.join(gone_sessions, F.col("id") == F.col("_sid"), "left_anti")
    s = s.join(gone_invoices, s.invoice_id == gone_invoices._iid, "left")
    nulled = s.filter(F.col("_iid").isNotNull()).select("id")
    sessions = s.select(
        *[F.when(F.col("_iid").isNotNull(), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
          if c == "invoice_id" else F.col(c) for c in ledger.session_logs.columns]
    )

    def effect(ids: DataFrame, table: str, kind: str) -> DataFrame:
        return ids.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(kind).alias("effect"))

    affected = (
        effect(removed_tenants.select("id"), "tenants", "deleted")
        .unionByName(effect(gone_logins, "logins", "deleted"))
        .unionByName(effect(gone_clients.select(F.col("_cid").alias("id")), "practice_clients", "deleted"))
        .unionByName(effect(gone_invoices.select(F.col("_iid").alias("id")), "invoices", "deleted"))
        .unionByName(effect(gone_sessions.select(F.col("_sid").alias("id")), "session_logs", "deleted"))
        .unionByName(effect(gone_payments, "payments", "deleted"))
        .unionByName(effect(gone_links, "invoice_share_links", "deleted"))
        .unionByName(effect(nulled, "session_logs", "invoice_id_nulled"))
    )
    out = Ledger(
        tenants=ledger.tenants.join(gone_users, F.col("id") == F.col("_uid"), "left_anti"),
        logins=ledger.logins.join(gone_logins.select(F.col("id").alias("_g")), F.col("id") == F.col("_g"), "left_anti"),
        practice_clients=ledger.practice_clients.join(gone_clients, F.col("id") == F.col("_cid"), "left_anti"),
        session_logs=sessions,
        invoices=ledger.invoices.join(gone_invoices, F.col("id") == F.col("_iid"), "left_anti"),
        payments=ledger.payments.join(gone_payments.select(F.col("id").alias("_g")), F.col("id") == F.col("_g"), "left_anti"),
        invoice_share_links=ledger.invoice_share_links.join(
            gone_links.select(F.col("id").alias("_g")), F.col("id") == F.col("_g"), "left_anti"
        ),
    )
    return out, affected


def tenant_extract(ledger: Ledger, tenants: DataFrame) -> tuple[Ledger, DataFrame]:
    """Every ledger row the given tenants own: the tenant rows; logins,
    clients, sessions and invoices by user_id; payments and share links
    through their invoice. Returns the restricted ledger and (table_name,
    row_id) for each row."""
    ids = tenants.select(F.col("id").alias("_uid")).distinct()

    def by_user(df: DataFrame) -> DataFrame:
        return df.join(ids, df.user_id == ids._uid, "left_semi")

    invoices = by_user(ledger.invoices)
    inv_ids = invoices.select(F.col("id").alias("_iid"))
    out = Ledger(
        tenants=ledger.tenants.join(ids, F.col("id") == F.col("_uid"), "left_semi"),
        logins=by_user(ledger.logins),
        practice_clients=by_user(ledger.practice_clients),
        session_logs=by_user(ledger.session_logs),
        invoices=invoices,
        payments=ledger.payments.join(inv_ids, F.col("invoice_id") == F.col("_iid"), "left_semi"),
        invoice_share_links=ledger.invoice_share_links.join(inv_ids, F.col("invoice_id") == F.col("_iid"), "left_semi"),
    )
    rows = None
    for name, df in out.tables().items():
        part = df.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"))
        rows = part if rows is None else rows.unionByName(part)
    return out, rows
