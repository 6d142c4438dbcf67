"""Reading ledger snapshots, request batches and the issuer profile."""

from __future__ import annotations

import os
import re
import tempfile
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from billing_ledger.sources import schemas


@dataclass(frozen=True)
class Ledger:
    """The seven ledger tables of one snapshot, as lazy DataFrames.

    Field names follow the stored table names. Operators take a ``Ledger``
    and return new DataFrames; nothing is mutated in place.
    """

    tenants: DataFrame
    logins: DataFrame
    practice_clients: DataFrame
    session_logs: DataFrame
    invoices: DataFrame
    payments: DataFrame
    invoice_share_links: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Ledger":
        return replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def use_utc(spark: SparkSession) -> None:
    """Ledger dates and instants are defined in UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def file_system(spark: SparkSession, path: str):
    """A path and its file system as Spark's readers see them: without a scheme, the default one."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, system = file_system(spark, path)
    return system.exists(found)


def _table_path(spark: SparkSession, path: str, name: str) -> str:
    parquet = os.path.join(path, f"{name}.parquet")
    return parquet if path_exists(spark, parquet) else os.path.join(path, name)


# A published snapshot's commit marker: its id, when it was committed, and
# where each of its tables lives (unchanged tables stay where an earlier
# snapshot wrote them).
COMMIT_MARKER = "_committed"
MANIFEST_SCHEMA = "snapshot_id string, committed_at timestamp, tables map<string,string>"


def snapshot_manifest(spark: SparkSession, path: str) -> dict[str, str] | None:
    """Table locations recorded by the snapshot published at ``path``, or None
    for a plain folder of tables."""
    marker = os.path.join(path, COMMIT_MARKER)
    if not path_exists(spark, marker):
        return None
    rows = spark.read.schema(MANIFEST_SCHEMA).json(marker).take(1)
    if not rows or not rows[0]["tables"]:
        return None
    return dict(rows[0]["tables"])


def table_locations(spark: SparkSession, path: str) -> dict[str, str]:
    """Where each ledger table of the snapshot at ``path`` is stored."""
    manifest = snapshot_manifest(spark, path) or {}
    return {name: manifest.get(name) or _table_path(spark, path, name) for name in schemas.LEDGER_TABLES}


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one ledger or request table with its fixed schema.

    ``path`` is a snapshot folder holding ``<name>.parquet`` (or a folder
    ``<name>``). ``fmt`` may be ``csv`` or ``json`` for exports of the same
    tables; the schema is the same in every format. CSV cannot tell an empty
    string from a null: NOT NULL text columns read back as '', nullable ones
    (such as a legacy empty owner) as null, which every job treats alike.
    """
    schema = schemas.LEDGER_TABLES.get(name) or schemas.REQUEST_TABLES.get(name)
    if schema is None:
        raise KeyError(f"unknown table {name!r}")
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(_table_path(spark, path, name))
    if fmt == "csv":
        df = (
            reader.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(path, f"{name}.csv"))
        )
        return _restore_empty_text(df, name)
    if fmt == "json":
        return reader.json(os.path.join(path, f"{name}.json"))
    raise ValueError(f"unsupported format {fmt!r}")


def _restore_empty_text(df: DataFrame, name: str) -> DataFrame:
    """CSV cannot tell an empty string from a null. Ledger text columns that
    the schema declares NOT NULL use '' for "absent", so a null read there
    means ''. Nullable columns and raw request text are left as read."""
    if name not in schemas.LEDGER_TABLES:
        return df
    nullable = schemas.NULLABLE[name]
    cols = [
        F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
        if isinstance(f.dataType, StringType) and f.name not in nullable and f.name != "id"
        else F.col(f.name)
        for f in schemas.LEDGER_TABLES[name].fields
    ]
    return df.select(*cols)


def read_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> Ledger:
    """Read the seven ledger tables of the snapshot at ``path``: a folder of
    tables, or a published snapshot whose manifest names each table's place."""
    use_utc(spark)
    if fmt != "parquet":
        return Ledger(**{name: read_table(spark, path, name, fmt) for name in schemas.LEDGER_TABLES})
    locations = table_locations(spark, path)
    return Ledger(
        **{name: spark.read.schema(schemas.LEDGER_TABLES[name]).parquet(loc) for name, loc in locations.items()}
    )


def read_requests(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw request table (client, session, invoice or account requests)."""
    use_utc(spark)
    return read_table(spark, path, name)


def read_issuer_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read the issuer record: a one-row table (parquet), or a JSON document."""
    use_utc(spark)
    parquet = _table_path(spark, path, "issuer_profile")
    if path.endswith(".json"):
        return spark.read.schema(schemas.ISSUER_PROFILE).option("multiLine", True).json(path)
    return spark.read.schema(schemas.ISSUER_PROFILE).parquet(parquet)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints and job scratch, which every executor must reach.

    It is the one the session names in spark.checkpoint.dir, or else the one
    already set on the context. Without either, a session on one machine gets a
    new temporary folder, and a cluster a folder in its warehouse, which must not
    be on a local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            root = tempfile.mkdtemp(prefix="run-")
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            if file_system(spark, warehouse)[1].getUri().getScheme() == "file":
                raise ValueError("set spark.checkpoint.dir to a folder that every executor reaches")
            root = f"{warehouse}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the folder of checkpoint_root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def single_row(df: DataFrame, what: str) -> DataFrame:
    """Fail the job unless ``df`` has exactly one row; return it unchanged."""
    only_row(df, what)
    return df


def only_row(df: DataFrame, what: str):
    """The single row of a one-row table, read with one small job; fails
    unless there is exactly one."""
    rows = df.take(2)
    if not rows:
        raise ValueError(f"{what} must have exactly one row, found none")
    if len(rows) > 1:
        raise ValueError(f"{what} must have exactly one row, found several")
    return rows[0]


def uuid_from(*parts) -> "F.Column":
    """A UUID-shaped id derived from the given columns with SHA-256.

    Deriving ids from request ids makes a job idempotent: rerunning it after a
    stop produces the same ids, so already stored rows can be recognised.
    """
    h = F.sha2(F.concat_ws("\u001f", *parts), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
