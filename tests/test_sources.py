"""Reading snapshots in every format, the issuer profile, and snapshot publishing."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from billing_ledger.sources import schemas
from billing_ledger.sources.ledger import only_row, read_issuer_profile, read_ledger, read_table, table_locations


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_exports_read_like_parquet(spark, sf001, scratch_dir, fmt):
    for name in schemas.LEDGER_TABLES:
        df = read_table(spark, sf001, name)
        out = os.path.join(scratch_dir, f"{name}.{fmt}")
        # exports keep microseconds; the writers' default stops at milliseconds
        writer = df.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        if fmt == "csv":
            writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
                "ignoreTrailingWhiteSpace", False
            ).csv(out)
        else:
            writer.json(out)
    ledger = read_ledger(spark, scratch_dir, fmt)
    original = read_ledger(spark, sf001)
    for name in schemas.LEDGER_TABLES:
        got = getattr(ledger, name)
        assert [(f.name, f.dataType) for f in got.schema] == [
            (f.name, f.dataType) for f in getattr(original, name).schema
        ]
        want = getattr(original, name)
        if fmt == "csv" and "user_id" in want.columns:
            # CSV cannot tell an empty owner from a missing one; jobs treat both as unowned
            got = got.withColumn("user_id", F.coalesce("user_id", F.lit("")))
            want = want.withColumn("user_id", F.coalesce("user_id", F.lit("")))
        assert got.exceptAll(want).count() == 0


def test_issuer_profile_from_json_document(spark, sf001, scratch_dir):
    row = only_row(read_issuer_profile(spark, sf001), "issuer_profile").asDict(recursive=True)
    path = os.path.join(scratch_dir, "profile.json")
    with open(path, "w") as fh:
        json.dump(row, fh, indent=2)
    again = only_row(read_issuer_profile(spark, path), "issuer_profile").asDict(recursive=True)
    assert again == row


def test_path_without_scheme_opens_on_the_default_file_system(spark, sf001):
    hadoop = spark._jsc.hadoopConfiguration()
    before = hadoop.get("fs.defaultFS")
    # a store whose folders are not on this machine's own paths
    hadoop.set("fs.viewfs.mounttable.store.link./ledgers", f"file://{os.path.abspath(sf001)}")
    hadoop.set("fs.defaultFS", "viewfs://store/")
    try:
        assert table_locations(spark, "/ledgers")["invoices"] == "/ledgers/invoices.parquet"
        assert read_ledger(spark, "/ledgers").invoices.count() > 0
    finally:
        hadoop.set("fs.defaultFS", before)
