"""Scanning destinations: nested and missing ones, odd files, and use of the resulting table."""

from __future__ import annotations

import os

import pytest

from maillake import jobs

#: Made-up destination files and their contents; only those named exactly ``_manifest.json`` count.
FILES = {
    "s3/lake/ap/dt=2026-03-01/m1/_manifest.json": b"{}",
    "s3/lake/ap/dt=2026-03-01/m1/report.pdf": b"x",
    "s3/lake/ap/dt=2026-03-01/m2/_manifest.json.bak": b"x",
    "s3/lake/ap/eur/dt=2026-03-02/m3/_manifest.json": b"\xff broken",
    "s3/lake/ap/_manifest.json": b"",
    "s3/lake/apricot/dt=2026-03-01/m4/_manifest.json": b"{}",
    "fs/srv/drop/dt=2026-03-01/m5/deeper/down/_manifest.json": b"[]",
    "fs/srv/elsewhere/_manifest.json": b"{}",
}


@pytest.fixture()
def exports(spark):
    return spark.createDataFrame(
        [("s3://lake//ap/",), ("s3://lake/ap/eur",), ("/srv/drop",), ("s3://lake/never",), ("s3://lake/ap",)],
        "destination string",
    )


def test_ledger_jobs_read_what_a_run_stored(spark, small_tables, tmp_path):
    store, out = str(tmp_path / "store"), str(tmp_path / "out")
    delivered = jobs.export_to_object_store(spark, small_tables, store_root=store)
    new = {r["manifest_uri"] for r in delivered.where("decision = 'DOWNLOAD_AND_DELIVER'").collect()}
    jobs.scan_destinations(spark, small_tables, store, out)
    (tables,) = os.listdir(out)
    ledger = jobs.build_ledger(spark, f"{out}/{tables}").collect()
    assert {r["manifest_path"] for r in ledger} == new and new
    assert all(r["dest_root"] == "s3://mail-lake-a/exports/ap/invoices" for r in ledger)
