"""Search terms, windows and routing of many exports in one pass."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from maillake import jobs
from maillake.operators import search
from maillake.operators import specs as sp
from maillake.sources.archive import load_messages, with_doc
from maillake.sources.tables import EXPORT_SPECS, read_table
from maillake.spec import ExportSpec, specs_frame


def _msg(mid, subject, sender, files, inline=()):
    parts = [{"mimeType": "application/pdf", "filename": f, "body": {"attachmentId": f}} for f in files]
    parts += [
        {"mimeType": "image/png", "filename": f, "body": {"attachmentId": f}, "headers": [{"name": "Content-Disposition", "value": "inline"}]}
        for f in inline
    ]
    payload = {"mimeType": "multipart/mixed", "headers": [{"name": "SUBJECT", "value": subject}, {"name": "from", "value": sender}], "parts": parts}
    return (mid, "box", json.dumps(payload))


def _spec(export_id, **over):
    base = {f.name: None for f in EXPORT_SPECS.fields}
    base.update(export_id=export_id, source="s", mailbox="box", has_attachment=False, timezone="UTC",
                mark_processed=False, overwrite=False, destination=f"s3://b/{export_id}")
    base.update(over)
    return tuple(base[f.name] for f in EXPORT_SPECS.fields)


def test_terms(spark):
    # Made-up messages for the test.
    msgs = spark.createDataFrame(
        [
            _msg("m1", "Monthly REPORT", "Billing <bill@Vendor.example>", ["annual-report-2024.xlsx"]),
            _msg("m2", "monthly", "x@other.example", ["myreport.xlsx"]),
            _msg("m3", "no files", "bill@vendor.example", [], inline=["logo.png"]),
            _msg("m4", "none", "bill@vendor.example", []),
        ],
        "message_id string, mailbox string, payload string",
    )
    msgs = with_doc(msgs.withColumn("internal_ms", F.lit(0).cast("bigint")))
    specs = spark.createDataFrame(
        [
            _spec("by_sender", from_email="VENDOR.example"),
            _spec("by_subject", subject_contains="report"),
            _spec("by_token", filename_contains="report"),
            _spec("by_two_tokens", filename_contains="Annual Report"),
            _spec("with_files", has_attachment=True),
            _spec("raw", raw_query="sender LIKE '%other%' AND subject = 'monthly'"),
            _spec("empty_terms", from_email="", subject_contains=""),
        ],
        EXPORT_SPECS,
    )
    got = {}
    for r in search.search_messages(msgs, specs).collect():
        got.setdefault(r["export_id"], set()).add(r["message_id"])
    assert got == {
        "by_sender": {"m1", "m3", "m4"},
        "by_subject": {"m1"},
        "by_token": {"m1"},
        "by_two_tokens": {"m1"},
        "with_files": {"m1", "m2", "m3"},
        "raw": {"m2"},
        "empty_terms": {"m1", "m2", "m3", "m4"},
    }


def test_routing_equals_exports_one_by_one(spark, tables):
    msgs = load_messages(spark, tables, ["mailbox", "payload", "label_ids"]).cache()
    valid = sp.valid_exports(read_table(spark, tables, "export_specs")).cache()
    together = {tuple(r) for r in search.route_exports(msgs, valid, jobs.REFERENCE_MS).collect()}
    separately = set()
    for (export_id,) in valid.select("export_id").collect():
        one = valid.where(F.col("export_id") == export_id)
        separately |= {tuple(r) for r in search.route_exports(msgs, one, jobs.REFERENCE_MS).collect()}
    assert together == separately
    assert together


def test_spec_checks(spark, tables):
    got = {r["export_id"]: r["reason"] for r in sp.validate_export_specs(read_table(spark, tables, "export_specs")).collect()}
    assert got["bad_zone"] == "bad_zone"
    assert got["bad_regex"] == "bad_pattern"
    assert got["bad_prefix"] == "bad_prefix"
    assert got["bad_range"] == "bad_lookback"
    assert got["sales_orders"] == got["sales_orders_copy"] == "shared_destination"
    assert set(got) == {"bad_zone", "bad_regex", "bad_prefix", "bad_range", "sales_orders", "sales_orders_copy"}


def test_a_backfill_may_share_the_destination_of_its_export(spark):
    specs = specs_frame(spark, [
        ExportSpec("daily", "s", "box", "s3://b/p/"), ExportSpec("backfill", "s", "box", "s3://b//p", overwrite=True),
        ExportSpec("first", "s", "box", "/srv/x"), ExportSpec("second", "s", "box", "/srv/x/"),
    ])
    assert {r["export_id"] for r in sp.valid_exports(specs).collect()} == {"daily", "backfill"}
    assert sp.valid_exports(specs, exclusive=True).count() == 0


def test_windowed_read_equals_full_read(spark, tables):
    from maillake.sources.archive import load_messages_between

    full = load_messages(spark, tables, ["mailbox", "payload", "label_ids", "captured_at"], readable=False)
    lo, hi = 1775000000000, 1776500000000
    cols = ["message_id", "mailbox", "payload", "label_ids", "captured_at", "internal_date", "n_captures", "first_captured_at", "internal_ms"]
    want = sorted(tuple(r) for r in full.where((F.col("internal_ms") >= lo) & (F.col("internal_ms") < hi)).select(*cols).collect())
    got = sorted(tuple(r) for r in load_messages_between(spark, tables, ["mailbox", "payload", "label_ids", "captured_at"], lo, hi).select(*cols).collect())
    assert got == want and got
