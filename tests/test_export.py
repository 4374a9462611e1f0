"""Retry-safe exports on real files: decisions, writes, manifests, retries and failures."""

from __future__ import annotations

import base64
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from maillake.sources.archive import with_doc, with_instant
from maillake.sources.tables import EXPORT_SPECS, STORED_MANIFESTS

REF = dt.datetime(2026, 4, 20, 6, tzinfo=dt.timezone.utc)
REF_MS = int(REF.timestamp() * 1000)
DAY_MS = 86_400_000


def _payload(subject, files):
    parts = [{"mimeType": "text/plain", "filename": "", "body": {"data": "aGk"}}]
    for name, aid in files:
        parts.append({"mimeType": "application/pdf", "filename": name, "body": {"attachmentId": aid}})
    return json.dumps({"mimeType": "multipart/mixed", "headers": [{"name": "Subject", "value": subject}, {"name": "From", "value": "x <bill@vendor.example>"}], "parts": parts})


def _b64(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


# A made-up mailbox for the test.
MESSAGES = [
    ("m1", REF_MS - 1 * DAY_MS, "Invoice 1", [("a.pdf", "A1"), ("b.txt", "B1")]),
    ("m2", REF_MS - 2 * DAY_MS, "Invoice 2", [("c.pdf", "C1"), ("c.pdf", "C2")]),
    ("m3", REF_MS - 3 * DAY_MS, "Invoice 3", [("x.pdf", "X1")]),
    ("m4", REF_MS - 30 * DAY_MS, "Old", [("old.pdf", "O1")]),
]
BODIES = {"A1": b"%PDF-a", "B1": b"text", "C1": b"%PDF-c1", "C2": b"%PDF-c2-longer", "X1": b"x", "O1": b"o"}


def _messages(spark):
    rows = [
        (mid, "box", str(ms), ["INBOX"], 1, _payload(subj, files), dt.datetime(2026, 4, 19))
        for mid, ms, subj, files in MESSAGES
    ]
    df = spark.createDataFrame(
        rows,
        "message_id string, mailbox string, internal_date string, label_ids array<string>,"
        " size_estimate bigint, payload string, captured_at timestamp",
    )
    return with_doc(with_instant(df)).withColumn("first_captured_at", F.col("captured_at"))


def _blobs(spark, skip=()):
    rows = [("m" + k[0].lower() if False else _owner(k), k, _b64(v), dt.datetime(2026, 4, 19)) for k, v in BODIES.items() if k not in skip]
    return spark.createDataFrame(rows, "message_id string, attachment_id string, data string, fetched_at timestamp")


def _owner(aid):
    for mid, _ms, _s, files in MESSAGES:
        if any(a == aid for _n, a in files):
            return mid
    raise KeyError(aid)


def _spec(spark, **over):
    spec = dict(
        export_id="e1", source="vendor invoices", mailbox="box", from_email="vendor", subject_contains=None,
        has_attachment=True, filename_contains=None, raw_query=None, attachment_pattern=r"\.pdf$",
        lookback_days=7, date_from=None, date_to=None, timezone="UTC", mark_processed=True,
        label_suffix="t", overwrite=False, destination="s3://bkt/pre//fix/",
    )
    spec.update(over)
    return spark.createDataFrame([tuple(spec[f.name] for f in EXPORT_SPECS.fields)], EXPORT_SPECS)


def _stored(spark, rows=()):
    return spark.createDataFrame(
        [(p, c, dt.datetime(2026, 4, 1), len(c)) for p, c in rows], STORED_MANIFESTS
    )


def _other_run_manifest(spark):
    doc = {"source": "s", "message_id": "m3", "internal_date": "2026-04-17T06:00:00+00:00", "subject": "Invoice 3", "from": "x", "run_id": "older-run", "files": []}
    return [("s3://bkt/pre/fix/dt=2026-04-17/m3/_manifest.json", json.dumps(doc).encode())]


def _delivered(result):
    return {r["message_id"]: r["decision"] for r in result.delivered.collect()}


def test_bad_spec_is_rejected_before_reading_mail(spark):
    from maillake.operators import specs as sp

    bad = _spec(spark, date_from=dt.date(2026, 4, 10), date_to=dt.date(2026, 4, 1))
    with pytest.raises(ValueError, match="reversed_range"):
        sp.one_export(bad, "e1")
