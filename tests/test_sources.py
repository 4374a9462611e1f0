"""Archive scans in both layouts, and export specs written in code."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from maillake.operators import specs as sp
from maillake.sources.archive import latest_captures, scan_messages
from maillake.spec import ExportSpec, specs_frame


def test_json_archive(spark, scratch):
    # Made-up message documents for the test, one per line, with a repeat and a bad line.
    docs = [
        {"id": "a1", "threadId": "a1", "internalDate": "1772345696237", "labelIds": ["INBOX"], "sizeEstimate": 10,
         "payload": {"mimeType": "multipart/mixed", "parts": [{"filename": "x.pdf", "body": {"attachmentId": "X"}}]}},
        {"id": "a1", "threadId": "a1", "internalDate": "1772345696237", "payload": {"mimeType": "text/plain"}},
        {"id": "b2", "threadId": "b2", "internalDate": "1772345697000"},
    ]
    path = f"{scratch}/archive.jsonl"
    with open(path, "w") as out:
        out.write("\n".join(json.dumps(d) for d in docs) + "\n{broken\n")
    rows = scan_messages(spark, path, fmt="json", mailbox="box").collect()
    assert sorted(r["message_id"] for r in rows) == ["a1", "a1", "b2"]
    first = next(r for r in rows if r["label_ids"])
    assert json.loads(first["payload"])["parts"][0]["filename"] == "x.pdf"
    assert latest_captures(scan_messages(spark, path, fmt="json", mailbox="box")).count() == 2


def test_empty_archive(spark, scratch):
    path = f"{scratch}/empty.jsonl"
    open(path, "w").close()
    assert scan_messages(spark, path, fmt="json").count() == 0


def test_spec_in_code(spark):
    good = ExportSpec("e", "s", "box", "s3://b/p", attachment_pattern=r"\.pdf$", timezone="UTC")
    bad = ExportSpec("f", "s", "box", "s3://b/p#x", timezone="Mars/Base")
    frame = specs_frame(spark, [good, bad])
    assert {r["export_id"]: r["reason"] for r in sp.validate_export_specs(frame).collect()} == {"f": "bad_zone"}
    with pytest.raises(ValueError):
        ExportSpec("g", "s", "box", "s3://b/p", lookback_days=-1)
    with pytest.raises(ValueError):
        ExportSpec("g", "s", "box", "s3://b/p", date_from=dt.date(2026, 4, 10), date_to=dt.date(2026, 4, 1))
