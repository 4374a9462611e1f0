"""Body decoding and joining: base64url rules, statuses, and ingestion of fetched bodies."""

from __future__ import annotations

import base64
import datetime as dt

from pyspark.sql import functions as F

from maillake.functions import base64url
from maillake.operators import attachments as att


def _py_decode(text):
    import re

    if not re.fullmatch(r"[A-Za-z0-9_-]*={0,2}", text):
        return None
    core = text.rstrip("=")
    pad = len(text) - len(core)
    if len(core) % 4 == 1:
        return None
    if pad and pad != (-len(core)) % 4:
        return None
    return base64.urlsafe_b64decode(core + "=" * ((-len(core)) % 4))


def test_base64url_matches_python(spark):
    samples = ["", "QQ", "QQ==", "QUI", "QUJD", "QUJDRA", "-_-_", "QQ=", "Q", "QUJD=", "a+b/", "QU JD", "4pyTIMOgIGxhIG1vZGU", "_w"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = {r["s"]: (bytes(r["b"]) if r["b"] is not None else None) for r in df.select("s", base64url.decode(F.col("s")).alias("b")).collect()}
    assert got == {s: _py_decode(s) for s in samples}


def test_statuses(spark):
    # Made-up attachments and fetched bodies for the test.
    t = dt.datetime(2026, 3, 1)
    items = spark.createDataFrame(
        [
            ("m", 0, "id1", None),  # fetched once
            ("m", 1, "id2", None),  # fetched twice, same data
            ("m", 2, "id3", None),  # fetched twice, different data
            ("m", 3, "id4", None),  # never fetched
            ("m", 4, None, ""),  # inline empty file
            ("m", 5, None, "QUJD"),  # inline data
            ("m", 6, None, "*bad*"),  # inline, not base64url
            ("m", 7, "id1x", "QUJD"),  # an id wins over inline data
        ],
        "message_id string, ordinal int, attachment_id string, data string",
    )
    blobs = spark.createDataFrame(
        [("m", "id1", "QQ", t), ("m", "id2", "Qg", t), ("m", "id2", "Qg", t), ("m", "id3", "Qw", t), ("m", "id3", "RA", t)],
        "message_id string, attachment_id string, data string, fetched_at timestamp",
    )
    got = {r["ordinal"]: (r["status"], bytes(r["content"]) if r["content"] is not None else None, r["size"]) for r in att.attach_bodies(items, blobs).collect()}
    assert got == {
        0: ("ok", b"A", 1),
        1: ("ok", b"B", 1),
        2: ("conflicting_body", None, None),
        3: ("missing_body", None, None),
        4: ("ok", b"", 0),
        5: ("ok", b"ABC", 3),
        6: ("bad_encoding", None, None),
        7: ("missing_body", None, None),
    }


def test_ingest_bodies(spark):
    # Made-up fetched bodies: a repeat with and without padding, a conflict, bad text, an empty file.
    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    blobs = spark.createDataFrame(
        [("m", "a", "QQ", t2), ("m", "a", "QQ==", t1), ("m", "b", "QQ", t1), ("m", "b", "Qg", t1), ("m", "c", "!!", t1), ("m", "d", "", t1)],
        "message_id string, attachment_id string, data string, fetched_at timestamp",
    )
    good, bad = att.decoded_bodies(blobs)
    got = {r["attachment_id"]: (bytes(r["content"]), r["size"], r["fetched_at"], r["n_fetches"]) for r in good.collect()}
    assert got == {"a": (b"A", 1, t1, 2), "d": (b"", 0, t1, 1)}
    assert {r["attachment_id"]: r["reason"] for r in bad.collect()} == {"b": "conflicting_body", "c": "bad_encoding"}


def test_only_wanted_bodies_leave_their_scan(spark, monkeypatch):
    t = dt.datetime(2026, 3, 1)
    blobs = spark.createDataFrame(
        [("m", "a", "QQ", t), ("m", "b", "Qg", t), ("n", "a", "Qw", t)],
        "message_id string, attachment_id string, data string, fetched_at timestamp",
    )
    items = spark.createDataFrame([("m", "a"), ("m", "a"), ("n", None)], "message_id string, attachment_id string")
    picked = att.wanted_blobs(items, blobs)
    assert [(r["message_id"], r["attachment_id"]) for r in picked.collect()] == [("m", "a")]
    assert "Exchange hashpartitioning" not in picked._jdf.queryExecution().toString()
    monkeypatch.setattr(att, "MAX_WANTED", 0)
    assert att.wanted_blobs(items, blobs).collect() == picked.collect()
