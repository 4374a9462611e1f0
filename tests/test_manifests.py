"""Manifest validation, typing, expansion, and the decision table."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from maillake.functions import manifest_json as mj
from maillake.operators import ledger as lg

GOOD = {
    "source": "s",
    "message_id": "m1",
    "internal_date": "2026-03-01T09:14:56.237000+03:00",
    "subject": "Счёт",
    "from": "a@b",
    "run_id": "r1",
    "files": [{"name": "a.pdf", "size": 3, "path": "exports//ap/dt=2026-03-01/m1/a.pdf"}],
}


def _bytes(obj) -> bytes:
    return json.dumps(obj, ensure_ascii=False).encode()


def _with(**changes):
    doc = dict(GOOD)
    doc.update(changes)
    return doc


# Deliberately corrupted manifests, made up for the test, one per rule.
CASES = {
    "good": (_bytes(GOOD), None),
    "extra_keys": (_bytes(_with(extra=1)), None),
    "empty_files": (_bytes(_with(files=[])), None),
    "negative_size": (_bytes(_with(files=[{"name": "a", "size": -5, "path": "p"}])), None),
    "bad_utf8": (b'{"source": "\xff"}', "bad_utf8"),
    "bom": (b"\xef\xbb\xbf" + _bytes(GOOD), "bom"),
    "truncated": (_bytes(GOOD)[:40], "bad_json"),
    "trailing": (_bytes(GOOD) + b" x", "bad_json"),
    "array": (b"[1, 2]", "not_object"),
    "missing": (_bytes({k: v for k, v in GOOD.items() if k != "run_id"}), "missing_key"),
    "numeric_source": (_bytes(_with(source=5)), "not_string"),
    "null_subject": (_bytes(_with(subject=None)), "not_string"),
    "files_dict": (_bytes(_with(files={"a": 1})), "files_not_list"),
    "bool_size": (_bytes(_with(files=[{"name": "a", "size": True, "path": "p"}])), "bad_entry"),
    "float_size": (_bytes(_with(files=[{"name": "a", "size": 5.0, "path": "p"}])), "bad_entry"),
    "null_path": (_bytes(_with(files=[{"name": "a", "size": 5, "path": None}])), "bad_entry"),
    "entry_not_object": (_bytes(_with(files=["a"])), "bad_entry"),
    "date_without_offset": (_bytes(_with(internal_date="2026-03-01T09:14:56")), None),
}


def _stored(spark):
    rows = [(f"s3://bkt/p/dt=2026-03-01/{k}/_manifest.json", v[0]) for k, v in CASES.items()]
    return spark.createDataFrame(rows, "manifest_path string, content binary")


def test_reasons(spark):
    got = {r["manifest_path"].split("/")[-2]: r["reason"] for r in lg.validate_manifests(_stored(spark)).collect()}
    want = {k: v[1] for k, v in CASES.items() if v[1] is not None}
    assert got == want


def test_ledger_values_and_paths(spark):
    ledger, corrupt = lg.build_ledger(_stored(spark))
    rows = {r["manifest_path"].split("/")[-2]: r for r in ledger.collect()}
    good = rows["good"]
    assert good["subject"] == "Счёт" and good["sender"] == "a@b"
    assert good["dest_root"] == "s3://bkt/p" and str(good["local_day"]) == "2026-03-01"
    assert rows["date_without_offset"]["received_at"] is None
    paths = {r["manifest_path"].split("/")[-2]: r["path"] for r in lg.expand_manifests(ledger).collect()}
    assert paths["good"] == "s3://bkt/exports/ap/dt=2026-03-01/m1/a.pdf"


def test_built_manifest_round_trips(spark):
    df = spark.createDataFrame(
        [("s", "m", "2026-03-01T09:14:56+03:00", "Тема \"q\"", "x <y@z>", "r", [("n.pdf", 7, "k/n.pdf")])],
        "source string, message_id string, iso string, subject string, sender string, run_id string,"
        " files array<struct<name:string,size:bigint,path:string>>",
    )
    text = df.select(
        mj.to_manifest_json(F.col("source"), F.col("message_id"), F.col("iso"), F.col("subject"), F.col("sender"), F.col("run_id"), F.col("files")).alias("t")
    ).first()["t"]
    doc = json.loads(text)
    assert list(doc) == list(mj.MANIFEST_KEYS)
    assert doc["subject"] == "Тема \"q\"" and "Тема" in text
    assert mj.structure_problem(text) is None


def test_decisions(spark):
    mine, other = _with(run_id="run-A"), _with(run_id="run-B")
    stored = spark.createDataFrame(
        [("loc/mine", _bytes(mine)), ("loc/other", _bytes(other)), ("loc/bad", b"{")],
        "manifest_path string, content binary",
    )
    cands = spark.createDataFrame(
        [("m1", "loc/mine"), ("m2", "loc/other"), ("m3", "loc/bad"), ("m4", "loc/none")],
        "message_id string, manifest_uri string",
    )
    got = {r["message_id"]: (r["decision"], r["stored_run_id"]) for r in lg.decide_delivery(cands, stored, "run-A").collect()}
    assert got == {
        "m1": (lg.DELIVER_ONLY, "run-A"),
        "m2": (lg.SKIP, "run-B"),
        "m3": (lg.ERROR, None),
        "m4": (lg.DOWNLOAD, None),
    }
    over = {r["message_id"]: r["decision"] for r in lg.decide_delivery(cands, stored, "run-A", overwrite=True).collect()}
    assert set(over.values()) == {lg.DOWNLOAD}


def test_archive_reasons_match_python(spark, tables, odd_tables):
    from maillake.sources.tables import read_table

    for folder in (tables, odd_tables):
        stored = read_table(spark, folder, "stored_manifests")
        got = {r["manifest_path"]: r["reason"] for r in lg.validate_manifests(stored).collect()}
        want = {}
        for r in stored.collect():
            raw = bytes(r["content"])
            try:
                text = raw.decode("utf-8")
            except UnicodeDecodeError:
                want[r["manifest_path"]] = "bad_utf8"
                continue
            if raw.startswith(b"\xef\xbb\xbf"):
                want[r["manifest_path"]] = "bom"
                continue
            problem = mj.structure_problem(text)
            if problem:
                want[r["manifest_path"]] = problem
        assert got == want
