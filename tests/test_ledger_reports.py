"""Ledger reports against brute-force computations over the stored manifests."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

from maillake import jobs
from maillake.functions import manifest_json as mj
from maillake.sources.tables import read_table

LAYOUT = re.compile(r"^(.*)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/_manifest\.json\Z")


def _norm_root(root):
    if root.startswith("s3://"):
        return "s3://" + "/".join(p for p in root[5:].split("/") if p)
    return "/" + "/".join(p for p in root.split("/") if p)


def _instant(text):
    if not re.match(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?([+-]\d{2}:\d{2}|Z)$", text):
        return None
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


@pytest.fixture(scope="module")
def ledger(spark, tables):
    out = []
    for r in read_table(spark, tables, "stored_manifests").collect():
        raw = bytes(r["content"])
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if raw.startswith(b"\xef\xbb\xbf") or mj.structure_problem(text):
            continue
        doc = json.loads(text)
        m = LAYOUT.match(r["manifest_path"])
        out.append(
            dict(
                path=r["manifest_path"],
                doc=doc,
                root=_norm_root(m.group(1)) if m else None,
                day=dt.date.fromisoformat(m.group(2)) if m else None,
                folder=m.group(3) if m else None,
                instant=_instant(doc["internal_date"]),
            )
        )
    return out


def test_deliveries_by_run(spark, tables, ledger):
    want = defaultdict(lambda: [0, 0, 0, None, None])
    for e in ledger:
        w = want[(e["root"], e["doc"]["run_id"])]
        w[0] += 1
        w[1] += len(e["doc"]["files"])
        w[2] += sum(f["size"] for f in e["doc"]["files"])
        if e["day"]:
            w[3] = e["day"] if w[3] is None else min(w[3], e["day"])
            w[4] = e["day"] if w[4] is None else max(w[4], e["day"])
    got = {(r["dest_root"], r["run_id"]): [r["n_messages"], r["n_files"], r["bytes"], r["first_day"], r["last_day"]] for r in jobs.deliveries_by_run(spark, tables).collect()}
    assert got == {k: v for k, v in want.items()}


def test_orphans_and_latest(spark, tables, ledger):
    ids = {r["message_id"] for r in read_table(spark, tables, "mail_messages").select("message_id").collect()}
    want = {}
    for e in ledger:
        mid = e["doc"]["message_id"]
        if (e["folder"] or "") != mid:
            want[e["path"]] = "folder_mismatch"
        elif mid not in ids:
            want[e["path"]] = "not_in_archive"
    got = {r["manifest_path"]: r["reason"] for r in jobs.orphan_manifests(spark, tables).collect()}
    assert got == want

    winners = {}
    for e in ledger:
        if e["instant"] is None:
            continue
        key = (e["instant"], e["path"])
        mid = e["doc"]["message_id"]
        if mid not in winners or key > winners[mid][0]:
            winners[mid] = (key, e)
    want = set()
    for mid, (_key, e) in winners.items():
        for i, f in enumerate(e["doc"]["files"]):
            path = f["path"]
            if e["path"].startswith("s3://"):
                bucket = e["path"][5:].split("/", 1)[0]
                path = f"s3://{bucket}/" + "/".join(p for p in path.split("/") if p)
            want.add((mid, e["path"], i, path))
    got = {tuple(r) for r in jobs.latest_manifest_per_message(spark, tables).collect()}
    assert got == want
