"""Archive reports against brute-force computations over the collected tables."""

from __future__ import annotations

import bisect
import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from maillake import jobs
from maillake.functions.encoded_words import decode_words
from maillake.operators import attachments as att
from maillake.sources.archive import load_messages


@pytest.fixture(scope="module")
def archive(spark, tables):
    msgs = load_messages(spark, tables, ["mailbox", "payload"]).select("message_id", "mailbox", "internal_ms", "payload")
    return [r.asDict() for r in msgs.collect()]


@pytest.fixture(scope="module")
def senders(spark, tables):
    rows = att.with_envelope(load_messages(spark, tables, ["payload"])).select("message_id", "sender")
    return {r["message_id"]: r["sender"] for r in rows.collect()}


@pytest.fixture(scope="module")
def attached(spark, tables):
    found = defaultdict(list)
    for r in att.extract_attachments(load_messages(spark, tables, ["payload"])).orderBy("ordinal").collect():
        found[r["message_id"]].append(r.asDict())
    return found


def _address(sender):
    import re

    found = re.findall(r"<([^<>]*)>", sender)
    return (found[-1] if found else sender.strip()).lower()


def _utc_day(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()


def test_sender_volume_and_distinct_senders(spark, tables, archive, senders, attached):
    volume = Counter()
    with_files = Counter()
    seen = defaultdict(set)
    per_box = Counter()
    for m in archive:
        sender = senders[m["message_id"]]
        key = (_address(sender), _utc_day(m["internal_ms"]))
        volume[key] += 1
        with_files[key] += bool(attached[m["message_id"]])
        seen[(m["mailbox"], _utc_day(m["internal_ms"]))].add(_address(sender))
        per_box[(m["mailbox"], _utc_day(m["internal_ms"]))] += 1
    got = {(r["sender_address"], r["day"]): (r["n_messages"], r["n_with_attachments"]) for r in jobs.sender_volume_daily(spark, tables).collect()}
    assert got == {k: (volume[k], with_files[k]) for k in volume}
    for r in jobs.approx_distinct_senders(spark, tables).collect():
        key = (r["mailbox"], r["day"])
        exact = len(seen[key])
        assert r["n_messages"] == per_box[key]
        assert abs(r["approx_senders"] - exact) <= 0.05 * exact and r["approx_senders"] <= r["n_messages"]


def test_mime_profile(spark, tables, archive, attached):
    def shape(part, depth=1):
        kids = part.get("parts") or []
        placed = [h["value"] for h in part.get("headers") or [] if h["name"].lower() == "content-disposition"]
        shown = bool(placed) and re.match(r"\s*inline\s*(;|$)", placed[0], re.I) is not None
        inline = int(bool(part.get("filename")) and shown and part["mimeType"].lower()[:6] == "image/")
        d, n, i = depth, 1, inline
        for k in kids:
            kd, kn, ki = shape(k, depth + 1)
            d, n, i = max(d, kd), n + kn, i + ki
        return d, n, i

    want = defaultdict(lambda: [0, 0, 0])
    for m in archive:
        d, n, i = shape(json.loads(m["payload"]))
        row = want[(d, len(attached[m["message_id"]]))]
        row[0] += 1
        row[1] = max(row[1], n)
        row[2] += i
    got = {(r["depth"], r["n_attachments"]): [r["n_messages"], r["max_parts"], r["n_inline_images"]] for r in jobs.mime_structure_profile(spark, tables).collect()}
    assert got == dict(want)


def test_size_quantiles_rank_error(spark, tables):
    from pyspark.sql import functions as F

    from maillake.functions import names

    ok = jobs._bodies(spark, tables, ["message_id"]).where(F.col("status") == "ok")
    sizes = defaultdict(list)
    for r in ok.select(names.extension_of(F.col("safe_name")).alias("ext"), "size").collect():
        sizes[r["ext"]].append(r["size"])
    for r in jobs.attachment_size_quantiles(spark, tables).collect():
        values = sorted(sizes[r["ext"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = bisect.bisect_left(values, r[col])
            hi = bisect.bisect_right(values, r[col])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r["ext"], col)


def test_missing_bodies(spark, tables, archive, attached):
    from maillake.sources.tables import read_table

    fetched = {(r["message_id"], r["attachment_id"]) for r in read_table(spark, tables, "attachment_blobs").collect()}
    want = set()
    for m in archive:
        for i, a in enumerate(attached[m["message_id"]]):
            if a["attachment_id"] and (m["message_id"], a["attachment_id"]) not in fetched:
                want.add((m["message_id"], i, a["attachment_id"]))
    got = {(r["message_id"], r["ordinal"], r["attachment_id"]) for r in jobs.missing_bodies_report(spark, tables).collect()}
    assert got == want


def test_top_senders_and_identical_content(spark, tables, archive, senders):
    import hashlib

    from pyspark.sql import functions as F

    ok = jobs._bodies(spark, tables, ["message_id", "mailbox", "internal_ms"]).where(F.col("status") == "ok")
    rows = [r.asDict() for r in ok.select("message_id", "mailbox", "internal_ms", "content").collect()]
    sender = {}
    for m in archive:
        sender[m["message_id"]] = _address(senders[m["message_id"]])
    totals = defaultdict(lambda: [0, 0])
    groups = defaultdict(dict)
    for r in rows:
        t = totals[(r["mailbox"], sender[r["message_id"]])]
        t[0] += len(r["content"])
        t[1] += 1
        if r["content"]:
            g = groups[bytes(r["content"])]
            g[r["message_id"]] = min(g.get(r["message_id"], r["internal_ms"]), r["internal_ms"])
    ranked = defaultdict(list)
    for (box, addr), (b, n) in totals.items():
        ranked[box].append((-b, addr, n))
    want = set()
    for box, items in ranked.items():
        for i, (nb, addr, n) in enumerate(sorted(items)[:10]):
            want.add((box, i + 1, addr, -nb, n))
    got = {(r["mailbox"], r["rank"], r["sender_address"], r["bytes"], r["n_attachments"]) for r in jobs.top_senders_by_attachment_bytes(spark, tables).collect()}
    assert got == want

    want = {}
    for content, by_msg in groups.items():
        if len(by_msg) >= 2:
            first = min(by_msg.items(), key=lambda kv: (kv[1], kv[0]))[0]
            want[hashlib.md5(content).hexdigest()] = (len(content), len(by_msg), first, sorted(by_msg))
    got = {r["content_md5"]: (r["size"], r["n_messages"], r["first_message_id"], r["message_ids"]) for r in jobs.identical_attachment_content(spark, tables).collect()}
    assert got == want


def test_encoded_header_audit(spark, odd_tables):
    rows = [tuple(r) for r in jobs.encoded_header_audit(spark, odd_tables).collect()]
    assert rows and len(set(rows)) == len(rows)
    for _, field, raw, text, problem in rows:
        assert field in ("subject", "from") or re.fullmatch(r"filename:\d+", field)
        _, found, unknown = decode_words(raw)
        assert found and problem == ("unknown_charset" if unknown else "replacement")
        assert unknown or "\ufffd" in text
