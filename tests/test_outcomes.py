"""What runs leave out, lose and total up, repairs and the all-exports stream, on made-up mail."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from archive_rows import at, body, capture, frames, manifest, manifest_at

from maillake import jobs
from maillake.plans import delivery as dv
from maillake.plans import export as ex
from maillake.sources.archive import latest_captures, with_instant
from maillake.sources.tables import MAIL_LABELS
from maillake.spec import ExportSpec, specs_frame

LAKE = "s3://lake"
PDF = {"mailbox": "box", "attachment_pattern": r"\.pdf$", "timezone": "UTC"}


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def run(spark):
    """Decisions of a run over six exports, and the bodies."""
    specs = specs_frame(spark, [
        ExportSpec("good", "s", destination=f"{LAKE}/good", **PDF),
        ExportSpec("corrupt", "s", destination=f"{LAKE}/corrupt", **PDF),
        ExportSpec("again", "s", destination=f"{LAKE}/corrupt2", overwrite=True, **PDF),
        ExportSpec("bodies", "s", destination=f"{LAKE}/bodies", **{**PDF, "mailbox": "other"}),
        ExportSpec("long", "s", destination=f"{LAKE}/{'x' * 1000}", **{**PDF, "mailbox": "third"}),
        ExportSpec("quiet", "s", destination=f"{LAKE}/quiet", **{**PDF, "mailbox": "nobody"}),
    ])
    captures, blobs, stored = frames(
        spark,
        [capture("m1", at(18), at(18), ["a.pdf", "b.txt"]), capture("m2", at(17), at(18), ["c.pdf", "d.pdf"]),
         capture("m3", at(16), at(18), ["e.pdf"]), capture("n1", at(18), at(18), ["f.pdf", "g.pdf"], "other"),
         capture("n2", at(17), at(18), ["h.pdf"], "other"), capture("n3", at(16), at(18), ["i.pdf"], "other"),
         capture("l1", at(16), at(18), ["j.pdf"], "third")],
        [body("m1", "a.pdf"), body("m2", "c.pdf"), body("m2", "d.pdf"), body("m3", "e.pdf"), body("n3", "i.pdf"),
         body("n1", "f.pdf"), body("n2", "h.pdf"), body("n2", "h.pdf", "changed"), body("l1", "j.pdf")],
        [manifest(manifest_at(f"{LAKE}/good", 16, "m3")), manifest(manifest_at(f"{LAKE}/good", 18, "m1"), "now"),
         manifest(manifest_at(f"{LAKE}/corrupt", 18, "m1"), content=b"{"),
         manifest(manifest_at(f"{LAKE}/corrupt", 17, "m2"), content=b""),
         manifest(manifest_at(f"{LAKE}/corrupt2", 17, "m2"), content=b"")],
    )
    now = dv.Run("now", int(at(20).timestamp() * 1000))
    cands = dv.candidates(with_instant(latest_captures(captures)), specs, now)
    labels = spark.createDataFrame([], MAIL_LABELS)
    return specs, ex.decide_all(cands, stored, labels).cache(), blobs


def test_totals_agree_with_the_run_itself(spark, tables):
    totals = {r["export_id"]: r for r in jobs.export_run_totals(spark, tables).collect()}
    delivered = jobs.export_all_due_runs(spark, tables).groupBy("export_id").count().collect()
    assert {r["export_id"]: r["count"] for r in delivered} == {
        e: n for e, r in totals.items() if (n := r["messages_downloaded"] + r["messages_redelivered"])}
    failed = {r["export_id"] for r in jobs.export_run_failures(spark, tables).collect()}
    assert failed == {e for e, r in totals.items() if r["outcome"] == "failed"}
    assert not failed & {r["export_id"] for r in delivered}


def test_stream_of_all_exports_does_not_depend_on_batches(spark, tables, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    for name in ("export_specs", "stored_manifests", "attachment_blobs"):
        pq.write_table(pq.read_table(os.path.join(tables, f"{name}.parquet")), str(src / f"{name}.parquet"))
    captures = pq.read_table(os.path.join(tables, "mail_messages.parquet")).sort_by("captured_at")
    half = captures.num_rows // 2
    pq.write_table(captures.slice(0, half), str(src / "mail_messages-0.parquet"))
    state = str(tmp_path / "state")
    first = rows(jobs.stream_export_all(spark, str(src), state_dir=state))
    pq.write_table(captures.slice(half), str(src / "mail_messages-1.parquet"))
    whole = rows(jobs.stream_export_all(spark, str(src), state_dir=state))
    assert first < whole == rows(jobs.stream_export_all(spark, tables))
