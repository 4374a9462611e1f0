"""Streaming jobs: several batches, restart from the checkpoint, replay without duplicates."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from maillake import jobs
from maillake.sources import tables as archive
from maillake.sources.tables import read_table


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    """Every file is larger than a batch of one byte, so that each is a batch of its own."""
    monkeypatch.setattr(archive, "BATCH_BYTES", 1)


def _stage(src_folder, dst, name, parts, order, only=None):
    """Split one table into ``parts`` files in ``order`` so a stream sees several batches;
    ``only`` writes just those parts (the others arrive later)."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet")).sort_by(order)
    step = max(1, -(-table.num_rows // parts))
    paths = []
    for i in range(parts):
        if only is not None and i not in only:
            continue
        chunk = table.slice(i * step, step)
        path = os.path.join(dst, f"{name}-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_stream_equals_batch_and_survives_restart(spark, small_tables, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    _stage(small_tables, str(src), "mail_messages", 3, "captured_at")
    state = str(tmp_path / "state")
    cols = ["message_id", "mailbox", "internal_ms", "received_at", "label_ids", "n_captures", "captured_at"]
    first = _rows(jobs.stream_ingest_messages(spark, str(src), state), cols)
    batch = _rows(jobs.ingest_message_archive(spark, small_tables, str(tmp_path / "batch")), cols)
    assert first == batch
    again = _rows(jobs.stream_ingest_messages(spark, str(src), state), cols)
    assert again == first


def test_feed_emits_each_path_once_across_restarts(spark, small_tables, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    _stage(small_tables, str(src), "stored_manifests", 4, "modified_at", only={0, 1})
    state = str(tmp_path / "state")
    partial = jobs.stream_resolve_deliveries(spark, str(src), state).count()
    _stage(small_tables, str(src), "stored_manifests", 4, "modified_at", only={2, 3})
    full = jobs.stream_resolve_deliveries(spark, str(src), state)
    cols = ["manifest_path", "file_pos", "path"]
    got = _rows(full, cols)
    want = _rows(jobs.expand_manifests(spark, small_tables), cols)
    assert got == want and partial <= len(got)
    assert len(set(got)) == len(got)


def test_ledger_stream_equals_batch(spark, small_tables, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    _stage(small_tables, str(src), "stored_manifests", 3, "modified_at")
    got = jobs.stream_manifest_ledger(spark, str(src), str(tmp_path / "state"))
    cols = ["manifest_path", "message_id", "run_id", "received_at", "local_day"]
    assert _rows(got, cols) == _rows(jobs.build_ledger(spark, small_tables), cols)


def test_stream_readiness_counts_equal_batch(spark, tables, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    _stage(tables, str(src), "mail_messages", 3, "captured_at")
    for name in ("export_specs", "stored_manifests"):
        pq.write_table(pq.read_table(os.path.join(tables, f"{name}.parquet")), str(src / f"{name}.parquet"))
    streamed = {r["export_id"]: r["n_pending"] for r in jobs.stream_readiness(spark, str(src), state_dir=str(tmp_path / "s")).collect()}
    batch = {r["export_id"]: r["n_pending"] for r in jobs.wait_for_new_work(spark, tables).collect() if r["n_pending"]}
    assert streamed == batch


def test_stream_match_counts_equal_batch(spark, tables, tmp_path):
    from pyspark.sql import functions as F

    from maillake.functions import localtime as lt
    from maillake.operators import search
    from maillake.operators import specs as sp
    from maillake.sources.archive import load_messages

    src = tmp_path / "landing"
    src.mkdir()
    _stage(tables, str(src), "mail_messages", 3, "captured_at")
    pq.write_table(pq.read_table(os.path.join(tables, "export_specs.parquet")), str(src / "export_specs.parquet"))
    streamed = _rows(jobs.stream_match_counts(spark, str(src), str(tmp_path / "s")), ["export_id", "dt", "n_messages", "n_attachments"])
    msgs = load_messages(spark, tables, ["mailbox", "payload", "label_ids"], readable=False)
    found = search.match_exports(msgs, sp.valid_exports(read_table(spark, tables, "export_specs")), None, use_window=False)
    batch = found.groupBy("export_id", lt.local_day(F.col("internal_ms"), F.col("timezone")).alias("dt")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum(F.size("matched")).cast("bigint").alias("n_attachments")
    )
    assert streamed == _rows(batch, ["export_id", "dt", "n_messages", "n_attachments"])


def test_stream_export_writes_once_across_restarts(spark, tables, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    for name in ("export_specs", "stored_manifests", "attachment_blobs", "mail_labels", "label_marks"):
        pq.write_table(pq.read_table(os.path.join(tables, f"{name}.parquet")), str(src / f"{name}.parquet"))
    _stage(tables, str(src), "mail_messages", 4, "captured_at", only={0, 1})
    state = str(tmp_path / "state")
    first = {r["message_id"]: r["first_run_id"] for r in jobs.stream_export(spark, str(src), state_dir=state).collect()}
    _stage(tables, str(src), "mail_messages", 4, "captured_at", only={2, 3})
    final = {r["message_id"]: r["first_run_id"] for r in jobs.stream_export(spark, str(src), state_dir=state).collect()}
    assert all(final[m] == run for m, run in first.items())
    batch = {r["message_id"] for r in jobs.export_to_object_store(spark, tables).collect() if r["decision"] == "DOWNLOAD_AND_DELIVER"}
    assert set(final) == batch


def test_a_replay_rewrites_nothing(spark, tables, tmp_path):
    def run(state):
        found = jobs.stream_export(spark, tables, store_root=str(tmp_path / "store"), state_dir=str(tmp_path / state))
        return _rows(found, ["message_id", "first_run_id"])

    first = run("one")
    times = {p: p.stat().st_mtime_ns for p in (tmp_path / "store").rglob("*") if p.is_file()}
    assert run("two") == first and first  # without the first checkpoint, every batch is run again
    assert times == {p: p.stat().st_mtime_ns for p in (tmp_path / "store").rglob("*") if p.is_file()}


def test_a_running_stream_takes_up_new_input(spark, small_tables, tmp_path):
    import time

    from maillake.sources.tables import read_stream
    from maillake.streaming import ingest

    src = tmp_path / "landing"
    src.mkdir()
    _stage(small_tables, str(src), "mail_messages", 2, "captured_at", only={0})
    query = ingest.ingest_stream(read_stream(spark, str(src), "mail_messages"), str(tmp_path / "s"), every="1 second")
    try:
        query.processAllAvailable()
        before = ingest.merged_captures(spark, str(tmp_path / "s")).count()
        _stage(small_tables, str(src), "mail_messages", 2, "captured_at", only={1})
        want = read_table(spark, small_tables, "mail_messages").select("message_id").distinct().count()
        for _ in range(60):
            if (now := ingest.merged_captures(spark, str(tmp_path / "s")).count()) == want:
                break
            time.sleep(0.5)
        assert before < now == want and query.isActive
    finally:
        query.stop()


def _batches(spark, src, state):
    jobs.stream_match_counts(spark, str(src), str(state))
    return len(os.listdir(state / "_checkpoint" / "commits")) // 2  # each with its checksum file


def test_a_batch_takes_up_files_by_their_size(spark, small_tables, tmp_path, monkeypatch):
    src = tmp_path / "landing"
    src.mkdir()
    _stage(small_tables, str(src), "mail_messages", 3, "captured_at")
    pq.write_table(pq.read_table(os.path.join(small_tables, "export_specs.parquet")), str(src / "export_specs.parquet"))
    assert _batches(spark, src, tmp_path / "small") == 3
    monkeypatch.undo()
    assert _batches(spark, src, tmp_path / "large") == 1
