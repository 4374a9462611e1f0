"""Physical plans: per-message work adds no shuffle, exports are broadcast, windows are pruned
before parsing."""

from __future__ import annotations

import os
import re

import pytest

from maillake import jobs


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (\w+\([^)]*\))", plan)


def test_walk_and_naming_add_no_shuffle(spark, tables, capsys):
    for job in (jobs.extract_attachments, jobs.resolve_name_collisions, jobs.message_envelopes):
        plan = _plan(job(spark, tables), capsys)
        shuffles = _exchanges(plan)
        assert len(shuffles) == 1 and shuffles[0].startswith("hashpartitioning(message_id"), (job.__name__, shuffles)


def test_routing_broadcasts_exports(spark, tables, capsys):
    plan = _plan(jobs.route_exports(spark, tables), capsys)
    assert "BroadcastHashJoin" in plan
    message_shuffles = [s for s in _exchanges(plan) if "message_id" in s]
    assert len(message_shuffles) == 1


def test_single_export_window_filters_before_parsing(spark, tables, capsys):
    plan = _plan(jobs.decide_delivery(spark, tables), capsys)
    # The window bound is a literal comparison applied right after the per-message reduction.
    assert re.search(r"Filter .*>= 17760\d+", plan)


@pytest.fixture(scope="module")
def ingested(spark, tables, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("ingested"))
    jobs.ingest_message_archive(spark, tables, out)
    return next(f"{out}/{name}" for name in os.listdir(out) if name.startswith("messages-"))


def test_windows_of_the_ingested_table_read_only_their_days(spark, tables, ingested, capsys):
    plan = _plan(jobs.plan_delivery(spark, tables, ingested=ingested), capsys)
    assert re.search(r"PartitionFilters: \[[^\]]*receive_day#\d+ >= 2026-04-12", plan)
    assert not [s for s in _exchanges(plan) if s.startswith("hashpartitioning(message_id")]


def test_runs_over_the_ingested_table_equal_those_over_captures(spark, tables, ingested):
    for job in (jobs.route_exports, jobs.plan_delivery, jobs.export_to_object_store, jobs.export_all_due_runs):
        want, got = ({tuple(r) for r in job(spark, tables, **o).collect()} for o in ({}, {"ingested": ingested}))
        assert want == got and want, job.__name__


def test_size_and_content_reports_move_no_body_text(spark, tables, capsys):
    for job in (jobs.attachment_type_volume, jobs.attachment_size_quantiles, jobs.identical_attachment_content,
                jobs.top_senders_by_attachment_bytes, jobs.size_reconciliation):
        plan = _plan(job(spark, tables), capsys)
        assert "first(size" in plan and "first(data" not in plan, job.__name__
