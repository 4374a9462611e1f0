"""Laws that tie jobs together on the archive tables."""

from __future__ import annotations

from maillake import jobs
from maillake.operators import ledger as lg


def test_pending_equals_not_skipped(spark, tables):
    decided = {r["message_id"]: r["decision"] for r in jobs.decide_delivery(spark, tables).collect()}
    pending = {r["message_id"]: r["error"] for r in jobs.pending_messages(spark, tables).collect()}
    assert set(pending) == {m for m, d in decided.items() if d != lg.SKIP}
    assert {m for m, e in pending.items() if e} == {m for m, d in decided.items() if d == lg.ERROR}


def test_readiness_agrees(spark, tables):
    match = {r["export_id"]: r["ready"] for r in jobs.wait_for_match(spark, tables).collect()}
    work = {r["export_id"]: r["ready"] for r in jobs.wait_for_new_work(spark, tables).collect()}
    both = {r["export_id"]: (r["has_match"], r["has_work"]) for r in jobs.export_readiness(spark, tables).collect()}
    assert {k: v[0] for k, v in both.items()} == match
    for export_id, ready in work.items():
        assert both[export_id][1] == ready


def test_plan_and_report_agree(spark, tables):
    plan = jobs.plan_delivery(spark, tables).collect()
    report = {r["message_id"]: (r["decision"], r["n_files"]) for r in jobs.run_report(spark, tables).collect()}
    per_message = {}
    for r in plan:
        per_message[r["message_id"]] = per_message.get(r["message_id"], 0) + 1
    for mid, n in per_message.items():
        decision, n_files = report[mid]
        assert decision != lg.SKIP and n_files == n
    total = report[None][1]
    assert total == sum(n for (d, n) in [report[m] for m in per_message] if d == lg.DOWNLOAD)
