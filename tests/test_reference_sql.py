"""Jobs whose result SQL can state exactly, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from maillake import jobs

TABLES = ["mail_messages", "attachment_blobs", "stored_manifests", "export_specs", "export_runs", "mail_labels", "label_marks", "resolve_requests"]

CASES = [
    (jobs.filter_lookback, jobs.LOOKBACK_MESSAGES_SQL),
    (jobs.filter_date_range, jobs.UNTIL_MARCH_15_BERLIN_SQL),
    (jobs.run_history_summary, jobs.RUN_HISTORY_SQL),
    (jobs.capture_lag_report, jobs.CAPTURE_LAG_SQL),
    (jobs.label_coverage, jobs.LABEL_COVERAGE_SQL),
    (jobs.ledger_conflicts, jobs.LEDGER_CONFLICTS_SQL),
    (jobs.exclude_processed, jobs.NOT_PROCESSED_DAILY_SQL),
]


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = job(spark, folder)
    cols, want = _duck(folder, sql)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    assert got == want
