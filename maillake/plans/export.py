"""Retry-safe export runs: decide, write files, commit manifests, mark, report.

One engine runs any number of (export, run) pairs in one pass over the archive. Each pair is an
export spec row plus ``run_id`` and ``reference_ms``; one export with one run is the common case,
every export for one instant is a daily schedule, and failed attempts are their own runs.

The delivery guarantee: a run delivers exactly the messages stored by that run, including those
stored by a failed attempt of it, and none stored by another run. The steps keep it:

1. candidates are decided against the manifests found at their locations (the store first, then
   the given ledger snapshot); the decisions are checkpointed, so a later recomputation can never
   turn a fresh download into a redelivery;
2. a corrupt candidate manifest, a missing body or a key over 1,024 bytes fails its export before any write;
3. files are written, replacing what is there; the written set is checkpointed;
4. a manifest is written only for a message all of whose files were written, so a crash never
   leaves a manifest without its files, and a message with files but no manifest is simply
   rewritten by the retry;
5. of several rows that would write one message to one place, each decides as if the rows before it
   (by reference instant, then run id) had finished, so one pass equals running them in turn;
6. processed labels are added after the manifests, and a per-message report is written.

Folder destinations are stateless: no ledger is read, every match is rewritten and redelivered,
and a processed label (when marking) is the only dedup.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maillake.functions import keys
from maillake.functions.manifest_json import MANIFEST_SCHEMA
from maillake.operators import attachments as att
from maillake.operators import labels as lb
from maillake.operators import ledger as lg
from maillake.operators import resolve as rs
from maillake.operators import specs as sp
from maillake.plans import delivery as dv
from maillake.session import checkpoint_root
from maillake.sources.store import Store, read_objects, scan_manifests, write_objects
from maillake.sources.tables import STORED_MANIFESTS, with_appended

log = logging.getLogger(__name__)

#: A delivered message is identified by its export, its run and its id.
RUN_KEY = ["export_id", "run_id", "message_id"]


class ExportFailed(RuntimeError):
    """A run that must stop before writing: corrupt manifests, missing bodies or over-long keys."""


@dataclass
class ExportResult:
    """What an export pass produced. ``delivered`` has one row per (export, run, message)
    delivered; ``failed`` lists exports stopped before writing, with the reason."""

    delivered: DataFrame
    written: DataFrame
    manifests: DataFrame
    marks: DataFrame
    report: DataFrame
    failed: DataFrame


def with_run(exports: DataFrame, run: dv.Run) -> DataFrame:
    """Export rows with the run's id and reference instant attached."""
    return exports.withColumn("run_id", F.lit(run.run_id)).withColumn(
        "reference_ms", F.lit(run.reference_ms).cast("bigint")
    )


def _stateless() -> F.Column:
    return ~keys.is_s3(F.col("destination"))


def current_manifests(cands: DataFrame, stored: DataFrame, store: Store) -> DataFrame:
    """Manifests at the candidates' locations: what the store holds now (written by earlier
    attempts), else the given ledger snapshot. Only candidates' locations are read."""
    wanted = cands.where(~_stateless() & ~F.col("overwrite")).select(
        F.col("manifest_uri").alias("manifest_path")
    )
    live = read_objects(wanted, store)
    snapshot = stored.select("manifest_path", "content").join(
        wanted.distinct(), "manifest_path", "left_semi"
    )
    older = snapshot.join(live.select("manifest_path"), "manifest_path", "left_anti")
    return live.unionByName(older)


def decide_all(cands: DataFrame, manifests: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Decisions of every (export, run, candidate). Folder exports never read a ledger; those
    that mark mail drop messages already carrying their processed label."""
    looked = lg.lookup_manifests(cands, manifests)
    decided = looked.withColumn(
        "decision",
        F.when(_stateless(), F.lit(lg.DOWNLOAD)).otherwise(lg.decide(F.col("run_id"), F.col("overwrite"))),
    ).withColumn("stored_run_id", F.col("stored.run_id"))
    if labels is not None:
        labelled = lb.with_processed_label(decided, labels)
        carries = F.coalesce(
            _stateless()
            & F.col("mark_processed")
            & F.array_contains(F.col("label_ids"), F.col("label_id")),
            F.lit(False),
        )
        decided = labelled.where(~carries).drop("label_name", "label_id")
    return decided.drop("content")


def in_turn(decided: DataFrame) -> DataFrame:
    """Decisions as if the rows of one manifest location ran one after the other.

    A row that finds the location taken by an earlier one redelivers under the same run id and
    skips under another; an overwriting row takes it anew. Adds ``replaced``: whether a later row
    writes the location again, so that only the last one needs to write. Folder exports keep no
    ledger and stay as they are.
    """
    turn = Window.partitionBy("manifest_uri").orderBy("reference_ms", "run_id", "export_id")
    earlier = turn.rowsBetween(Window.unboundedPreceding, -1)
    later = turn.rowsBetween(1, Window.unboundedFollowing)
    fresh = ~_stateless() & (F.col("decision") == F.lit(lg.DOWNLOAD))
    overwrites = F.coalesce(F.col("overwrite"), F.lit(False))
    own_files = F.transform(
        "named",
        lambda a: F.struct(
            a["filename"].alias("name"),
            F.lit(None).cast("bigint").alias("size"),
            keys.message_key(
                F.col("destination"), F.col("dt"), F.col("message_id"), a["unique_name"]
            ).alias("path"),
        ),
    )
    manifest = F.struct(
        F.col("source"),
        F.col("message_id"),
        F.col("iso").alias("internal_date"),
        F.col("subject"),
        F.col("sender").alias("from"),
        F.col("run_id"),
        own_files.alias("files"),
    ).cast(MANIFEST_SCHEMA)
    rows = decided.withColumn("_takes", fresh & (overwrites | (F.count_if(fresh).over(earlier) == 0)))
    rows = rows.withColumn(
        "_holder", F.last(F.when(F.col("_takes"), manifest), ignorenulls=True).over(earlier)
    ).withColumn("replaced", F.coalesce(F.count_if(F.col("_takes")).over(later) > 0, F.lit(False)) & F.col("_takes"))
    found = ~_stateless() & ~overwrites & F.col("_holder").isNotNull()
    again = F.when(F.col("_holder.run_id") == F.col("run_id"), F.lit(lg.DELIVER_ONLY)).otherwise(F.lit(lg.SKIP))
    return (
        rows.withColumn("decision", F.when(found, again).otherwise(F.col("decision")))
        .withColumn("stored", F.when(found, F.col("_holder")).otherwise(F.col("stored")))
        .withColumn("stored_run_id", F.col("stored.run_id"))
        .drop("_takes", "_holder")
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def write_files(files: DataFrame, blobs: DataFrame, store: Store, keep: Sequence[str] = ()) -> DataFrame:
    """Write planned files with their bodies, replacing what is there; one row per file read back, with
    the ``keep`` columns. All bodies must be usable."""
    objects = att.attach_bodies(files, blobs).select(
        *keep, *RUN_KEY, "ordinal", "name", F.col("path").alias("uri"), "content"
    )
    return _checkpoint(write_objects(objects, store))


def commit_messages(
    written: DataFrame, messages: DataFrame, store: Store, key: Sequence[str] = tuple(RUN_KEY)
) -> DataFrame:
    """Write the manifest of every message all of whose matched attachments are among the ``written``
    files. ``key`` names the columns that tell deliveries apart."""
    files = written.select(
        *dict.fromkeys([*key, *RUN_KEY]),
        "ordinal",
        "name",
        "size",
        F.when(keys.is_s3(F.col("uri")), keys.s3_rest(F.col("uri"))).otherwise(F.col("uri")).alias("key"),
    )
    counts = files.groupBy(*key).agg(F.count(F.lit(1)).alias("n_written"))
    complete = messages.join(counts, list(key)).where(F.col("n_written") == F.size("matched"))
    docs = dv.manifest_documents(files, complete, key)
    objects = docs.select(*RUN_KEY, F.col("manifest_uri").alias("uri"), F.encode("content", "UTF-8").alias("content"))
    return _checkpoint(write_objects(objects, store))


def run_exports(
    messages: DataFrame,
    runs: DataFrame,
    stored: DataFrame,
    blobs: DataFrame,
    labels: DataFrame,
    marks: DataFrame,
    store: Store,
    out_dir: str,
    fail_fast: bool = True,
    commit: bool = True,
) -> ExportResult:
    """Run every (export, run) row of ``runs`` (export spec columns plus ``run_id`` and
    ``reference_ms``).

    With ``fail_fast`` a failing export raises ``ExportFailed`` before anything is written;
    otherwise failing exports are left out and listed in ``failed`` while the others proceed.
    Marks and new labels are appended under ``out_dir``, as is the run report. Without
    ``commit`` the pass stops after writing files (no manifests, labels or report).
    """
    # Candidates are the expensive part (archive scan, MIME walk, naming); compute them once.
    cands = _checkpoint(dv.candidates(messages, runs, None))
    manifests = current_manifests(cands, stored, store)
    decided = _checkpoint(decide_all(cands, manifests, labels))

    fresh = decided.where(F.col("decision") == F.lit(lg.DOWNLOAD))
    files = dv.planned_files(fresh)
    bodies = att.attach_bodies(files, att.wanted_blobs(files, blobs))
    bad_bodies = bodies.where(F.col("status") != F.lit("ok")).select(
        "export_id", F.concat(F.lit("body_"), F.col("status")).alias("reason")
    )
    corrupt = decided.where(F.col("decision") == F.lit(lg.ERROR)).select(
        "export_id", F.lit("corrupt_manifest").alias("reason")
    )
    long_keys = dv.layout(fresh.where(~_stateless())).where("too_long").select(
        "export_id", F.lit("key_too_long").alias("reason")
    )
    # One row per failing export at most: a list bounded by the number of exports.
    failed_rows = (
        corrupt.unionByName(bad_bodies).unionByName(long_keys).groupBy("export_id").agg(F.min("reason").alias("reason")).collect()
    )
    if failed_rows and fail_fast:
        raise ExportFailed(
            "export stopped before writing: "
            + ", ".join(f"{r['export_id']}: {r['reason']}" for r in failed_rows[:20])
        )
    spark = decided.sparkSession
    failed = spark.createDataFrame(
        [(r["export_id"], r["reason"]) for r in failed_rows], "export_id string, reason string"
    )
    stopped = [r["export_id"] for r in failed_rows]
    ok_decided = decided.where(~F.col("export_id").isin(stopped)) if stopped else decided
    # Failing exports are out by now, so no row waits for one that never writes.
    ok_decided = _checkpoint(in_turn(ok_decided))
    writing = ok_decided.where((F.col("decision") == F.lit(lg.DOWNLOAD)) & ~F.col("replaced"))
    new_files = dv.planned_files(writing)

    written = write_files(new_files, att.wanted_blobs(new_files, blobs), store)
    delivered = ok_decided.where(F.col("decision") != F.lit(lg.SKIP))
    if not commit:
        empty = written.limit(0)
        return ExportResult(delivered, written, empty, empty, empty, failed)

    committed = commit_messages(written, writing, store)

    marking = ok_decided.where(F.col("mark_processed"))
    new_marks, new_labels = _marks_for(
        marking,
        with_appended(labels, f"{out_dir}/mail_labels"),
        with_appended(marks, f"{out_dir}/label_marks"),
    )
    new_labels.write.mode("append").parquet(f"{out_dir}/mail_labels")
    new_marks.write.mode("append").parquet(f"{out_dir}/label_marks")

    started = runs.select("export_id", "run_id")
    report = dv.run_report(ok_decided, started.join(failed, "export_id", "left_anti"))
    report.write.mode("append").parquet(f"{out_dir}/report")
    for row in report.where(F.col("decision") == "TOTAL").collect():
        log.info("export %s run %s: %s files downloaded", row["export_id"], row["run_id"], row["n_files"])

    return ExportResult(delivered, written, committed, new_marks, report, failed)


def deliver_paths(
    messages: DataFrame,
    runs: DataFrame,
    blobs: DataFrame,
    labels: DataFrame,
    marks: DataFrame,
    store: Store,
    out_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Run every export, read the manifests it delivered back from the store, and list their files.

    Returns ``(paths, failed)``: one ordered list per export for its consumer, and the exports
    without one, with the reason. What the store holds is the only ledger, so a second run under
    the same run id lists the same files of object-store exports.
    """
    no_ledger = messages.sparkSession.createDataFrame([], STORED_MANIFESTS)
    result = run_exports(messages, runs, no_ledger, blobs, labels, marks, store, out_dir, fail_fast=False)
    locations = result.delivered.select(F.col("manifest_uri").alias("manifest_path")).distinct()
    paths, unlisted = rs.delivered_paths(result.delivered, _checkpoint(scan_manifests(locations, store)))
    return paths, result.failed.unionByName(unlisted)


def _marks_for(marking: DataFrame, labels: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New marks and labels for every (export, run) that marks mail, computed per label name."""
    named = marking.withColumn("label_name", sp.processed_label_name(F.col("label_suffix")))
    existing = labels.select("mailbox", "name", "label_id").groupBy("mailbox", "name").agg(
        F.min("label_id").alias("label_id")
    )
    wanted = named.select("mailbox", F.col("label_name").alias("name")).distinct()
    missing = wanted.join(existing, ["mailbox", "name"], "left_anti")
    created = lb.next_label_ids(labels, missing).select(
        "label_id", "mailbox", "name", F.lit("user").alias("label_type")
    )
    ids = existing.unionByName(created.select("mailbox", "name", "label_id"))
    with_id = named.join(
        ids.withColumnRenamed("name", "label_name").withColumnRenamed("label_id", "processed_label_id"),
        ["mailbox", "label_name"],
    )
    carrying = lb.carrying_label(with_id, marks, "processed_label_id")
    new_marks = (
        with_id.join(carrying, ["message_id", "processed_label_id"], "left_anti")
        .select(
            "message_id",
            "mailbox",
            F.col("processed_label_id").alias("label_id"),
            "run_id",
            "reference_ms",
        )
        .distinct()
        .withColumn("marked_at", F.timestamp_millis("reference_ms"))
        .drop("reference_ms")
    )
    return new_marks, created
