"""Ready-to-run jobs over a folder of archive tables.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds one ``<name>.parquet`` per table
(``mail_messages``, ``attachment_blobs``, ``stored_manifests``, ``export_specs``,
``export_runs``, ``mail_labels``, ``label_marks``, ``resolve_requests``). Keyword options
default to the standard daily run: reference instant 2026-04-20 06:00 UTC, run id
``daily__2026-04-20T06:00:00Z``, export ``ap_invoices_daily``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillake.functions import keys, names
from maillake.functions import manifest_json as mj
from maillake.functions import localtime as lt
from maillake.functions.names import MANIFEST_NAME
from maillake.operators import attachments as att
from maillake.operators import labels as lb
from maillake.operators import ledger as lg
from maillake.operators import reports as rp
from maillake.operators import resolve as rs
from maillake.operators import search
from maillake.operators import specs as sp
from maillake.plans import delivery as dv
from maillake.plans import export as ex
from maillake.plans import history as hs
from maillake.plans import outcomes as oc
from maillake.plans import readiness as rd
from maillake.plans import repair as rpr
from maillake.session import checkpoint_root, new_folder, scratch_dir, ship_package
from maillake.sources.archive import ingest_message_archive as ingest_archive
from maillake.sources.archive import (
    classify_captures,
    latest_captures,
    load_ingested,
    load_messages,
    load_messages_between,
    write_messages_table,
)
from maillake.sources import listing as ls
from maillake.sources.store import Store, scan_manifests
from maillake.sources.tables import read_stream, read_table, with_appended
from maillake.streaming import exports as st_exports
from maillake.streaming import ingest as st_ingest
from maillake.streaming import ledger as st_ledger


def _ms(instant: dt.datetime) -> int:
    return int(instant.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


#: Reference instant of the standard daily run.
REFERENCE = dt.datetime(2026, 4, 20, 6, 0)
REFERENCE_MS = _ms(REFERENCE)
#: Run id of the standard daily run, the same for every attempt.
DAILY_RUN_ID = "daily__2026-04-20T06:00:00Z"
#: Export of the standard single-export jobs.
DAILY_EXPORT = "ap_invoices_daily"

STANDARD_RUN = dv.Run(DAILY_RUN_ID, REFERENCE_MS)


def _ready(spark: SparkSession) -> None:
    ship_package(spark)


def _specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_specs")


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_manifests")


# --- selection ---------------------------------------------------------------------------


def filter_lookback(
    spark: SparkSession,
    tables_dir: str,
    reference_ms: int = REFERENCE_MS,
    tz: str = "Europe/Moscow",
    days: int = 7,
) -> DataFrame:
    """Messages received since local midnight ``days`` before the reference day."""
    _ready(spark)
    msgs = load_messages(spark, tables_dir, ["internal_date"], readable=False)
    return search.filter_lookback(msgs, reference_ms, tz, days).select("message_id", "internal_ms")


def filter_date_range(
    spark: SparkSession,
    tables_dir: str,
    tz: str = "Europe/Berlin",
    date_from: dt.date | None = None,
    date_to: dt.date | None = dt.date(2026, 3, 15),
) -> DataFrame:
    """Messages received on whole local days of an inclusive, possibly one-sided range."""
    _ready(spark)
    msgs = load_messages(spark, tables_dir, ["internal_date"], readable=False)
    kept = search.filter_date_range(msgs, tz, date_from, date_to)
    return kept.select(
        "message_id", "internal_ms", lt.local_day(F.col("internal_ms"), F.lit(tz)).alias("local_day")
    )


def stamp_local_time(spark: SparkSession, tables_dir: str, tz: str = "Europe/Moscow") -> DataFrame:
    """Partition day and ISO receive time with numeric offset of every message in one zone."""
    _ready(spark)
    msgs = load_messages(spark, tables_dir, ["internal_date"], readable=False)
    zone = F.lit(tz)
    return msgs.select(
        "message_id",
        "internal_ms",
        lt.local_day(F.col("internal_ms"), zone).alias("dt"),
        lt.iso_local(F.col("internal_ms"), zone).alias("iso"),
    )


def extract_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attachments of every readable message in walk order."""
    _ready(spark)
    return att.extract_attachments(load_messages(spark, tables_dir, ["payload"]))


def message_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded subject and sender of every readable message."""
    _ready(spark)
    msgs = att.with_envelope(load_messages(spark, tables_dir, ["mailbox", "payload"]))
    return msgs.select("message_id", "mailbox", "internal_ms", "subject", "sender")


def select_attachments(
    spark: SparkSession, tables_dir: str, pattern: str | None = r"\.(xlsx|csv)$"
) -> DataFrame:
    """Attachments whose original filename matches ``pattern``."""
    _ready(spark)
    return att.select_attachments(load_messages(spark, tables_dir, ["payload"]), pattern)


def sanitize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe name of every attachment."""
    _ready(spark)
    return att.sanitize_names(load_messages(spark, tables_dir, ["payload"]))


def resolve_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique name of every attachment within its message."""
    _ready(spark)
    return att.resolve_name_collisions(load_messages(spark, tables_dir, ["payload"]))


def validate_export_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports that must be rejected, with the first failed check."""
    _ready(spark)
    return sp.validate_export_specs(_specs(spark, tables_dir))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.valid_exports(_specs(spark, tables_dir))


MESSAGE_FIELDS = ["mailbox", "payload", "label_ids", "captured_at"]


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_messages(spark, tables_dir, MESSAGE_FIELDS, readable=False)


def _windowed(
    spark: SparkSession,
    tables_dir: str,
    exports: DataFrame,
    reference: int | str | None,
    ingested: str | None = None,
) -> DataFrame:
    """Latest captures of the messages inside the union of the exports' windows; payloads of
    other messages are never shuffled. ``ingested`` is a messages table written by
    ``ingest_message_archive`` to read instead of the raw captures: only the window's days are read."""
    lo, hi = sp.union_window(exports, reference)
    if ingested:
        return load_ingested(spark, ingested, lo, hi)
    if lo is None and hi is None:
        return _messages(spark, tables_dir)
    return load_messages_between(spark, tables_dir, MESSAGE_FIELDS, lo, hi)


def search_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that pass each valid export's search terms, with no window."""
    _ready(spark)
    return search.search_messages(_messages(spark, tables_dir), _valid(spark, tables_dir))


def route_exports(
    spark: SparkSession, tables_dir: str, reference_ms: int = REFERENCE_MS, ingested: str | None = None
) -> DataFrame:
    """Every matched attachment of every valid export, in one pass."""
    _ready(spark)
    valid = _valid(spark, tables_dir)
    messages = _windowed(spark, tables_dir, valid, reference_ms, ingested)
    return search.route_exports(messages, valid, reference_ms)


def audit_unmatched(spark: SparkSession, tables_dir: str, reference_ms: int = REFERENCE_MS) -> DataFrame:
    """Messages that passed an export's search but matched none of its pattern."""
    _ready(spark)
    valid = _valid(spark, tables_dir).where(F.col("attachment_pattern").isNotNull())
    return search.audit_unmatched(_windowed(spark, tables_dir, valid, reference_ms), valid, reference_ms)


def near_miss_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attachments that exports lose only because of how their filenames are written."""
    _ready(spark)
    return search.near_miss_attachments(_messages(spark, tables_dir), _valid(spark, tables_dir))


# --- ledger ------------------------------------------------------------------------------


def validate_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrupt stored manifests with the first rule each breaks."""
    _ready(spark)
    return lg.validate_manifests(_stored(spark, tables_dir))


def build_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ledger of every valid stored manifest, written to ``out_dir`` (a fresh folder by default)
    beside a table of the corrupt ones with their reason; returns the ledger."""
    _ready(spark)
    out = out_dir or scratch_dir(spark, "ledger")
    ledger, corrupt = lg.build_ledger(_stored(spark, tables_dir))
    root = keys.manifest_folder_root(F.col("manifest_path"))
    table = new_folder(out, "ledger")
    ledger.withColumn("dest_root", root).select(*lg.LEDGER_COLUMNS).write.mode("errorifexists").parquet(table)
    corrupt.write.mode("errorifexists").parquet(new_folder(out, "corrupt"))
    return spark.read.parquet(table)


def expand_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full path of every file of every valid stored manifest."""
    _ready(spark)
    return lg.expand_manifests(lg.ledger_of(_stored(spark, tables_dir)))


# --- one run -----------------------------------------------------------------------------


def _export(spark: SparkSession, tables_dir: str, export_id: str) -> DataFrame:
    return sp.one_export(_specs(spark, tables_dir), export_id)


def _decided(
    spark: SparkSession,
    tables_dir: str,
    export_id: str,
    run: dv.Run,
    overwrite: bool | None = None,
    ingested: str | None = None,
) -> DataFrame:
    export, row = sp.export_and_row(_specs(spark, tables_dir), export_id)
    if overwrite is None:
        overwrite = bool(row["overwrite"])
    cands = dv.candidates(_windowed(spark, tables_dir, export, run.reference_ms, ingested), export, run)
    return dv.decisions(cands, _stored(spark, tables_dir), run, overwrite)


def decide_delivery(
    spark: SparkSession, tables_dir: str, export_id: str = DAILY_EXPORT, run: dv.Run = STANDARD_RUN
) -> DataFrame:
    """Decision of every matched message of one run against the stored ledger."""
    _ready(spark)
    decided = _decided(spark, tables_dir, export_id, run)
    return decided.select("message_id", "dt", "manifest_uri", "decision", "stored_run_id")


def plan_delivery(
    spark: SparkSession,
    tables_dir: str,
    export_id: str = DAILY_EXPORT,
    run: dv.Run = STANDARD_RUN,
    ingested: str | None = None,
) -> DataFrame:
    """Dry run: every attachment one run must deliver and where, oldest message first, without writing."""
    _ready(spark)
    decided = _decided(spark, tables_dir, export_id, run, ingested=ingested)
    files = dv.planned_files(decided, keep=["internal_ms"])
    files = files.orderBy("internal_ms", "message_id", "ordinal")
    return files.select("message_id", "ordinal", "decision", "name", "safe_name", "path")


def plan_layout(
    spark: SparkSession, tables_dir: str, export_id: str = DAILY_EXPORT, run: dv.Run = STANDARD_RUN
) -> DataFrame:
    """Key and location of every file and manifest of one export's matches."""
    _ready(spark)
    export = _export(spark, tables_dir, export_id)
    cands = dv.candidates(_windowed(spark, tables_dir, export, run.reference_ms), export, run)
    return dv.layout(cands).drop("export_id")


def run_report(
    spark: SparkSession, tables_dir: str, export_id: str = DAILY_EXPORT, run: dv.Run = STANDARD_RUN
) -> DataFrame:
    """A line per candidate message of one run, and the TOTAL of downloaded files."""
    _ready(spark)
    started = ex.with_run(_export(spark, tables_dir, export_id), run)
    report = dv.run_report(_decided(spark, tables_dir, export_id, run), started)
    return report.select("message_id", "decision", "subject_line", "n_files")


# --- bodies and archive analytics ---------------------------------------------------------


def _blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "attachment_blobs")


def ingest_message_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean messages table (one row per message, parsed) and quarantine, written to
    ``out_dir`` (a fresh folder under the checkpoint folder by default); returns the table."""
    _ready(spark)
    out = out_dir or scratch_dir(spark, "messages")
    accepted, quarantine = ingest_archive(read_table(spark, tables_dir, "mail_messages"))
    table = new_folder(out, "messages")
    write_messages_table(accepted, table)
    quarantine.write.mode("errorifexists").parquet(new_folder(out, "quarantine"))
    return spark.read.parquet(table).select(
        "message_id", "mailbox", "internal_ms", "received_at", "label_ids", "n_captures", "captured_at"
    )


def ingest_attachment_bodies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decoded bodies, one row per (message_id, attachment_id), with bad or conflicting groups
    quarantined; both tables are written to ``out_dir``; returns the bodies table."""
    _ready(spark)
    out = out_dir or scratch_dir(spark, "bodies")
    good, bad = att.decoded_bodies(_blobs(spark, tables_dir))
    table = new_folder(out, "bodies")
    good.write.mode("errorifexists").parquet(table)
    bad.write.mode("errorifexists").parquet(new_folder(out, "quarantine"))
    return spark.read.parquet(table)


def _all_attachments(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    msgs = load_messages(spark, tables_dir, ["mailbox", "payload"])
    return rp.all_named_attachments(msgs, keep)


def _bodies(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    items = _all_attachments(spark, tables_dir, keep)
    return att.attach_bodies(items, _blobs(spark, tables_dir))


def attach_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attachment joined to its body, decoded and measured, with a status."""
    _ready(spark)
    return _bodies(spark, tables_dir, ["message_id"]).select(
        "message_id", "ordinal", "content", "size", "status"
    )


def attachment_type_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily attachment counts and decoded bytes per extension."""
    _ready(spark)
    return rp.attachment_type_volume(_bodies(spark, tables_dir, ["message_id", "internal_ms"]))


def _ok_bodies(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    rows = _bodies(spark, tables_dir, keep).where(F.col("status") == "ok")
    return rows.withColumn("ext", names.extension_of(F.col("safe_name")))


def attachment_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate size percentiles of decoded attachments per extension."""
    _ready(spark)
    return rp.attachment_size_quantiles(_ok_bodies(spark, tables_dir, ["message_id"]))


def identical_attachment_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attachment contents that recur across messages."""
    _ready(spark)
    return rp.identical_attachment_content(_ok_bodies(spark, tables_dir, ["message_id", "internal_ms"]))


def _enveloped(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = load_messages(spark, tables_dir, ["mailbox", "payload"])
    return att.with_attachments(att.with_envelope(msgs))


def sender_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and messages with attachments per sender address and day."""
    _ready(spark)
    return rp.sender_volume_daily(_enveloped(spark, tables_dir))


def approx_distinct_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct senders per mailbox and day."""
    _ready(spark)
    return rp.approx_distinct_senders(_enveloped(spark, tables_dir))


def top_senders_by_attachment_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten senders per mailbox with the most decoded attachment bytes."""
    _ready(spark)
    msgs = att.with_envelope(load_messages(spark, tables_dir, ["mailbox", "payload"]))
    msgs = msgs.withColumn("sender_address", att.sender_address(F.col("sender")))
    items = rp.all_named_attachments(msgs, ["message_id", "mailbox", "sender_address"])
    ok = att.attach_bodies(items, _blobs(spark, tables_dir)).where(F.col("status") == "ok")
    return rp.top_senders_by_attachment_bytes(ok)


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages carrying each label id in each mailbox."""
    _ready(spark)
    msgs = latest_captures(read_table(spark, tables_dir, "mail_messages"), ["mailbox", "label_ids"])
    return rp.label_coverage(msgs, read_table(spark, tables_dir, "mail_labels"))


def capture_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late captures arrive, per receive day."""
    _ready(spark)
    msgs = load_messages(spark, tables_dir, ["internal_date"], readable=False)
    return rp.capture_lag_report(msgs)


def run_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: runs by outcome, retried runs and last successful reference instant."""
    _ready(spark)
    return rp.run_history_summary(read_table(spark, tables_dir, "export_runs"))


def mime_structure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per MIME tree depth and attachment count."""
    _ready(spark)
    msgs = att.with_attachments(load_messages(spark, tables_dir, ["payload"]))
    return rp.mime_structure_profile(msgs)


def missing_bodies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attachments that name a body by id that was never fetched."""
    _ready(spark)
    msgs = att.with_attachments(load_messages(spark, tables_dir, ["mailbox", "payload"]))
    items = att.explode_items(msgs, "attachments", ["message_id", "mailbox"])
    return rp.missing_bodies_report(items, _blobs(spark, tables_dir))


def encoded_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers and filenames whose encoded words use an unknown charset or decode badly."""
    _ready(spark)
    msgs = att.with_attachments(load_messages(spark, tables_dir, ["payload"]))
    return rp.encoded_header_audit(msgs)


# --- labels ------------------------------------------------------------------------------


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_labels")


def _marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "label_marks")


def exclude_processed(spark: SparkSession, tables_dir: str, label_name: str = "etl/processed/daily") -> DataFrame:
    """Messages that do not yet carry the processed label of their mailbox."""
    _ready(spark)
    msgs = latest_captures(read_table(spark, tables_dir, "mail_messages"), ["mailbox", "label_ids"])
    kept = lb.exclude_processed(msgs, _labels(spark, tables_dir), _marks(spark, tables_dir), label_name)
    return kept.select("message_id", "mailbox")


def processed_label_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed label id of every valid export that marks mail, or that it must be created."""
    _ready(spark)
    return lb.processed_label_ids(_valid(spark, tables_dir), _labels(spark, tables_dir))


def mark_processed(
    spark: SparkSession,
    tables_dir: str,
    export_id: str = DAILY_EXPORT,
    run: dv.Run = STANDARD_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Marks one run adds: every matched message (skipped ones included) without the label.
    New marks and any new label are appended to tables in ``out_dir``; what earlier runs appended
    there counts, so a second run adds and returns nothing."""
    _ready(spark)
    export = _export(spark, tables_dir, export_id)
    label_name = export.select(sp.processed_label_name(F.col("label_suffix")).alias("n")).first()["n"]
    cands = dv.candidates(_windowed(spark, tables_dir, export, run.reference_ms), export, run).select(
        "message_id", "mailbox", "label_ids"
    )
    out = out_dir or scratch_dir(spark, "labels")
    marks, created = lb.mark_processed(
        cands,
        with_appended(_labels(spark, tables_dir), f"{out}/mail_labels"),
        with_appended(_marks(spark, tables_dir), f"{out}/label_marks"),
        label_name,
        run.run_id,
    )
    checkpoint_root(spark)
    marks = marks.select("message_id", "mailbox", "label_id", "run_id").checkpoint()
    created.write.mode("append").parquet(f"{out}/mail_labels")
    marks.withColumn("marked_at", F.lit(REFERENCE).cast("timestamp")).write.mode("append").parquet(
        f"{out}/label_marks"
    )
    return marks


# --- readiness and ledger lookups ----------------------------------------------------------


def _object_store_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(spark, tables_dir).where(keys.is_s3(F.col("destination")))


def wait_for_match(spark: SparkSession, tables_dir: str, run: dv.Run = STANDARD_RUN) -> DataFrame:
    """Per valid export: is there a match in its window, and how many."""
    _ready(spark)
    valid = _valid(spark, tables_dir)
    return rd.wait_for_match(_windowed(spark, tables_dir, valid, run.reference_ms), valid, _labels(spark, tables_dir), run)


def wait_for_new_work(spark: SparkSession, tables_dir: str, run: dv.Run = STANDARD_RUN) -> DataFrame:
    """Per object-store export: is there a match no other run has stored."""
    _ready(spark)
    valid = _valid(spark, tables_dir)
    return rd.wait_for_new_work(_windowed(spark, tables_dir, valid, run.reference_ms), valid, _stored(spark, tables_dir), run)


def export_readiness(spark: SparkSession, tables_dir: str, run: dv.Run = STANDARD_RUN) -> DataFrame:
    """Match and new-work readiness of every valid export at once."""
    _ready(spark)
    valid = _valid(spark, tables_dir)
    return rd.export_readiness(
        _windowed(spark, tables_dir, valid, run.reference_ms), valid, _labels(spark, tables_dir), _stored(spark, tables_dir), run
    )


def pending_messages(
    spark: SparkSession, tables_dir: str, export_id: str = DAILY_EXPORT, run: dv.Run = STANDARD_RUN
) -> DataFrame:
    """Matches of one run that are still work: no manifest stored by another run."""
    _ready(spark)
    export = _export(spark, tables_dir, export_id)
    cands = dv.candidates(_windowed(spark, tables_dir, export, run.reference_ms), export, run)
    return rd.pending(cands, _stored(spark, tables_dir), run).select("message_id", "manifest_uri", "error")


def load_ledger(spark: SparkSession, tables_dir: str, run: dv.Run = STANDARD_RUN) -> DataFrame:
    """Stored manifest of each candidate of every valid object-store export, if any."""
    _ready(spark)
    targets = _object_store_valid(spark, tables_dir)
    cands = dv.candidates(_windowed(spark, tables_dir, targets, run.reference_ms), targets, run)
    found = lg.lookup_manifests(cands.select("export_id", "message_id", "manifest_uri"), _stored(spark, tables_dir))
    found = found.where(F.col("content").isNotNull())
    return found.select(
        "export_id",
        "message_id",
        F.col("manifest_uri").alias("manifest_path"),
        F.col("reason").isNull().alias("valid"),
        F.col("stored.run_id").alias("run_id"),
    )


def key_length_violations(spark: SparkSession, tables_dir: str, run: dv.Run = STANDARD_RUN) -> DataFrame:
    """Files any valid object-store export would fail to store: keys over 1,024 bytes."""
    _ready(spark)
    targets = _object_store_valid(spark, tables_dir)
    cands = dv.candidates(_windowed(spark, tables_dir, targets, run.reference_ms), targets, run)
    laid = dv.layout(cands).where(F.col("too_long") & (F.col("name") != F.lit(MANIFEST_NAME)))
    return laid.select("export_id", "message_id", "name", "key_bytes")


# --- ledger analytics and resolve ------------------------------------------------------------


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.ledger_of(_stored(spark, tables_dir))


def ledger_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stored in one destination under more than one day folder."""
    _ready(spark)
    return lg.ledger_conflicts(_stored(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered into more than one destination."""
    _ready(spark)
    return lg.duplicate_deliveries(_ledger(spark, tables_dir))


def deliveries_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, files and bytes each past run delivered per destination."""
    _ready(spark)
    return lg.deliveries_by_run(_ledger(spark, tables_dir))


def orphan_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifests whose message is not archived or whose folder disagrees with its id."""
    _ready(spark)
    ids = read_table(spark, tables_dir, "mail_messages").select("message_id")
    return lg.orphan_manifests(_ledger(spark, tables_dir), ids)


def latest_manifest_per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths of each message's newest valid manifest."""
    _ready(spark)
    return rs.latest_manifest_per_message(_ledger(spark, tables_dir))


def _report_undated(ledger: DataFrame, out_dir: str | None) -> DataFrame:
    """The ledger, after writing its manifests that can't be ordered in time to a report table."""
    out = out_dir or scratch_dir(ledger.sparkSession, "resolve")
    rs.undated_manifests(ledger).write.mode("errorifexists").parquet(new_folder(out, "undated"))
    return ledger


def resolve_all(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every attachment path of the ledger, oldest message first, with a global seq. Manifests
    without a usable date are listed in a table ``undated`` in ``out_dir`` instead."""
    _ready(spark)
    return rs.resolve_all(_report_undated(_ledger(spark, tables_dir), out_dir))


def resolve_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attachment paths of the newest message of the whole ledger. Manifests without a usable date
    are listed in a table ``undated`` in ``out_dir``."""
    _ready(spark)
    return rs.resolve_latest(_report_undated(_ledger(spark, tables_dir), out_dir))


def resolve_attachments_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resolve request's manifests as one ordered path list."""
    _ready(spark)
    paths, _failed = rs.resolve_requests_all(read_table(spark, tables_dir, "resolve_requests"), _stored(spark, tables_dir))
    return paths


def resolve_attachments_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resolve request's newest message's paths."""
    _ready(spark)
    paths, _failed = rs.resolve_requests_latest(read_table(spark, tables_dir, "resolve_requests"), _stored(spark, tables_dir))
    return paths


def redeliver_run(
    spark: SparkSession,
    tables_dir: str,
    destination: str = "s3://mail-lake-a/exports/ap/invoices",
    run_id: str = DAILY_RUN_ID,
) -> DataFrame:
    """A finished run's delivery list rebuilt from what it stored."""
    _ready(spark)
    root = keys.normalized_destination(F.lit(destination))
    return rs.redeliver_run(_ledger(spark, tables_dir), root, run_id)


# --- exports that write ----------------------------------------------------------------------


def _store(spark: SparkSession, store_root: str | Store | None) -> Store:
    """A rehearsal folder (a new one for None), or the ``Store`` given: ``Store()`` is the real one."""
    if isinstance(store_root, Store):
        return store_root
    return Store(store_root if store_root is not None else scratch_dir(spark, "store"))


def _run_one(
    spark: SparkSession,
    tables_dir: str,
    export_id: str,
    run: dv.Run,
    store_root: str | Store | None,
    out_dir: str | None,
    commit: bool = True,
    ingested: str | None = None,
) -> ex.ExportResult:
    runs = ex.with_run(_export(spark, tables_dir, export_id), run)
    return ex.run_exports(
        _windowed(spark, tables_dir, runs, "reference_ms", ingested),
        runs,
        _stored(spark, tables_dir),
        _blobs(spark, tables_dir),
        _labels(spark, tables_dir),
        _marks(spark, tables_dir),
        _store(spark, store_root),
        out_dir or scratch_dir(spark, "run"),
        commit=commit,
    )


def export_to_object_store(
    spark: SparkSession,
    tables_dir: str,
    export_id: str = DAILY_EXPORT,
    run: dv.Run = STANDARD_RUN,
    store_root: str | Store | None = None,
    out_dir: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """One retry-safe export run; returns the delivered manifest locations.

    ``store_root`` redirects every destination under one folder (a fresh folder under the
    checkpoint folder by default); pass the same root again to resume a failed attempt.
    ``Store()`` instead of a folder writes to the real destinations. ``ingested`` names a messages
    table of ``ingest_message_archive`` to read instead of the raw captures.
    """
    _ready(spark)
    result = _run_one(spark, tables_dir, export_id, run, store_root, out_dir, ingested=ingested)
    return result.delivered.select("message_id", "decision", "manifest_uri")


#: Backfill run of March for the invoices export.
BACKFILL_EXPORT = "ap_backfill_march"
BACKFILL_RUN = dv.Run("backfill__2026-04-02", _ms(dt.datetime(2026, 4, 2)))


def export_backfill_overwrite(
    spark: SparkSession,
    tables_dir: str,
    export_id: str = BACKFILL_EXPORT,
    run: dv.Run = BACKFILL_RUN,
    store_root: str | Store | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill: re-export every match of the export's local date range, rewriting files and
    manifests whatever is stored."""
    _ready(spark)
    result = _run_one(spark, tables_dir, export_id, run, store_root, out_dir)
    return result.delivered.select(
        "message_id",
        F.col("dt").alias("local_day"),
        "manifest_uri",
        F.size("matched").alias("n_files"),
    )


def export_to_local_folder(
    spark: SparkSession,
    tables_dir: str,
    export_id: str = "claims_local",
    run: dv.Run = STANDARD_RUN,
    store_root: str | Store | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Stateless export to a shared folder; one row per delivered file."""
    _ready(spark)
    result = _run_one(spark, tables_dir, export_id, run, store_root, out_dir)
    files = att.explode_items(result.delivered, "named", ["message_id", "destination", "dt"])
    return files.select(
        "message_id",
        F.col("matched_pos").alias("seq"),
        keys.message_key(F.col("destination"), F.col("dt"), F.col("message_id"), F.col("unique_name")).alias("path"),
    )


def export_all_due_runs(
    spark: SparkSession,
    tables_dir: str,
    run: dv.Run = STANDARD_RUN,
    store_root: str | Store | None = None,
    out_dir: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Every valid export for one reference instant in one scan; exports that fail (corrupt
    manifest, missing body) are left out without stopping the others. They, misconfigured exports
    and all that share a destination are listed with their reason in the table ``rejected`` beside
    the run report."""
    _ready(spark)
    runs = ex.with_run(sp.valid_exports(_specs(spark, tables_dir), exclusive=True), run)
    out = out_dir or scratch_dir(spark, "run")
    result = ex.run_exports(
        _windowed(spark, tables_dir, runs, "reference_ms", ingested),
        runs,
        _stored(spark, tables_dir),
        _blobs(spark, tables_dir),
        _labels(spark, tables_dir),
        _marks(spark, tables_dir),
        _store(spark, store_root),
        out,
        fail_fast=False,
    )
    rejected = sp.validate_export_specs(_specs(spark, tables_dir), exclusive=True).unionByName(result.failed)
    rejected.withColumn("run_id", F.lit(run.run_id)).write.mode("append").parquet(f"{out}/rejected")
    return result.delivered.select("export_id", "message_id", "decision", "manifest_uri")


def deliver_attachment_paths(
    spark: SparkSession,
    tables_dir: str,
    run: dv.Run = STANDARD_RUN,
    store_root: str | Store | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The daily chain: every valid export that doesn't overwrite stores its new work, then each
    consumer gets one ordered list of attachment paths, read from the delivered manifests.

    Earlier deliveries are looked up in the store alone. Exports that fail are listed with their
    reason in the table ``rejected`` beside the run report."""
    _ready(spark)
    runs = ex.with_run(_valid(spark, tables_dir).where("NOT overwrite"), run)
    out = out_dir or scratch_dir(spark, "run")
    paths, failed = ex.deliver_paths(
        _windowed(spark, tables_dir, runs, "reference_ms"),
        runs,
        _blobs(spark, tables_dir),
        _labels(spark, tables_dir),
        _marks(spark, tables_dir),
        _store(spark, store_root),
        out,
    )
    failed.withColumn("run_id", F.lit(run.run_id)).write.mode("append").parquet(f"{out}/rejected")
    return paths


def _judged_run(spark: SparkSession, tables_dir: str, run: dv.Run) -> tuple[DataFrame, DataFrame]:
    """The exports that a run of all exports accepts, and its decisions, without writing anything."""
    running = sp.valid_exports(_specs(spark, tables_dir), exclusive=True)
    cands = dv.candidates(_windowed(spark, tables_dir, running, run.reference_ms), running, run)
    checkpoint_root(spark)
    return running, ex.decide_all(cands, _stored(spark, tables_dir), _labels(spark, tables_dir)).checkpoint()


def export_run_failures(spark: SparkSession, tables_dir: str, run: dv.Run = STANDARD_RUN) -> DataFrame:
    """Exports that a run of all exports leaves out, with the first message that stopped each."""
    _ready(spark)
    _running, decided = _judged_run(spark, tables_dir, run)
    return oc.run_failures(decided, _blobs(spark, tables_dir))


def export_run_totals(spark: SparkSession, tables_dir: str, run: dv.Run = STANDARD_RUN) -> DataFrame:
    """Outcome and totals of every configured export in a run of all exports."""
    _ready(spark)
    running, decided = _judged_run(spark, tables_dir, run)
    return oc.run_totals(_specs(spark, tables_dir), running, decided, _blobs(spark, tables_dir))


#: Run id under which repaired manifests are stored.
REPAIR_RUN_ID = "repair__2026-04-20"


def repair_corrupt_manifests(
    spark: SparkSession, tables_dir: str, run_id: str = REPAIR_RUN_ID, store_root: str | Store | None = None
) -> DataFrame:
    """Export the messages behind corrupt stored manifests again; one row per corrupt manifest."""
    _ready(spark)
    return rpr.repair_manifests(
        _stored(spark, tables_dir),
        _valid(spark, tables_dir),
        read_table(spark, tables_dir, "mail_messages"),
        _blobs(spark, tables_dir),
        _store(spark, store_root),
        run_id,
    )


def rerun_failed_attempts(
    spark: SparkSession,
    tables_dir: str,
    store_root: str | Store | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Re-run every export run whose last attempt failed or is still running, under its own run
    id and reference instant, in one pass; returns what each run delivered."""
    _ready(spark)
    outcomes = rp.run_outcomes(read_table(spark, tables_dir, "export_runs"))
    unfinished = outcomes.where(F.col("outcome").isin("failed", "running")).select(
        "export_id", "run_id", F.unix_millis("data_interval_end").alias("reference_ms")
    )
    specs = sp.with_problems(_specs(spark, tables_dir)).where(F.col("own_problem").isNull())
    specs = specs.drop("problem", "own_problem", "normalized_destination")
    runs = specs.join(unfinished, "export_id")
    result = ex.run_exports(
        _windowed(spark, tables_dir, runs, "reference_ms"),
        runs,
        _stored(spark, tables_dir),
        _blobs(spark, tables_dir),
        _labels(spark, tables_dir),
        _marks(spark, tables_dir),
        _store(spark, store_root),
        out_dir or scratch_dir(spark, "run"),
        fail_fast=False,
    )
    return result.delivered.select("export_id", "run_id", "message_id", "decision", "manifest_uri")


def write_attachments(
    spark: SparkSession,
    tables_dir: str,
    export_id: str = DAILY_EXPORT,
    run: dv.Run = STANDARD_RUN,
    store_root: str | Store | None = None,
) -> DataFrame:
    """Write the new files of one run (no manifests); one row per file read back."""
    _ready(spark)
    result = _run_one(spark, tables_dir, export_id, run, store_root, None, commit=False)
    return result.written.select("message_id", "ordinal", "uri", "size", "md5")


def build_manifests(
    spark: SparkSession, tables_dir: str, export_id: str = DAILY_EXPORT, run: dv.Run = STANDARD_RUN
) -> DataFrame:
    """Manifest JSON of every message one run downloads, without writing anything."""
    _ready(spark)
    decided = _decided(spark, tables_dir, export_id, run).where(F.col("decision") == lg.DOWNLOAD)
    files = att.attach_bodies(dv.planned_files(decided), _blobs(spark, tables_dir))
    bad = files.where(F.col("status") != "ok").select("message_id", "name", "status").first()
    if bad:
        raise ex.ExportFailed(f"no manifest without its files: {bad['message_id']} {bad['name']}: {bad['status']}")
    files = files.select(
        "export_id",
        "run_id",
        "message_id",
        "ordinal",
        "name",
        "size",
        F.when(keys.is_s3(F.col("path")), keys.s3_rest(F.col("path"))).otherwise(F.col("path")).alias("key"),
    )
    docs = dv.manifest_documents(files, decided)
    return docs.select("message_id", "manifest_uri", "content")


def commit_manifests(
    spark: SparkSession,
    tables_dir: str,
    export_id: str = DAILY_EXPORT,
    run: dv.Run = STANDARD_RUN,
    store_root: str | Store | None = None,
) -> DataFrame:
    """Run one export and read back every manifest it committed."""
    _ready(spark)
    store = _store(spark, store_root)
    result = _run_one(spark, tables_dir, export_id, run, store, None)
    back = scan_manifests(result.manifests.select(F.col("uri").alias("manifest_path")), store)
    typed = back.withColumn("m", mj.parse_manifest(F.col("content")))
    return typed.select(
        F.col("m.message_id").alias("message_id"),
        F.col("manifest_path").alias("manifest_uri"),
        F.col("m.run_id").alias("run_id"),
        F.size("m.files").alias("n_files"),
    )


def scan_destinations(
    spark: SparkSession,
    tables_dir: str,
    store_root: str | Store | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Find and read the manifests in all export destinations. The table is written as
    ``stored_manifests.parquet`` in a fresh folder of ``out_dir``, where ledger jobs can read it."""
    _ready(spark)
    found = ls.scan_destinations(_specs(spark, tables_dir), _store(spark, store_root))
    table = f"{new_folder(out_dir or scratch_dir(spark, 'scan'), 'tables')}/stored_manifests.parquet"
    found.write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


# --- streaming ---------------------------------------------------------------------------------


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table's files in the folder, read as a stream (new ``<name>*.parquet`` files are new
    input)."""
    return read_stream(spark, f"{tables_dir.rstrip('/')}/{name}*.parquet", name)


def stream_ingest_messages(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest captures as they arrive into the messages table; returns the table now."""
    _ready(spark)
    state = state_dir or scratch_dir(spark, "ingest-stream")
    st_ingest.ingest_stream(_stream(spark, tables_dir, "mail_messages"), state)
    accepted, quarantine = classify_captures(st_ingest.merged_captures(spark, state))
    quarantine.write.mode("errorifexists").parquet(new_folder(state, "quarantine"))
    return accepted.drop("doc", "first_captured_at")


def stream_manifest_ledger(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep the typed ledger current as manifests appear; returns the ledger now."""
    _ready(spark)
    state = state_dir or scratch_dir(spark, "ledger-stream")
    st_ledger.ledger_stream(_stream(spark, tables_dir, "stored_manifests"), state)
    ledger, corrupt = st_ledger.ledger_view(spark, state)
    corrupt.write.mode("errorifexists").parquet(new_folder(state, "corrupt"))
    return ledger.select("manifest_path", "message_id", "run_id", "received_at", "local_day", "files")


def stream_resolve_deliveries(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Emit every newly committed manifest's attachment paths once, in arrival order."""
    _ready(spark)
    state = state_dir or scratch_dir(spark, "feed-stream")
    st_ledger.feed_stream(_stream(spark, tables_dir, "stored_manifests"), state)
    return st_ledger.feed_view(spark, state)


def stream_match_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running matched-attachment counts per export and local day as captures arrive."""
    _ready(spark)
    state = state_dir or scratch_dir(spark, "counts-stream")
    st_exports.match_count_stream(_stream(spark, tables_dir, "mail_messages"), _valid(spark, tables_dir), state)
    return st_exports.match_count_view(spark, state)


def stream_readiness(
    spark: SparkSession, tables_dir: str, run: dv.Run = STANDARD_RUN, state_dir: str | None = None
) -> DataFrame:
    """When each object-store export first has new work, as captures arrive."""
    _ready(spark)
    state = state_dir or scratch_dir(spark, "ready-stream")
    captures = _stream(spark, tables_dir, "mail_messages")
    st_exports.readiness_stream(captures, _valid(spark, tables_dir), run, state)
    return st_exports.readiness_view(spark, state, _stored(spark, tables_dir), run)


def stream_export(
    spark: SparkSession,
    tables_dir: str,
    export_id: str = DAILY_EXPORT,
    reference_ms: int = REFERENCE_MS,
    stream_name: str = "stream_export",
    store_root: str | Store | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Continuous export of one export's new work; returns each written message with the
    batch run that wrote it."""
    _ready(spark)
    state = state_dir or scratch_dir(spark, "export-stream")
    store = _store(spark, store_root if store_root is not None else f"{state}/store")
    export = _export(spark, tables_dir, export_id)
    st_exports.export_stream(
        _stream(spark, tables_dir, "mail_messages"),
        export,
        reference_ms,
        stream_name,
        _stored(spark, tables_dir),
        _blobs(spark, tables_dir),
        _labels(spark, tables_dir),
        _marks(spark, tables_dir),
        store,
        state,
    )
    return st_exports.delivered_by_stream(export, store, stream_name).select(
        "message_id", F.col("run_id").alias("first_run_id")
    )


def stream_export_all(
    spark: SparkSession,
    tables_dir: str,
    stream_name: str = "stream_export_all",
    store_root: str | Store | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Deliver mail to every object-store export that wants it as captures arrive, in windows that move
    on with them; returns each delivery with the time of the capture that it was taken from."""
    _ready(spark)
    state = state_dir or scratch_dir(spark, "all-exports-stream")
    store = _store(spark, store_root if store_root is not None else f"{state}/store")
    targets = rd.object_store_exports(_valid(spark, tables_dir))
    st_exports.export_all_stream(
        _stream(spark, tables_dir, "mail_messages"),
        targets,
        stream_name,
        _stored(spark, tables_dir),
        _blobs(spark, tables_dir),
        store,
        state,
    )
    return st_exports.delivered_by_stream(targets, store, stream_name).select(
        "export_id",
        "message_id",
        F.timestamp_micros(F.col("batch").cast("bigint")).alias("captured_at"),
        "manifest_uri",
    )


# --- history ---------------------------------------------------------------------------------


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per backfill export and local day, what a date-range overwrite run would rewrite."""
    _ready(spark)
    backfills = _valid(spark, tables_dir).where(F.col("overwrite"))
    return hs.backfill_plan(_windowed(spark, tables_dir, backfills, 0), backfills)


def missed_by_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched mail captured too late for every successful daily run's lookback window."""
    _ready(spark)
    return hs.missed_by_lookback(
        load_messages(spark, tables_dir, ["mailbox", "payload", "label_ids", "captured_at"], readable=False),
        _valid(spark, tables_dir),
        read_table(spark, tables_dir, "export_runs"),
    )


def lost_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail that a successful run should have stored but that has no valid manifest."""
    _ready(spark)
    targets = rd.object_store_exports(_valid(spark, tables_dir))
    return hs.lost_deliveries(
        _messages(spark, tables_dir), _stored(spark, tables_dir), targets, read_table(spark, tables_dir, "export_runs")
    )


def size_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest file sizes that disagree with the archived bodies, or have no archived body."""
    _ready(spark)
    ledger = _ledger(spark, tables_dir)
    files = rs.files_of(ledger, ["manifest_path", "message_id"])
    ok = _bodies(spark, tables_dir, ["message_id"]).where(F.col("status") == "ok")
    return lg.size_reconciliation(files, ok)


# --- reference SQL ---------------------------------------------------------------------------
# DuckDB statements over the tables (registered as views under their names) that state what
# some jobs return with their default options; tests compare the jobs with them.

#: Messages received since 2026-04-13 00:00 Moscow time (2026-04-12 21:00 UTC).
LOOKBACK_MESSAGES_SQL = """
SELECT message_id, CAST(internal_date AS BIGINT) AS internal_ms
FROM (SELECT message_id, arg_max(internal_date, captured_at) AS internal_date
      FROM mail_messages GROUP BY message_id)
WHERE regexp_matches(internal_date, '^[+-]?[0-9]+$')
  AND CAST(internal_date AS BIGINT) >= 1776027600000
"""

#: Messages received before 2026-03-16 00:00 Berlin time (2026-03-15 23:00 UTC), with the
#: Berlin receive day.
UNTIL_MARCH_15_BERLIN_SQL = """
SELECT message_id, internal_ms,
       CAST(make_timestamp((internal_ms + 3600000) * 1000) AS DATE) AS local_day
FROM (SELECT message_id, CAST(arg_max(internal_date, captured_at) AS BIGINT) AS internal_ms
      FROM mail_messages GROUP BY message_id
      HAVING regexp_matches(arg_max(internal_date, captured_at), '^[+-]?[0-9]+$'))
WHERE internal_ms < 1773615600000
"""

#: Per export: runs by the state of their highest attempt, retried runs, last success.
RUN_HISTORY_SQL = """
WITH runs AS (
  SELECT export_id, run_id, arg_max(state, attempt) AS outcome, count(*) AS n_attempts,
         max(data_interval_end) AS data_interval_end
  FROM export_runs GROUP BY export_id, run_id)
SELECT export_id, count(*) AS n_runs,
       count(*) FILTER (WHERE outcome = 'success') AS n_success,
       count(*) FILTER (WHERE outcome = 'failed') AS n_failed,
       count(*) FILTER (WHERE outcome = 'running') AS n_running,
       count(*) FILTER (WHERE n_attempts > 1) AS n_retried,
       max(data_interval_end) FILTER (WHERE outcome = 'success') AT TIME ZONE 'UTC' AS last_success_end
FROM runs GROUP BY export_id
"""

#: Per UTC receive day: how late first captures arrive.
CAPTURE_LAG_SQL = """
WITH m AS (
  SELECT message_id, min(captured_at) AS first_captured_at,
         arg_max(internal_date, captured_at) AS internal_date
  FROM mail_messages GROUP BY message_id),
l AS (
  SELECT CAST(make_timestamp(CAST(internal_date AS BIGINT) * 1000) AS DATE) AS day,
         epoch_ms(first_captured_at) - CAST(internal_date AS BIGINT) AS lag_ms
  FROM m WHERE regexp_matches(internal_date, '^[+-]?[0-9]+$'))
SELECT day, count(*) AS n_messages,
       count(*) FILTER (WHERE lag_ms > 3600000) AS over_1h,
       count(*) FILTER (WHERE lag_ms > 86400000) AS over_1d,
       count(*) FILTER (WHERE lag_ms > 604800000) AS over_7d,
       CAST(floor(max(lag_ms) / 1000) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY day
"""

#: Messages per (mailbox, label id) on their latest capture, with the mailbox's label name.
LABEL_COVERAGE_SQL = """
WITH m AS (
  SELECT message_id, arg_max(mailbox, captured_at) AS mailbox,
         arg_max(label_ids, captured_at) AS label_ids
  FROM mail_messages GROUP BY message_id),
e AS (
  SELECT message_id, mailbox, UNNEST(list_distinct(label_ids)) AS label_id FROM m
  WHERE label_ids IS NOT NULL
  UNION ALL
  SELECT message_id, mailbox, NULL AS label_id FROM m WHERE label_ids IS NULL),
c AS (SELECT mailbox, label_id, count(*) AS n_messages FROM e GROUP BY mailbox, label_id),
n AS (SELECT mailbox, label_id, min(name) AS name FROM mail_labels GROUP BY mailbox, label_id)
SELECT c.mailbox, c.label_id, n.name, c.n_messages
FROM c LEFT JOIN n ON c.mailbox = n.mailbox AND c.label_id = n.label_id
"""

#: Messages stored in one destination under more than one day folder.
LEDGER_CONFLICTS_SQL = """
WITH p AS (
  SELECT regexp_extract(manifest_path, '^(.*)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/_manifest\\.json$', 1) AS root,
         try_cast(regexp_extract(manifest_path, '^(.*)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/_manifest\\.json$', 2) AS DATE) AS day,
         regexp_extract(manifest_path, '^(.*)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/_manifest\\.json$', 3) AS message_id
  FROM stored_manifests
  WHERE regexp_matches(manifest_path, '^(.*)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/_manifest\\.json$')),
r AS (
  SELECT CASE WHEN starts_with(root, 's3://')
              THEN 's3://' || array_to_string(list_filter(string_split(substr(root, 6), '/'), lambda x: x <> ''), '/')
              ELSE '/' || array_to_string(list_filter(string_split(root, '/'), lambda x: x <> ''), '/') END AS dest_root,
         message_id, day
  FROM p WHERE day IS NOT NULL)
SELECT dest_root, message_id, list_sort(list_distinct(list(day))) AS days, count(*) AS n_manifests
FROM r GROUP BY dest_root, message_id HAVING count(DISTINCT day) > 1
"""

#: Messages (latest capture) that do not carry their mailbox's etl/processed/daily label.
NOT_PROCESSED_DAILY_SQL = """
WITH m AS (
  SELECT message_id, arg_max(mailbox, captured_at) AS mailbox,
         arg_max(label_ids, captured_at) AS label_ids
  FROM mail_messages GROUP BY message_id),
l AS (SELECT mailbox, min(label_id) AS label_id FROM mail_labels
      WHERE name = 'etl/processed/daily' GROUP BY mailbox)
SELECT m.message_id, m.mailbox
FROM m LEFT JOIN l ON m.mailbox = l.mailbox
WHERE l.label_id IS NULL
   OR (NOT coalesce(list_contains(m.label_ids, l.label_id), false)
       AND NOT EXISTS (SELECT 1 FROM label_marks k
                       WHERE k.message_id = m.message_id AND k.label_id = l.label_id))
"""


# --- audits of rejected input -------------------------------------------------------------------


def resolve_request_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve requests that yield nothing, with the reason of their first bad manifest
    (``missing``, a corruption code or ``bad_internal_date``) and its input position."""
    _ready(spark)
    _paths, failed = rs.resolve_requests_all(read_table(spark, tables_dir, "resolve_requests"), _stored(spark, tables_dir))
    return failed.select("request_id", "reason", "first_bad_pos")


def quarantined_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose latest capture ingestion rejects (null or unreadable payload, or an
    instant that is not a decimal integer), with the reason."""
    _ready(spark)
    _accepted, quarantine = ingest_archive(read_table(spark, tables_dir, "mail_messages"))
    return quarantine
