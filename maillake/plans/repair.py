"""Exporting the messages behind corrupt stored manifests again.

A corrupt manifest stops every run that meets it. Its location still says which message it was for and
in which destination, and so which export wrote it; that export's settings say what to store. Files are
replaced first and the manifest last, so an interrupted repair leaves a corrupt manifest corrupt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillake.functions import keys
from maillake.functions import localtime as lt
from maillake.functions import mime
from maillake.operators import attachments as att
from maillake.operators import ledger as lg
from maillake.plans import export as ex
from maillake.session import checkpoint_root
from maillake.sources.archive import latest_captures, with_instant
from maillake.sources.store import Store

def owned_manifests(corrupt: DataFrame, exports: DataFrame) -> DataFrame:
    """Each corrupt manifest with the message that its path names and the export whose destination it
    lies in (nulls if there is none); of a regular export and its backfill, the regular one."""
    roots = exports.groupBy(keys.normalized_destination(F.col("destination")).alias("dest_root")).agg(
        F.min_by(F.struct(*exports.columns), "overwrite").alias("owner")
    )
    path = F.col("manifest_path")
    placed = corrupt.select(
        "manifest_path",
        keys.manifest_dest_root(path).alias("dest_root"),
        keys.manifest_folder_id(path).alias("message_id"),
    )
    return placed.join(roots, "dest_root", "left").select("manifest_path", "message_id", "owner.*")


def with_archived_message(manifests: DataFrame, captures: DataFrame) -> DataFrame:
    """Add the latest capture of each manifest's message in its export's mailbox, if it is readable:
    envelope, time and the attachments that the export wants, under the names that it gives them."""
    wanted = captures.join(manifests.select("message_id").distinct(), "message_id", "left_semi")
    messages = with_instant(latest_captures(wanted, ["mailbox", "internal_date", "payload"]))
    messages = messages.withColumn("doc", mime.parse_payload(F.col("payload"))).where(
        F.col("doc").isNotNull() & F.col("internal_ms").isNotNull()
    )
    messages = att.with_attachments(att.with_envelope(messages)).select(
        "message_id", "mailbox", "internal_ms", "subject", "sender", "attachments"
    )
    found = manifests.join(messages, ["message_id", "mailbox"], "left")
    return att.with_named(att.with_matched(found, F.col("attachment_pattern")))


def repair_manifests(
    stored: DataFrame, exports: DataFrame, captures: DataFrame, blobs: DataFrame, store: Store, run_id: str
) -> DataFrame:
    """Repair what can be repaired; one row per corrupt manifest: manifest_path, export_id, outcome, n_files.

    ``outcome`` is ``no_export`` (no valid export has this destination), ``no_message`` (the mailbox has
    no readable capture of it), ``no_files`` (none of its attachments match), ``bad_body`` (a matching
    one has no usable body) or ``repaired``. All but repaired manifests stay as they are.
    """
    checkpoint_root(stored.sparkSession)
    corrupt = lg.validate_manifests(stored).checkpoint()
    found = with_archived_message(owned_manifests(corrupt, exports), captures)
    found = found.select(
        "*",
        F.lit(run_id).alias("run_id"),
        F.col("manifest_path").alias("manifest_uri"),
        lt.iso_local(F.col("internal_ms"), F.col("timezone")).alias("iso"),
    ).checkpoint()
    folder = F.regexp_replace("manifest_path", r"[^/]*\z", "")
    items = att.explode_items(found, "named", ["manifest_uri", "manifest_path", *ex.RUN_KEY])
    files = items.select(
        "manifest_uri",
        *ex.RUN_KEY,
        F.col("matched_pos").alias("ordinal"),
        F.col("filename").alias("name"),
        F.concat(folder, "unique_name").alias("path"),
        "attachment_id",
        "data",
    )
    bodies = att.attach_bodies(files, att.wanted_blobs(files, blobs)).groupBy("manifest_uri").agg(
        F.count(F.lit(1)).alias("n_found"), F.count_if(F.col("status") != "ok").alias("n_bad")
    )
    outcome = (
        F.when(F.col("export_id").isNull(), "no_export")
        .when(F.col("internal_ms").isNull(), "no_message")
        .when(F.col("n_found").isNull(), "no_files")
        .when(F.col("n_bad") > 0, "bad_body")
        .otherwise("repaired")
    )
    judged = found.join(bodies, "manifest_uri", "left").withColumn("outcome", outcome).checkpoint()
    repairable = judged.where("outcome = 'repaired'")
    new_files = files.join(repairable.select("manifest_uri"), "manifest_uri", "left_semi")
    written = ex.write_files(new_files, att.wanted_blobs(new_files, blobs), store, ["manifest_uri"])
    ex.commit_messages(written, repairable, store, ["manifest_uri"])
    n_files = F.when(F.col("outcome") == "repaired", F.col("n_found")).otherwise(0).cast("int")
    return judged.select("manifest_path", "export_id", "outcome", n_files.alias("n_files"))
