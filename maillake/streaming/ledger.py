"""Keeping the ledger and the delivery feed current as manifests appear in destinations.

Manifests are validated and typed once, as they arrive, which is the expensive part. The ledger view
keeps the newest row per manifest path. The feed holds one row per attachment path, so consumers can
read it as a stream of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from maillake.functions import keys
from maillake.operators import ledger as lg
from maillake.streaming.sink import append_stream, read_appended

TYPED = (
    "manifest_path string, modified_at timestamp, reason string, source string, message_id string, "
    "internal_date string, received_at timestamp, subject string, sender string, run_id string, "
    "files array<struct<name:string,size:bigint,path:string>>, dest_root string, local_day date"
)
FEED = "manifest_path string, file_pos int, path string, committed_at timestamp, reason string"


def typed_manifests(manifests: DataFrame) -> DataFrame:
    """Each manifest with its typed values, or with the ``reason`` why it is corrupt."""
    checked = lg.with_reason(manifests.select("manifest_path", "content", "modified_at"))
    return lg.typed_values(checked)


def ledger_stream(manifests: DataFrame, state_dir: str, every: str | None = None) -> StreamingQuery:
    """Validate and type manifests as they arrive."""
    return append_stream(typed_manifests(manifests), f"{state_dir}/manifests", f"{state_dir}/_checkpoint", every)


def ledger_view(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """(ledger, corrupt): the newest row per manifest path, split by validity."""
    rows = read_appended(spark, f"{state_dir}/manifests", TYPED)
    values = [c for c in rows.columns if c != "manifest_path"]
    newest = rows.groupBy("manifest_path").agg(F.max_by(F.struct(*values), "modified_at").alias("r"))
    newest = newest.select("manifest_path", "r.*")
    ledger = newest.where(F.col("reason").isNull()).drop("reason")
    return ledger, newest.where(F.col("reason").isNotNull()).select("manifest_path", "reason")


def feed_stream(manifests: DataFrame, state_dir: str, every: str | None = None) -> StreamingQuery:
    """Append the attachment paths of valid manifests to the feed, and corrupt manifests with their reason."""
    typed = typed_manifests(manifests)
    rows = typed.select(
        "manifest_path", "modified_at", "reason", F.posexplode_outer("files").alias("file_pos", "file")
    ).where(F.col("file").isNotNull() | F.col("reason").isNotNull())
    feed = rows.select(
        "manifest_path",
        "file_pos",
        keys.file_location(F.col("manifest_path"), F.col("file.path")).alias("path"),
        F.col("modified_at").alias("committed_at"),
        "reason",
    )
    return append_stream(feed, f"{state_dir}/feed", f"{state_dir}/_checkpoint", every)


def feed_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every path once: the first commit of each (manifest_path, file_pos)."""
    feed = read_appended(spark, f"{state_dir}/feed", FEED).where(F.col("reason").isNull())
    first = feed.groupBy("manifest_path", "file_pos").agg(
        F.min_by(F.struct("path", "committed_at"), "committed_at").alias("r")
    )
    return first.select("manifest_path", "file_pos", "r.*")
