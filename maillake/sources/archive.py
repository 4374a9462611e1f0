"""The captured message archive: one row per message, parsed, with bad captures set apart.

The archive holds repeated captures of one message (exact copies, or later captures with other
labels). Every job works on the latest capture of each message. The reduction is a hash
aggregation with ``max_by``, which combines map-side, so a message captured a million times
never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maillake.functions import localtime as lt
from maillake.functions import mime
from maillake.session import checkpoint_root
from maillake.sources.tables import MAIL_MESSAGES, read_table

MESSAGE_COLUMNS = (
    "mailbox",
    "thread_id",
    "internal_date",
    "label_ids",
    "size_estimate",
    "payload",
    "captured_at",
)


def latest_captures(raw: DataFrame, columns: Sequence[str] = MESSAGE_COLUMNS) -> DataFrame:
    """One row per ``message_id``: the chosen columns of the capture with the greatest
    ``captured_at``, plus ``n_captures`` and ``first_captured_at`` over all its rows."""
    keep = [c for c in columns if c not in ("message_id", "captured_at")]
    latest = F.max_by(F.struct(*keep, "captured_at"), "captured_at")
    return (
        raw.groupBy("message_id")
        .agg(
            latest.alias("latest"),
            F.count(F.lit(1)).alias("n_captures"),
            F.min("captured_at").alias("first_captured_at"),
        )
        .select("message_id", "latest.*", "n_captures", "first_captured_at")
    )


def with_instant(messages: DataFrame) -> DataFrame:
    """Add ``internal_ms`` (null unless ``internal_date`` is a decimal integer)."""
    return messages.withColumn("internal_ms", lt.integer_ms(F.col("internal_date")))


def with_doc(messages: DataFrame) -> DataFrame:
    """Add the parsed payload ``doc`` (VARIANT) and keep readable payloads only."""
    return messages.withColumn("doc", mime.parse_payload(F.col("payload"))).where(
        F.col("doc").isNotNull()
    )


def load_messages(
    spark: SparkSession,
    tables_dir: str,
    columns: Sequence[str] = MESSAGE_COLUMNS,
    readable: bool = True,
) -> DataFrame:
    """Latest capture per message with ``internal_ms``; integer instants only, and with the
    parsed ``doc`` when ``readable`` (unreadable payloads dropped)."""
    cols = list(dict.fromkeys([*columns, "internal_date"] + (["payload"] if readable else [])))
    msgs = with_instant(latest_captures(read_table(spark, tables_dir, "mail_messages"), cols))
    msgs = msgs.where(F.col("internal_ms").isNotNull())
    return with_doc(msgs) if readable else msgs


def load_messages_between(
    spark: SparkSession,
    tables_dir: str,
    columns: Sequence[str],
    start_ms: int | None,
    end_ms: int | None,
) -> DataFrame:
    """Latest capture per message, for messages received in ``[start_ms, end_ms)`` only.

    Two passes keep payloads out of the shuffle: a light reduction over (message_id,
    captured_at, internal_date) finds each message's latest capture and keeps those inside the
    window; the archive is then scanned once and joined to those keys, so only in-window payloads move. Copies of one capture are equal,
    so one of them is kept. Same columns as ``load_messages(..., readable=False)``.
    """
    raw = read_table(spark, tables_dir, "mail_messages")
    light = with_instant(latest_captures(raw, ["internal_date"]))
    inside = F.col("internal_ms").isNotNull()
    if start_ms is not None:
        inside = inside & (F.col("internal_ms") >= F.lit(start_ms))
    if end_ms is not None:
        inside = inside & (F.col("internal_ms") < F.lit(end_ms))
    keys = light.where(inside).select(
        F.col("message_id").alias("_key_id"),
        F.col("captured_at").alias("_latest_at"),
        "n_captures",
        "first_captured_at",
        "internal_ms",
    )
    # Stored once; adaptive execution broadcasts them if they are small in bytes.
    checkpoint_root(spark)
    keys = keys.checkpoint()
    cols = [c for c in dict.fromkeys([*columns, "internal_date"]) if c not in ("message_id", "captured_at")]
    picked = raw.select("message_id", "captured_at", *cols).join(
        keys, (F.col("message_id") == F.col("_key_id")) & (F.col("captured_at") == F.col("_latest_at"))
    ).drop("_key_id", "_latest_at")
    return picked.dropDuplicates(["message_id"])


def ingest_message_archive(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean messages table and quarantine from raw captures.

    The kept capture of each message is the one with the greatest ``captured_at``. It is
    quarantined when its payload is null (``null_payload``) or not JSON (``bad_payload``), or
    its ``internal_date`` is not a decimal integer (``bad_internal_date``). Returns
    ``(messages, quarantine)``; messages keep the parsed payload as ``doc``.
    """
    return classify_captures(latest_captures(raw))


def classify_captures(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split latest captures (one row per message, from ``latest_captures``) into accepted
    messages and quarantined ones with a reason."""
    kept = with_instant(latest)
    kept = kept.withColumn("doc", mime.parse_payload(F.col("payload")))
    reason = (
        F.when(F.col("internal_ms").isNull(), F.lit("bad_internal_date"))
        .when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(F.col("doc").isNull(), F.lit("bad_payload"))
    )
    kept = kept.withColumn("reason", reason)
    accepted = kept.where(F.col("reason").isNull()).select(
        "message_id",
        "mailbox",
        "internal_ms",
        F.timestamp_millis("internal_ms").alias("received_at"),
        "label_ids",
        "n_captures",
        "captured_at",
        "first_captured_at",
        "doc",
    )
    quarantine = kept.where(F.col("reason").isNotNull()).select(
        "message_id", "mailbox", "internal_date", "captured_at", "n_captures", "reason"
    )
    return accepted, quarantine


def write_messages_table(messages: DataFrame, path: str) -> None:
    """Write the clean messages table, partitioned by UTC receive day, as a new snapshot at
    ``path`` (which must not exist yet).

    Each run writes a complete snapshot, so a rerun never duplicates rows, and later jobs
    prune partitions on their time window. Rows are range-partitioned by (day, id) first, so
    each task writes a few day folders and a busy day is split across tasks: the file count
    grows with the data, not with tasks times days.
    """
    (
        messages.withColumn("receive_day", lt.utc_day(F.col("internal_ms")))
        .repartitionByRange("receive_day", "message_id")
        .write.mode("errorifexists")
        .partitionBy("receive_day")
        .parquet(path)
    )


def load_ingested(spark: SparkSession, path: str, start_ms: int | None, end_ms: int | None) -> DataFrame:
    """Messages received in ``[start_ms, end_ms)`` from a table that ``write_messages_table`` wrote.

    Only the receive days of the window are read, and nothing is shuffled, however many years the
    archive spans. Same messages as ``load_messages_between`` without the unreadable ones.
    """
    rows = spark.read.parquet(path)
    if start_ms is not None:
        first = dt.datetime.fromtimestamp(start_ms / 1000, dt.timezone.utc).date()
        rows = rows.where((F.col("receive_day") >= F.lit(first)) & (F.col("internal_ms") >= start_ms))
    if end_ms is not None:
        last = dt.datetime.fromtimestamp(end_ms / 1000, dt.timezone.utc).date()
        rows = rows.where((F.col("receive_day") <= F.lit(last)) & (F.col("internal_ms") < end_ms))
    return rows.drop("receive_day", "received_at").withColumn("payload", F.to_json("doc"))


_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("threadId", T.StringType()),
        T.StructField("internalDate", T.StringType()),
        T.StructField("labelIds", T.ArrayType(T.StringType())),
        T.StructField("sizeEstimate", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]
)


def scan_messages(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    mailbox: str | None = None,
    captured_at: Column | None = None,
) -> DataFrame:
    """Load an archive of captured messages as a ``mail_messages`` table.

    ``parquet`` reads the table layout directly. ``json`` reads full message documents, one per
    line, as the mail service returns them (``id``, ``threadId``, ``internalDate``,
    ``labelIds``, ``sizeEstimate``, ``payload``); the payload object is kept as its JSON text
    and parsed later. Documents carry no mailbox or capture time, so ``mailbox`` names the
    account and ``captured_at`` defaults to the file's modification time. An empty archive
    gives zero rows.
    """
    if fmt == "parquet":
        return spark.read.schema(MAIL_MESSAGES).parquet(path)
    if fmt != "json":
        raise ValueError(f"unknown archive format {fmt!r}")
    docs = spark.read.schema(_DOCUMENT_SCHEMA).option("mode", "PERMISSIVE").json(path)
    capture = captured_at if captured_at is not None else F.col("_metadata.file_modification_time")
    return docs.select(
        F.col("id").alias("message_id"),
        F.lit(mailbox).cast("string").alias("mailbox"),
        F.col("threadId").alias("thread_id"),
        F.col("internalDate").alias("internal_date"),
        F.col("labelIds").alias("label_ids"),
        F.col("sizeEstimate").alias("size_estimate"),
        F.col("payload"),
        capture.cast("timestamp").alias("captured_at"),
    ).where(F.col("message_id").isNotNull())
