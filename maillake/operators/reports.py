"""Archive analytics: volumes, sizes, senders, capture lag, MIME shapes and header audits.

All of these are aggregations that combine map-side (partial hash or sort aggregation), so hot
keys such as one busy mailbox or sender are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maillake.functions import localtime as lt
from maillake.functions import mime, names
from maillake.functions.encoded_words import decode_details
from maillake.operators import attachments as att

_HOUR_MS = 3_600_000


def all_named_attachments(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Every attachment of readable messages with its safe name (all attachments count as
    matched), one row each, with the ``keep`` columns of its message."""
    df = att.with_named(att.with_attachments(messages), "attachments")
    return att.explode_items(df, "named", keep)


def attachment_type_volume(attachments_with_bodies: DataFrame) -> DataFrame:
    """Per UTC receive day and extension of the safe name: attachments, ok bodies and bytes."""
    rows = attachments_with_bodies.withColumn("ext", names.extension_of(F.col("safe_name"))).withColumn(
        "day", lt.utc_day(F.col("internal_ms"))
    )
    ok = F.col("status") == F.lit("ok")
    return rows.groupBy("day", "ext").agg(
        F.count(F.lit(1)).alias("n_attachments"),
        F.count_if(ok).alias("n_ok"),
        F.coalesce(F.sum(F.when(ok, F.col("size"))), F.lit(0)).cast("bigint").alias("bytes"),
    )


def sender_volume_daily(messages_with_envelope: DataFrame) -> DataFrame:
    """Messages and messages with attachments per sender address and UTC day."""
    rows = messages_with_envelope.select(
        att.sender_address(F.col("sender")).alias("sender_address"),
        lt.utc_day(F.col("internal_ms")).alias("day"),
        (F.size("attachments") > 0).alias("has_attachments"),
    )
    return rows.groupBy("sender_address", "day").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if("has_attachments").alias("n_with_attachments")
    )


def approx_distinct_senders(messages_with_envelope: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sender addresses per mailbox and UTC day (HyperLogLog++)."""
    rows = messages_with_envelope.select(
        "mailbox",
        lt.utc_day(F.col("internal_ms")).alias("day"),
        att.sender_address(F.col("sender")).alias("sender_address"),
    )
    agg = rows.groupBy("mailbox", "day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.approx_count_distinct("sender_address", rsd).alias("approx_senders"),
    )
    return agg.withColumn("approx_senders", F.least("approx_senders", "n_messages").cast("bigint"))


def attachment_size_quantiles(ok_bodies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of decoded size per extension."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = ok_bodies.groupBy("ext").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "ext",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def identical_attachment_content(ok_bodies: DataFrame) -> DataFrame:
    """Contents carried by at least two messages, keyed by MD5, grouped on a SHA-256 digest."""
    rows = ok_bodies.where(F.col("size") > 0).select(
        "message_id", "internal_ms", "size", "sha256", F.col("md5").alias("content_md5")
    )
    per_message = rows.groupBy("sha256", "message_id").agg(
        F.first("content_md5").alias("content_md5"),
        F.first("size").alias("size"),
        F.min("internal_ms").alias("internal_ms"),
    )
    grouped = per_message.groupBy("sha256").agg(
        F.first("content_md5").alias("content_md5"),
        F.first("size").alias("size"),
        F.count(F.lit(1)).alias("n_messages"),
        F.min(F.struct("internal_ms", "message_id"))["message_id"].alias("first_message_id"),
        F.sort_array(F.collect_list("message_id")).alias("message_ids"),
    )
    return grouped.where(F.col("n_messages") >= 2).drop("sha256")


def top_senders_by_attachment_bytes(ok_bodies_with_sender: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders per mailbox with the most decoded attachment bytes."""
    per_sender = ok_bodies_with_sender.groupBy("mailbox", "sender_address").agg(
        F.sum("size").cast("bigint").alias("bytes"), F.count(F.lit(1)).alias("n_attachments")
    )
    rank = F.row_number().over(
        Window.partitionBy("mailbox").orderBy(F.desc("bytes"), F.asc("sender_address"))
    )
    ranked = per_sender.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("mailbox", "rank", "sender_address", "bytes", "n_attachments")


def label_coverage(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Messages per (mailbox, label id), with the label's name where the mailbox knows it."""
    rows = messages.select(
        "message_id",
        "mailbox",
        F.explode(
            F.coalesce(F.array_distinct("label_ids"), F.array(F.lit(None).cast("string")))
        ).alias("label_id"),
    )
    counts = rows.groupBy("mailbox", "label_id").agg(F.count(F.lit(1)).alias("n_messages"))
    names_by_id = labels.groupBy("mailbox", "label_id").agg(F.min("name").alias("name"))
    joined = counts.join(
        names_by_id,
        (counts["mailbox"] == names_by_id["mailbox"]) & (counts["label_id"] == names_by_id["label_id"]),
        "left",
    )
    return joined.select(counts["mailbox"], counts["label_id"], names_by_id["name"], "n_messages")


def capture_lag_report(latest: DataFrame) -> DataFrame:
    """Per UTC receive day: messages, how many arrived later than 1 h, 1 d and 7 d, worst lag."""
    lag = F.unix_millis("first_captured_at") - F.col("internal_ms")
    rows = latest.where(F.col("internal_ms").isNotNull()).select(
        lt.utc_day(F.col("internal_ms")).alias("day"), lag.alias("lag_ms")
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("lag_ms") > _HOUR_MS).alias("over_1h"),
        F.count_if(F.col("lag_ms") > 24 * _HOUR_MS).alias("over_1d"),
        F.count_if(F.col("lag_ms") > 168 * _HOUR_MS).alias("over_7d"),
        F.floor(F.max("lag_ms") / 1000).cast("bigint").alias("max_lag_seconds"),
    )


def run_outcomes(runs: DataFrame) -> DataFrame:
    """One row per (export_id, run_id): outcome (state of its highest attempt), attempts and
    reference instant."""
    return runs.groupBy("export_id", "run_id").agg(
        F.max_by("state", "attempt").alias("outcome"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.max("attempt").alias("last_attempt"),
        F.max("data_interval_end").alias("data_interval_end"),
    )


def run_history_summary(runs: DataFrame) -> DataFrame:
    """Per export: runs by outcome, retried runs and the end of the last successful run."""
    per_run = run_outcomes(runs)
    return per_run.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("outcome") == "success").alias("n_success"),
        F.count_if(F.col("outcome") == "failed").alias("n_failed"),
        F.count_if(F.col("outcome") == "running").alias("n_running"),
        F.count_if(F.col("n_attempts") > 1).alias("n_retried"),
        F.max(F.when(F.col("outcome") == "success", F.col("data_interval_end"))).alias("last_success_end"),
    )


def mime_structure_profile(messages_with_attachments: DataFrame) -> DataFrame:
    """Messages per (tree depth, attachment count), with the largest part count and the number
    of named inline images."""
    rows = messages_with_attachments.select(
        mime.tree_profile("doc", "payload").alias("p"),
        F.size("attachments").alias("n_attachments"),
    )
    return rows.groupBy(F.col("p.depth").alias("depth"), "n_attachments").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.max("p.n_parts").alias("max_parts"),
        F.sum("p.n_inline_images").cast("bigint").alias("n_inline_images"),
    )


def missing_bodies_report(attachments: DataFrame, blobs: DataFrame) -> DataFrame:
    """Attachments that name a body by id when no fetched body exists."""
    fetched = blobs.select("message_id", "attachment_id").distinct()
    wanted = attachments.where(F.col("attachment_id").isNotNull())
    return wanted.join(fetched, ["message_id", "attachment_id"], "left_anti").select(
        "message_id", "mailbox", "ordinal", "filename", "attachment_id"
    )


def encoded_header_audit(messages_with_attachments: DataFrame) -> DataFrame:
    """Subjects, senders and filenames with an encoded word in an unknown charset
    (``unknown_charset``) or whose decoding holds U+FFFD (``replacement``)."""
    root = mime.headers(F.col("doc"))
    fields = F.array(
        F.struct(F.lit("subject").alias("field"), mime.header_value(root, "subject").alias("raw")),
        F.struct(F.lit("from").alias("field"), mime.header_value(root, "from").alias("raw")),
    )
    files = F.transform(
        "attachments",
        lambda a: F.struct(
            F.concat(F.lit("filename:"), a["ordinal"].cast("string")).alias("field"),
            a["filename"].alias("raw"),
        ),
    )
    rows = messages_with_attachments.select(
        "message_id", F.explode(F.concat(fields, files)).alias("f")
    ).select("message_id", "f.field", "f.raw")
    rows = rows.where(F.col("raw").contains("=?"))
    decoded = rows.withColumn("d", decode_details(F.col("raw")))
    problem = F.when(F.col("d.unknown_charset"), F.lit("unknown_charset")).when(
        F.col("d.has_words") & F.col("d.decoded").contains("�"), F.lit("replacement")
    )
    out = decoded.select(
        "message_id", "field", "raw", F.col("d.decoded").alias("decoded"), problem.alias("problem")
    )
    return out.where(F.col("problem").isNotNull())
