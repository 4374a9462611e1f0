"""Attachments of messages: extraction, selection, safe and unique names, bodies.

Per-message work (walking the MIME tree, filtering by pattern, naming, de-duplicating names) is
done on arrays inside each message row, so it needs no shuffle and keeps attachment order.
Rows are exploded only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillake.functions import base64url, mime, names
from maillake.functions.cache import per_application
from maillake.functions.encoded_words import decode_header, decode_names
from maillake.session import checkpoint_root

#: Most body hashes (of 8 bytes) that are broadcast.
MAX_WANTED = 5_000_000

ITEM_FIELDS = ("ordinal", "filename", "mime_type", "attachment_id", "data")


@per_application
def attachment_items(doc: str, payload: str) -> Column:
    """Array of struct(ordinal, filename, mime_type, attachment_id, data) in walk order."""
    walked = mime.attachments(doc, payload)
    return F.transform(
        walked,
        lambda a, i: F.struct(
            i.alias("ordinal"),
            a["filename"].alias("filename"),
            a["mime_type"].alias("mime_type"),
            a["attachment_id"].alias("attachment_id"),
            a["data"].alias("data"),
        ),
    )


def with_attachments(messages: DataFrame) -> DataFrame:
    """Add ``attachments``: the walk-ordered attachments of each readable message."""
    return messages.withColumn("attachments", attachment_items("doc", "payload"))


def matching(items: Column, pattern: Column) -> Column:
    """Items whose original filename matches ``pattern`` (unanchored, case-sensitive);
    a null pattern keeps all."""
    return F.filter(
        items,
        lambda a: pattern.isNull() | F.coalesce(F.regexp_like(a["filename"], pattern), F.lit(False)),
    )


def with_matched(messages: DataFrame, pattern: Column) -> DataFrame:
    """Add ``matched``: attachments whose filename matches the pattern, in order."""
    return messages.withColumn("matched", matching(F.col("attachments"), pattern))


def with_named(df: DataFrame, matched: str = "matched", out: str = "named") -> DataFrame:
    """Add ``out``: the items of ``matched`` with ``matched_pos``, ``safe_name`` and
    ``unique_name``.

    Encoded filenames are decoded first, in their own column, since a Python UDF cannot run
    inside array functions; safe names get their own column too, because both the collision
    pass and the final items read them."""
    df = df.withColumn("_decoded_names", _decoded_filenames(matched))
    df = df.withColumn("_safe_names", names.safe_names("_decoded_names"))
    return df.withColumn(out, named_items(matched, "_safe_names")).drop("_decoded_names", "_safe_names")


@per_application
def _decoded_filenames(items_col: str) -> Column:
    return decode_names(F.transform(items_col, lambda a: a["filename"]))


@per_application
def named_items(matched_col: str, safe_col: str) -> Column:
    """Matched items with ``matched_pos``, ``safe_name`` and ``unique_name`` added, given their
    safe names in the same order."""
    matched, safe = F.col(matched_col), F.col(safe_col)
    unique = names.unique_names(safe)
    with_pos = F.transform(matched, lambda a, i: F.struct(a.alias("a"), i.alias("i")))
    with_safe = F.zip_with(with_pos, safe, lambda ai, n: F.struct(ai["a"].alias("a"), ai["i"].alias("i"), n.alias("n")))
    return F.zip_with(
        with_safe,
        unique,
        lambda x, u: F.struct(
            *[x["a"][f].alias(f) for f in ITEM_FIELDS],
            x["i"].alias("matched_pos"),
            x["n"].alias("safe_name"),
            u.alias("unique_name"),
        ),
    )


def explode_items(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """One row per array element, with the element's fields and the kept columns.

    ``explode_outer`` plus a null filter keeps the optimizer from copying the array expression
    (and any Python UDF inside it) into an inferred pre-filter."""
    exploded = df.select(*keep, F.explode_outer(column).alias("_item"))
    return exploded.where(F.col("_item").isNotNull()).select(*keep, "_item.*")


def extract_attachments(messages: DataFrame) -> DataFrame:
    """Attachment rows: message_id, ordinal, filename, mime_type, attachment_id, data."""
    return explode_items(with_attachments(messages), "attachments", ["message_id"])


def select_attachments(messages: DataFrame, pattern: str | None) -> DataFrame:
    """Matched attachment rows: message_id, ordinal, matched_pos, filename."""
    df = with_matched(with_attachments(messages), F.lit(pattern).cast("string"))
    df = df.withColumn(
        "matched",
        F.transform(
            "matched",
            lambda a, i: F.struct(
                a["ordinal"].alias("ordinal"), i.alias("matched_pos"), a["filename"].alias("filename")
            ),
        ),
    )
    return explode_items(df, "matched", ["message_id"])


def sanitize_names(messages: DataFrame) -> DataFrame:
    """Safe name of every attachment (all attachments count as matched)."""
    df = with_named(with_attachments(messages), "attachments")
    return explode_items(df, "named", ["message_id"]).select("message_id", "ordinal", "safe_name")


def resolve_name_collisions(messages: DataFrame) -> DataFrame:
    """Unique name of every attachment within its message."""
    df = with_named(with_attachments(messages), "attachments")
    return explode_items(df, "named", ["message_id"]).select(
        "message_id", "ordinal", F.col("unique_name")
    )


@per_application
def envelope_columns(doc_col: str) -> tuple[Column, Column]:
    """(subject, sender): decoded first root Subject and From headers, empty when missing."""
    root_headers = mime.headers(F.col(doc_col))
    subject = F.coalesce(decode_header(mime.header_value(root_headers, "subject")), F.lit(""))
    sender = F.coalesce(decode_header(mime.header_value(root_headers, "from")), F.lit(""))
    return subject, sender


def with_envelope(messages: DataFrame) -> DataFrame:
    subject, sender = envelope_columns("doc")
    return messages.withColumn("subject", subject).withColumn("sender", sender)


def sender_address(sender: Column) -> Column:
    """Text inside the last complete ``<...>`` of a sender, else the whole value trimmed; lower-cased."""
    inside = F.regexp_extract(sender, r"(?s)^.*<([^<>]*)>", 1)
    has_brackets = sender.rlike(r"<[^<>]*>")
    return F.lower(F.when(has_brackets, inside).otherwise(mime.strip_unicode(sender)))


def decoded_bodies(blobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fetched bodies reduced to one row per (message_id, attachment_id).

    A group whose rows all decode to the same bytes gives one row with ``content``, ``size``,
    the earliest ``fetched_at`` and ``n_fetches``. A group with an invalid row
    (``bad_encoding``) or with differing bytes (``conflicting_body``) is quarantined whole.
    The reduction is a partial hash aggregation on short digests, so a body fetched many
    times is never gathered in one task.
    """
    decoded = blobs.withColumn("content", base64url.decode(F.col("data"))).withColumn(
        "digest", F.sha2(F.col("content"), 256)
    )
    grouped = decoded.groupBy("message_id", "attachment_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.min("fetched_at").alias("fetched_at"),
        F.count_if(F.col("content").isNull()).alias("n_invalid"),
        F.min("digest").alias("min_digest"),
        F.max("digest").alias("max_digest"),
        F.any_value("content").alias("content"),
    )
    reason = F.when(F.col("n_invalid") > 0, F.lit("bad_encoding")).when(
        F.col("min_digest") != F.col("max_digest"), F.lit("conflicting_body")
    )
    grouped = grouped.withColumn("reason", reason)
    good = grouped.where(F.col("reason").isNull()).select(
        "message_id",
        "attachment_id",
        "content",
        F.octet_length("content").cast("bigint").alias("size"),
        "fetched_at",
        "n_fetches",
    )
    bad = grouped.where(F.col("reason").isNotNull()).select(
        "message_id", "attachment_id", "n_fetches", "fetched_at", "reason"
    )
    return good, bad


def blob_status(blobs: DataFrame) -> DataFrame:
    """Per (message_id, attachment_id): whether the fetched body is unambiguous and valid, its
    decoded size and digests, and its text. Rows with identical text count once.

    All but the text is computed at the scan and short, so a caller that doesn't need the content
    never shuffles body text (Catalyst prunes ``blob_data``)."""
    content = base64url.decode(F.col("data"))
    keyed = blobs.select(
        "message_id",
        "attachment_id",
        "data",
        F.octet_length(content).cast("bigint").alias("size"),
        F.sha2(content, 256).alias("sha256"),
        F.md5(content).alias("md5"),
        F.sha2(F.col("data"), 256).alias("digest"),
        base64url.is_valid(F.col("data")).alias("valid"),
    )
    grouped = keyed.groupBy("message_id", "attachment_id").agg(
        F.min("digest").alias("min_digest"),
        F.max("digest").alias("max_digest"),
        F.bool_and("valid").alias("blob_valid"),
        F.any_value("data").alias("blob_data"),
        *[F.any_value(c).alias(f"blob_{c}") for c in ("size", "sha256", "md5")],
    )
    return grouped.select(
        "message_id",
        "attachment_id",
        F.lit(True).alias("blob_found"),
        F.when(F.col("min_digest") != F.col("max_digest"), F.lit("conflicting_body")).alias(
            "blob_problem"
        ),
        "blob_valid",
        "blob_data",
        "blob_size",
        "blob_sha256",
        "blob_md5",
    )


def wanted_blobs(items: DataFrame, blobs: DataFrame) -> DataFrame:
    """The fetched bodies that ``items`` name, so that no other body text is moved.

    Bodies are picked where they are read, by a hash of their ids, so a few others may be among them.
    More than ``MAX_WANTED`` hashes are not sent to all executors; the bodies are then shuffled.
    """
    body_hash = F.xxhash64("message_id", "attachment_id")
    wanted = items.where(F.col("attachment_id").isNotNull()).select(body_hash.alias("_wanted")).distinct()
    checkpoint_root(items.sparkSession)
    wanted = wanted.checkpoint()
    if wanted.count() <= MAX_WANTED:
        wanted = F.broadcast(wanted)
    return blobs.join(wanted, body_hash == F.col("_wanted"), "left_semi")


def attach_bodies(items: DataFrame, blobs: DataFrame) -> DataFrame:
    """Join attachment rows to their bodies, decode and measure them.

    A non-empty ``attachment_id`` always wins, even when inline ``data`` is ``""``; otherwise
    the inline data is the body and ``""`` is a valid empty file. ``status`` is ``ok``,
    ``missing_body`` (an id with no fetched body), ``conflicting_body`` (fetched bodies that
    differ) or ``bad_encoding``; ``content``, ``size``, ``sha256`` and ``md5`` are null unless ``ok``. A
    missing body never becomes an empty file. ``items`` needs message_id, ordinal, attachment_id and
    data. Without ``content``, no body text is moved.
    """
    bodies = blob_status(blobs)
    joined = items.join(bodies, ["message_id", "attachment_id"], "left")
    by_id = F.col("attachment_id").isNotNull()
    status = (
        F.when(by_id & F.col("blob_found").isNull(), F.lit("missing_body"))
        .when(by_id & F.col("blob_problem").isNotNull(), F.col("blob_problem"))
        .when(by_id & ~F.col("blob_valid"), F.lit("bad_encoding"))
        .when(~by_id & ~F.coalesce(base64url.is_valid(F.col("data")), F.lit(False)), F.lit("bad_encoding"))
        .otherwise(F.lit("ok"))
    )
    joined = joined.withColumn("status", status)
    ok, inline = F.col("status") == "ok", base64url.decode(F.col("data"))
    measures = {
        "content": (base64url.decode(F.col("blob_data")), inline),
        "size": (F.col("blob_size"), F.octet_length(inline).cast("bigint")),
        "sha256": (F.col("blob_sha256"), F.sha2(inline, 256)),
        "md5": (F.col("blob_md5"), F.md5(inline)),
    }
    return joined.withColumns(
        {name: F.when(ok & by_id, fetched).when(ok, own) for name, (fetched, own) in measures.items()}
    ).drop("blob_found", *[c for c in bodies.columns if c.startswith("blob_")])
