"""Processed labels: finding, excluding and adding the label an export marks its mail with.

Labels are a small per-mailbox dimension; marks and captured ``label_ids`` are joined by key, so
nothing here depends on the number of messages in one mailbox.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maillake.operators import specs as sp


def label_ids_named(labels: DataFrame, name: Column | str) -> DataFrame:
    """Per mailbox, the id of the label whose name equals ``name`` exactly (case and spaces
    count); the smallest id wins if a mailbox repeats a name."""
    target = F.lit(name) if isinstance(name, str) else name
    return (
        labels.where(F.col("name") == target)
        .groupBy("mailbox")
        .agg(F.min("label_id").alias("processed_label_id"))
    )


def with_processed_label(exports: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label_name`` and ``label_id`` (null when the mailbox lacks the label)."""
    named = exports.withColumn("label_name", sp.processed_label_name(F.col("label_suffix")))
    lab = labels.select(
        F.col("mailbox").alias("_mb"), F.col("name").alias("_name"), F.col("label_id").alias("_id")
    )
    lab = lab.groupBy("_mb", "_name").agg(F.min("_id").alias("label_id"))
    joined = named.join(
        lab,
        (named["mailbox"] == lab["_mb"]) & (named["label_name"] == lab["_name"]),
        "left",
    )
    return joined.drop("_mb", "_name")


def processed_label_ids(exports: DataFrame, labels: DataFrame) -> DataFrame:
    """For exports that mark mail: export_id, mailbox, label_name, label_id, must_create."""
    marking = exports.where(F.col("mark_processed"))
    found = with_processed_label(marking, labels)
    return found.select(
        "export_id",
        "mailbox",
        "label_name",
        "label_id",
        F.col("label_id").isNull().alias("must_create"),
    )


def carrying_label(messages: DataFrame, marks: DataFrame, label_col: str) -> DataFrame:
    """Messages (with ``label_col``) that carry the label in their captured ``label_ids`` or
    have a mark for it. Null ``label_ids`` count as no labels."""
    in_capture = messages.where(
        F.col(label_col).isNotNull()
        & F.coalesce(F.array_contains(F.col("label_ids"), F.col(label_col)), F.lit(False))
    ).select("message_id", label_col)
    mark_keys = marks.select("message_id", F.col("label_id").alias(label_col)).distinct()
    marked = messages.select("message_id", label_col).join(mark_keys, ["message_id", label_col], "left_semi")
    return in_capture.unionByName(marked).distinct()


def exclude_processed(messages: DataFrame, labels: DataFrame, marks: DataFrame, label_name: str) -> DataFrame:
    """Messages that do not carry their mailbox's processed label (by capture or mark)."""
    ids = label_ids_named(labels, label_name)
    with_id = messages.join(ids, "mailbox", "left")
    carrying = carrying_label(with_id, marks, "processed_label_id").select("message_id")
    return with_id.join(carrying, "message_id", "left_anti").drop("processed_label_id")


def next_label_ids(labels: DataFrame, needed: DataFrame) -> DataFrame:
    """New label ids for (mailbox, name) rows that need a label: ``Label_<n>`` with ``n``
    above every numbered user label of the mailbox, counting up in the order of names."""
    numbered = labels.select(
        "mailbox", F.regexp_extract("label_id", r"^Label_([0-9]+)\z", 1).alias("n")
    ).where(F.col("n") != F.lit(""))
    top = numbered.groupBy("mailbox").agg(F.max(F.col("n").cast("bigint")).alias("top"))
    out = needed.join(top, "mailbox", "left")
    nth = F.dense_rank().over(Window.partitionBy("mailbox").orderBy("name"))
    return out.withColumn(
        "label_id", F.concat(F.lit("Label_"), (F.coalesce(F.col("top"), F.lit(0)) + nth).cast("string"))
    ).drop("top")


def mark_processed(
    matched: DataFrame, labels: DataFrame, marks: DataFrame, label_name: str, run_id: str
) -> tuple[DataFrame, DataFrame]:
    """New marks and new labels for the matched messages of a run.

    ``matched`` has message_id, mailbox and label_ids (latest capture). Every matched message
    that neither carries the label nor has a mark for it gets a mark; a mailbox with matches and
    no such label gets a new label first. Running twice adds nothing the second time. Returns
    ``(new_marks, new_labels)``.
    """
    mailboxes = matched.select("mailbox").distinct()
    existing = label_ids_named(labels, label_name)
    missing = mailboxes.join(existing, "mailbox", "left_anti").withColumn("name", F.lit(label_name))
    created = next_label_ids(labels, missing).select(
        "label_id", "mailbox", "name", F.lit("user").alias("label_type")
    )
    ids = existing.unionByName(
        created.select("mailbox", F.col("label_id").alias("processed_label_id"))
    )
    with_id = matched.join(ids, "mailbox")
    carrying = carrying_label(with_id, marks, "processed_label_id").select("message_id")
    new_marks = with_id.join(carrying, "message_id", "left_anti").select(
        "message_id",
        "mailbox",
        F.col("processed_label_id").alias("label_id"),
        F.lit(run_id).alias("run_id"),
    )
    return new_marks, created
