"""Processed labels: lookup by exact name, exclusion, idempotent marking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from maillake import jobs
from maillake.operators import labels as lb
from maillake.sources.tables import LABEL_MARKS, MAIL_LABELS


def _labels(spark):
    # Made-up labels: the exact name, another case, and a trailing space.
    return spark.createDataFrame(
        [
            ("Label_1", "a", "etl/processed/x", "user"),
            ("Label_2", "a", "ETL/Processed/x", "user"),
            ("Label_7", "b", "etl/processed/x ", "user"),
            ("INBOX", "b", "INBOX", "system"),
        ],
        MAIL_LABELS,
    )


def _messages(spark):
    return spark.createDataFrame(
        [("m1", "a", ["Label_1"]), ("m2", "a", None), ("m3", "a", ["INBOX"]), ("m4", "b", ["Label_7"])],
        "message_id string, mailbox string, label_ids array<string>",
    )


def test_exclude_by_capture_or_mark(spark):
    marks = spark.createDataFrame([("m3", "a", "Label_1", dt.datetime(2026, 3, 1), None)], LABEL_MARKS)
    kept = {r["message_id"] for r in lb.exclude_processed(_messages(spark), _labels(spark), marks, "etl/processed/x").collect()}
    assert kept == {"m2", "m4"}


def test_marking_is_idempotent(spark):
    marks = spark.createDataFrame([], LABEL_MARKS)
    new_marks, created = lb.mark_processed(_messages(spark), _labels(spark), marks, "etl/processed/x", "run-1")
    got = {(r["message_id"], r["label_id"]) for r in new_marks.collect()}
    assert got == {("m2", "Label_1"), ("m3", "Label_1"), ("m4", "Label_8")}
    assert [(r["mailbox"], r["label_id"], r["name"]) for r in created.collect()] == [("b", "Label_8", "etl/processed/x")]
    all_labels = _labels(spark).unionByName(created)
    all_marks = new_marks.withColumn("marked_at", F.lit(dt.datetime(2026, 3, 2)))
    again, created_again = lb.mark_processed(_messages(spark), all_labels, all_marks.select(*LABEL_MARKS.fieldNames()), "etl/processed/x", "run-2")
    assert again.count() == 0 and created_again.count() == 0


def test_new_labels_of_a_mailbox_get_different_ids(spark):
    labels = spark.createDataFrame([("Label_7", "a", "old"), ("INBOX", "b", "INBOX")], "label_id string, mailbox string, name string")
    needed = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x")], "mailbox string, name string")
    got = {(r["mailbox"], r["name"]): r["label_id"] for r in lb.next_label_ids(labels, needed).collect()}
    assert got == {("a", "x"): "Label_8", ("a", "y"): "Label_9", ("b", "x"): "Label_1"}


def test_marking_twice_adds_nothing(spark, tables, scratch):
    first = jobs.mark_processed(spark, tables, out_dir=scratch).collect()
    assert first and jobs.mark_processed(spark, tables, out_dir=scratch).collect() == []
    assert spark.read.parquet(f"{scratch}/label_marks").count() == len(first)
