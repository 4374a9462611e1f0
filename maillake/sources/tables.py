"""Declared schemas of the archive tables and a reader that enforces them.

Nothing is inferred: each table is read with the schema below, so a renamed or retyped column
fails at the scan instead of deep inside a job, and Parquet column pruning and filter pushdown
apply as soon as a job selects or filters.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIL_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("mailbox", T.StringType()),
        T.StructField("thread_id", T.StringType()),
        T.StructField("internal_date", T.StringType()),
        T.StructField("label_ids", T.ArrayType(T.StringType())),
        T.StructField("size_estimate", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

ATTACHMENT_BLOBS = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("attachment_id", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

STORED_MANIFESTS = T.StructType(
    [
        T.StructField("manifest_path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size", T.LongType()),
    ]
)

EXPORT_SPECS = T.StructType(
    [
        T.StructField("export_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("mailbox", T.StringType()),
        T.StructField("from_email", T.StringType()),
        T.StructField("subject_contains", T.StringType()),
        T.StructField("has_attachment", T.BooleanType()),
        T.StructField("filename_contains", T.StringType()),
        T.StructField("raw_query", T.StringType()),
        T.StructField("attachment_pattern", T.StringType()),
        T.StructField("lookback_days", T.IntegerType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("mark_processed", T.BooleanType()),
        T.StructField("label_suffix", T.StringType()),
        T.StructField("overwrite", T.BooleanType()),
        T.StructField("destination", T.StringType()),
    ]
)

EXPORT_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("export_id", T.StringType()),
        T.StructField("data_interval_end", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
    ]
)

MAIL_LABELS = T.StructType(
    [
        T.StructField("label_id", T.StringType()),
        T.StructField("mailbox", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("label_type", T.StringType()),
    ]
)

LABEL_MARKS = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("mailbox", T.StringType()),
        T.StructField("label_id", T.StringType()),
        T.StructField("marked_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
    ]
)

RESOLVE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("input_pos", T.IntegerType()),
        T.StructField("manifest_path", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "mail_messages": MAIL_MESSAGES,
    "attachment_blobs": ATTACHMENT_BLOBS,
    "stored_manifests": STORED_MANIFESTS,
    "export_specs": EXPORT_SPECS,
    "export_runs": EXPORT_RUNS,
    "mail_labels": MAIL_LABELS,
    "label_marks": LABEL_MARKS,
    "resolve_requests": RESOLVE_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one archive table inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one archive table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def with_appended(table: DataFrame, path: str) -> DataFrame:
    """``table`` with the rows that earlier runs appended at ``path``, if any did."""
    try:
        appended = table.sparkSession.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return table
    return table.unionByName(appended, allowMissingColumns=True)


#: Bytes of files that one micro-batch of a stream takes up; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a folder of Parquet files of one table as a stream, with the table's declared schema.

    A micro-batch takes up many files at once, so that a backlog is read by all cores and what a batch
    costs besides its input is not paid for every file."""
    return spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES).parquet(source_dir)
