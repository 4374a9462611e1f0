"""Continuous ingestion of captures into the messages table, one row per message.

Captures are appended as they arrive; the messages table is their reduction to the latest one per
message. So a capture that arrives after a later one of the same message never replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from maillake.sources.archive import latest_captures
from maillake.sources.tables import MAIL_MESSAGES
from maillake.streaming.sink import append_stream, read_appended


def ingest_stream(captures: DataFrame, state_dir: str, every: str | None = None) -> StreamingQuery:
    """Append the captures of a streaming DataFrame to the archive in ``state_dir``."""
    rows = captures.select(*MAIL_MESSAGES.fieldNames())
    return append_stream(rows, f"{state_dir}/captures", f"{state_dir}/_checkpoint", every)


def merged_captures(spark: SparkSession, state_dir: str) -> DataFrame:
    """Latest capture per message so far, with its capture count and first capture."""
    return latest_captures(read_appended(spark, f"{state_dir}/captures", MAIL_MESSAGES))
