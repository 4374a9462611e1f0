"""Export settings as code: a frozen ``ExportSpec`` that becomes a one-row export table.

Jobs take export tables, so a spec written in code and a row of a configuration table are
interchangeable; both go through the same checks before any mail is read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from maillake.sources.tables import EXPORT_SPECS


@dataclass(frozen=True)
class ExportSpec:
    """One configured export: where mail comes from, what it must match, where files go."""

    export_id: str
    source: str
    mailbox: str
    destination: str
    from_email: str | None = None
    subject_contains: str | None = None
    has_attachment: bool = False
    filename_contains: str | None = None
    raw_query: str | None = None
    attachment_pattern: str | None = None
    lookback_days: int | None = 7
    date_from: dt.date | None = None
    date_to: dt.date | None = None
    timezone: str = "Europe/Moscow"
    mark_processed: bool = False
    label_suffix: str | None = None
    overwrite: bool = False

    def __post_init__(self) -> None:
        days = self.lookback_days
        if days is not None and (isinstance(days, bool) or not isinstance(days, int) or days < 0):
            raise ValueError(f"lookback_days must be a non-negative integer, got {days!r}")
        if self.date_from and self.date_to and self.date_from > self.date_to:
            raise ValueError(f"reversed date range {self.date_from} > {self.date_to}")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The spec as a one-row export table."""
        values = asdict(self)
        return spark.createDataFrame([tuple(values[f.name] for f in EXPORT_SPECS.fields)], EXPORT_SPECS)


def specs_frame(spark: SparkSession, specs: list[ExportSpec]) -> DataFrame:
    """Several specs as one export table."""
    rows = [tuple(asdict(s)[f.name] for f in EXPORT_SPECS.fields) for s in specs]
    return spark.createDataFrame(rows, EXPORT_SPECS)
