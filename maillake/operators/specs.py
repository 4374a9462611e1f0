"""Export configuration: validation and per-export parameters.

The export table is configuration (dozens of rows, not data). Checks run as column expressions,
and the JVM itself tells whether a zone or a pattern is usable, so a spec that passes here
never fails inside a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maillake.functions import keys
from maillake.functions.cache import per_application
from maillake.functions import localtime as lt

#: Default lookback when a spec leaves it unset.
DEFAULT_LOOKBACK_DAYS = 7

#: Base name of the processed label; an export's suffix is appended after a slash.
PROCESSED_LABEL_BASE = "etl/processed"



def _iana_zones() -> list[str]:
    import zoneinfo

    return sorted(zoneinfo.available_timezones())


@per_application
def known_zone(tz_col: str) -> Column:
    """A name from the IANA time zone database that the JVM also resolves."""
    tz = F.col(tz_col)
    return F.coalesce(
        tz.isin(_iana_zones()) & F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), tz).isNotNull(),
        F.lit(False),
    )


def valid_pattern(pattern: Column) -> Column:
    """Null, or a regular expression the JVM compiles."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    return pattern.isNull() | compiled.isNotNull()


def own_problem(specs: DataFrame) -> Column:
    """First failed check of a spec on its own, or null."""
    return (
        F.when(~known_zone("timezone"), F.lit("bad_zone"))
        .when(~valid_pattern(F.col("attachment_pattern")), F.lit("bad_pattern"))
        .when(F.coalesce(F.col("lookback_days") < 0, F.lit(False)), F.lit("bad_lookback"))
        .when(F.coalesce(F.col("date_from") > F.col("date_to"), F.lit(False)), F.lit("reversed_range"))
        .when(keys.bad_prefix(F.col("destination")), F.lit("bad_prefix"))
    )


def with_problems(specs: DataFrame, exclusive: bool = False) -> DataFrame:
    """Add ``normalized_destination`` and ``problem`` (first failed check, or null).

    A destination shared by two exports rejects both, since one would take the other's manifests for
    its own. A backfill (``overwrite``) may share that of the regular export whose mail it stores
    again, unless ``exclusive`` asks for one export per destination, as a run of all exports at once
    does.
    """
    by_dest = Window.partitionBy("normalized_destination", *([] if exclusive else ["overwrite"]))
    return (
        specs.withColumn("normalized_destination", keys.normalized_destination(F.col("destination")))
        .withColumn("own_problem", own_problem(specs))
        .withColumn("n_sharing", F.count(F.lit(1)).over(by_dest))
        .withColumn(
            "problem",
            F.coalesce(
                F.col("own_problem"),
                F.when(F.col("n_sharing") > 1, F.lit("shared_destination")),
            ),
        )
        .drop("n_sharing")
    )


def validate_export_specs(specs: DataFrame, exclusive: bool = False) -> DataFrame:
    """Rejected exports with the first failed check: export_id, reason."""
    return with_problems(specs, exclusive).where(F.col("problem").isNotNull()).select(
        "export_id", F.col("problem").alias("reason")
    )


def valid_exports(specs: DataFrame, exclusive: bool = False) -> DataFrame:
    """Exports that pass every check, including the shared-destination check."""
    return with_problems(specs, exclusive).where(F.col("problem").isNull()).drop("problem", "own_problem")


def processed_label_name(suffix: Column) -> Column:
    """``etl/processed``, plus ``/<suffix>`` when the suffix is non-empty."""
    return F.when(
        F.coalesce(suffix, F.lit("")) != F.lit(""),
        F.concat(F.lit(PROCESSED_LABEL_BASE + "/"), suffix),
    ).otherwise(F.lit(PROCESSED_LABEL_BASE))


def with_window(specs: DataFrame, reference: int | str, use_window: bool = True) -> DataFrame:
    """Add ``start_ms`` and ``end_ms`` (either may be null) of each export's window.

    ``reference`` is the reference instant in epoch milliseconds, or the name of a column that
    holds it per row. A date range (either bound) replaces the lookback; otherwise the window
    starts at local midnight ``lookback_days`` (null meaning 7) days before the reference day,
    with no end.
    """
    if not use_window:
        return specs.withColumn("start_ms", F.lit(None).cast("bigint")).withColumn(
            "end_ms", F.lit(None).cast("bigint")
        )
    start, end = _window_bounds(reference)
    return specs.select("*", start.alias("start_ms"), end.alias("end_ms"))


@per_application
def _window_bounds(reference: int | str) -> tuple[Column, Column]:
    reference_ms = F.col(reference) if isinstance(reference, str) else F.lit(reference).cast("bigint")
    tz = F.col("timezone")
    ranged = F.col("date_from").isNotNull() | F.col("date_to").isNotNull()
    days = F.coalesce(F.col("lookback_days"), F.lit(DEFAULT_LOOKBACK_DAYS))
    start = F.when(ranged, lt.range_start_ms(F.col("date_from"), tz)).otherwise(
        lt.lookback_start_ms(reference_ms, tz, days)
    )
    end = F.when(ranged, lt.range_end_ms(F.col("date_to"), tz))
    return start, end


def one_export(specs: DataFrame, export_id: str) -> DataFrame:
    """The spec row of one export, with its own checks enforced (the run stops on a bad spec,
    before any mail is read)."""
    return export_and_row(specs, export_id)[0]


def export_and_row(specs: DataFrame, export_id: str):
    """(spec DataFrame, spec Row) of one export after its own checks."""
    mine = specs.where(F.col("export_id") == export_id)
    rows = mine.withColumn("own_problem", own_problem(mine)).collect()
    if not rows:
        raise ValueError(f"unknown export {export_id!r}")
    if rows[0]["own_problem"] is not None:
        raise ValueError(f"export {export_id!r} is misconfigured: {rows[0]['own_problem']}")
    return mine, rows[0]


def union_window(exports: DataFrame, reference: int | str | None) -> tuple[int | None, int | None]:
    """(lo, hi): bounds of the union of the exports' windows in epoch milliseconds, each None
    when some export leaves that side open. One small aggregation over the configuration."""
    if reference is None:
        return None, None
    bounds = with_window(exports, reference).agg(
        F.min("start_ms").alias("lo"),
        F.count_if(F.col("start_ms").isNull()).alias("open_lo"),
        F.max("end_ms").alias("hi"),
        F.count_if(F.col("end_ms").isNull()).alias("open_hi"),
    ).first()
    if bounds is None:
        return None, None
    lo = bounds["lo"] if bounds["open_lo"] == 0 else None
    hi = bounds["hi"] if bounds["open_hi"] == 0 else None
    return lo, hi
