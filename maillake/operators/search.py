"""Selecting messages: time windows, search terms, attachment patterns and export routing.

All exports are evaluated in one pass over the archive: the (small, size-checked) export table
is broadcast and joined on ``mailbox``, so the archive is scanned once and never shuffled for
routing, however many exports there are and however skewed the mailboxes are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillake.functions import localtime as lt
from maillake.functions import mime
from maillake.functions.cache import per_application
from maillake.functions.encoded_words import decode_header
from maillake.functions.mime import strip_unicode
from maillake.functions.unicode_forms import composed
from maillake.operators import attachments as att
from maillake.operators import specs as sp


def filter_lookback(messages: DataFrame, reference_ms: int, tz: str, days: int) -> DataFrame:
    """Messages received since local midnight ``days`` days before the reference day.

    There is no upper bound, so rerunning an old run also sees newer mail.
    """
    if isinstance(days, bool) or not isinstance(days, int) or days < 0:
        raise ValueError(f"lookback days must be a non-negative integer, got {days!r}")
    start = lt.lookback_start_ms(F.lit(reference_ms), F.lit(tz), F.lit(days))
    return messages.where(F.col("internal_ms") >= start)


def filter_date_range(
    messages: DataFrame, tz: str, date_from: dt.date | None, date_to: dt.date | None
) -> DataFrame:
    """Messages received on whole local days of an inclusive, possibly one-sided range."""
    if date_from is not None and date_to is not None and date_from > date_to:
        raise ValueError(f"reversed date range {date_from} > {date_to}")
    out = messages
    if date_from is not None:
        out = out.where(F.col("internal_ms") >= lt.range_start_ms(F.lit(date_from), F.lit(tz)))
    if date_to is not None:
        out = out.where(F.col("internal_ms") < lt.range_end_ms(F.lit(date_to), F.lit(tz)))
    return out


def tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def _token_line(tok: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(tok, " "), F.lit(" "))


def filename_has_tokens(names: Column, term: Column) -> Column:
    """Some filename holds the term's tokens as a contiguous run (``report`` matches
    ``annual-report-2024.xlsx``, not ``myreport.xlsx``)."""
    wanted = _token_line(tokens(term))
    return F.exists(names, lambda n: F.contains(_token_line(tokens(n)), wanted))


def _set(term: Column) -> Column:
    return F.coalesce(term != F.lit(""), F.lit(False))


def _ci_contains(text: Column, term: Column) -> Column:
    return F.coalesce(F.contains(F.lower(text), F.lower(term)), F.lit(False))


@per_application
def structured_terms(named_col: str) -> Column:
    """AND of the export's sender, subject, has-attachment and filename terms; unset terms pass."""
    named = F.col(named_col)
    from_ok = ~_set(F.col("from_email")) | _ci_contains(F.col("sender"), F.col("from_email"))
    subject_ok = ~_set(F.col("subject_contains")) | _ci_contains(
        F.col("subject"), F.col("subject_contains")
    )
    attach_ok = ~F.coalesce(F.col("has_attachment"), F.lit(False)) | (F.size(named) > 0)
    term_tokens = F.size(tokens(F.col("filename_contains")))
    filename_ok = (
        ~_set(F.col("filename_contains"))
        | (term_tokens == 0)
        | filename_has_tokens(named, F.col("filename_contains"))
    )
    return from_ok & subject_ok & attach_ok & filename_ok


def raw_query_terms(raw_queries: dict[str, str]) -> Column:
    """Per-export raw SQL predicates over ``sender`` and ``subject``, chosen by ``export_id``."""
    if not raw_queries:
        return F.lit(None).cast("boolean")
    expr = None
    for export_id, predicate in sorted(raw_queries.items()):
        cond = F.col("export_id") == F.lit(export_id)
        value = F.coalesce(F.expr(predicate).cast("boolean"), F.lit(False))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def collect_raw_queries(exports: DataFrame) -> dict[str, str]:
    """The raw predicates of all exports that have one."""
    rows = exports.where(F.col("raw_query").isNotNull()).select("export_id", "raw_query").collect()
    return {r["export_id"]: r["raw_query"] for r in rows}


def search_filter(raw_queries: dict[str, str]) -> Column:
    """A raw predicate replaces the structured terms; otherwise the terms apply."""
    return F.when(F.col("raw_query").isNotNull(), raw_query_terms(raw_queries)).otherwise(
        structured_terms("named_parts")
    )


def match_exports(
    messages: DataFrame,
    exports: DataFrame,
    reference_ms: int | None,
    use_window: bool = True,
    require_match: bool = True,
    at_capture: bool = False,
) -> DataFrame:
    """One row per (export, message) that passes the export's mailbox, window and search
    terms, with ``matched`` (attachments matching its pattern) and the envelope.

    ``messages`` are latest captures (``load_messages``), parsed or not; unparsed payloads are
    parsed after the join, so only messages inside some export's window pay for it, and
    unreadable ones drop out. With ``require_match`` only messages with at least one matched
    attachment are kept. When ``reference_ms`` is None
    and the export rows carry a ``reference_ms`` column (many runs at once), each row's own
    reference instant is used. With ``at_capture`` the time of each capture is the reference instant.
    """
    raw_queries = collect_raw_queries(exports)
    ref = "reference_ms" if reference_ms is None and "reference_ms" in exports.columns else reference_ms
    if at_capture:
        params, use_window = exports, False
    else:
        params = sp.with_window(exports, ref, use_window and ref is not None)
    params = params.withColumnRenamed("mailbox", "export_mailbox")
    # Messages outside the union of all windows are dropped before any payload is parsed.
    lo, hi = sp.union_window(exports, ref) if use_window else (None, None)
    if lo is not None:
        messages = messages.where(F.col("internal_ms") >= F.lit(lo))
    if hi is not None:
        messages = messages.where(F.col("internal_ms") < F.lit(hi))
    in_window = (F.col("start_ms").isNull() | (F.col("internal_ms") >= F.col("start_ms"))) & (
        F.col("end_ms").isNull() | (F.col("internal_ms") < F.col("end_ms"))
    )
    same_mailbox = messages["mailbox"] == params["export_mailbox"]
    if at_capture:
        joined = messages.join(params, same_mailbox).withColumn("reference_ms", F.unix_millis("captured_at"))
        joined = sp.with_window(joined, "reference_ms").where(in_window)
    else:
        joined = messages.join(params, same_mailbox & in_window)
    if "doc" not in messages.columns:
        # Parse payloads only for messages inside some export's mailbox and window.
        joined = joined.withColumn("doc", mime.parse_payload(F.col("payload")))
        if not require_match:
            joined = joined.where(F.col("doc").isNotNull())
    joined = att.with_envelope(joined)
    needs_names = F.coalesce(F.col("has_attachment"), F.lit(False)) | _set(F.col("filename_contains"))
    joined = joined.withColumn(
        "named_parts",
        F.when(needs_names, mime.named_parts("doc", "payload")).otherwise(
            F.array().cast("array<string>")
        ),
    )
    joined = joined.where(search_filter(raw_queries))
    joined = att.with_attachments(joined)
    joined = att.with_matched(joined, F.col("attachment_pattern"))
    if require_match:
        joined = joined.where(F.size("matched") > 0)
    return joined


def route_exports(messages: DataFrame, exports: DataFrame, reference_ms: int) -> DataFrame:
    """Every matched attachment tagged with the export that wants it:
    export_id, message_id, ordinal, filename."""
    matched = match_exports(messages, exports, reference_ms)
    return att.explode_items(matched, "matched", ["export_id", "message_id"]).select(
        "export_id", "message_id", "ordinal", "filename"
    )


def search_messages(messages: DataFrame, exports: DataFrame) -> DataFrame:
    """Messages of each export's mailbox that pass its search terms, with no time window and
    no pattern: export_id, message_id."""
    found = match_exports(messages, exports, None, use_window=False, require_match=False)
    return found.select("export_id", "message_id")


def audit_unmatched(messages: DataFrame, exports: DataFrame, reference_ms: int) -> DataFrame:
    """Messages that passed an export's window and search but whose attachments all fail its
    pattern, with the original filenames joined by ", "."""
    with_pattern = exports.where(F.col("attachment_pattern").isNotNull())
    found = match_exports(messages, with_pattern, reference_ms, require_match=False)
    found = found.where(F.size("matched") == 0)
    return found.select(
        "export_id",
        "message_id",
        F.array_join(F.transform("attachments", lambda a: a["filename"]), ", ").alias("filenames"),
    )


def near_miss_attachments(messages: DataFrame, exports: DataFrame) -> DataFrame:
    """Attachments that an export's pattern would match but for how the filename is written:
    export_id, message_id, ordinal, filename, cause.

    ``cause`` is the first change that alone makes the pattern match: decoded words (``encoded``),
    composed letters (``unicode``), trimmed white space (``space``) or ignored case (``case``); it is
    ``combined`` if only all four together do. There is no time window.
    """
    with_pattern = exports.where(F.col("attachment_pattern").isNotNull())
    found = match_exports(messages, with_pattern, None, use_window=False, require_match=False)
    items = att.explode_items(found, "attachments", ["export_id", "message_id", "attachment_pattern"])
    name, pattern = F.col("filename"), F.col("attachment_pattern")
    any_case = F.concat(F.lit("(?iu)"), pattern)
    missed = items.where(~F.regexp_like(name, pattern)).select(
        "export_id", "message_id", "ordinal", "filename", "attachment_pattern",
        decode_header(name).alias("decoded"), composed(name).alias("composed"),
    ).withColumn("all_changes", strip_unicode(composed(F.col("decoded"))))
    cause = (
        F.when(F.regexp_like("decoded", pattern), "encoded")
        .when(F.regexp_like("composed", pattern), "unicode")
        .when(F.regexp_like(strip_unicode(name), pattern), "space")
        .when(F.regexp_like(name, any_case), "case")
        .when(F.regexp_like("all_changes", any_case), "combined")
    )
    judged = missed.select("export_id", "message_id", "ordinal", "filename", cause.alias("cause"))
    return judged.where(F.col("cause").isNotNull())
