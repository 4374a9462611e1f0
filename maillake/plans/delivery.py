"""One export run, planned: candidates, decisions, layout and manifests, without writing.

A run is an export spec plus a ``run_id`` and a reference instant, both fixed across retries.
The candidates of a run are the messages of the export's mailbox that pass its window and search
terms and have at least one attachment matching its pattern. Each candidate's identity is the
location of its manifest, ``<destination>/dt=<local day>/<message_id>/_manifest.json``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillake.functions import keys
from maillake.functions import localtime as lt
from maillake.functions import manifest_json as mj
from maillake.functions import mime
from maillake.functions.cache import per_application
from maillake.functions.names import MANIFEST_NAME
from maillake.operators import attachments as att
from maillake.operators import ledger as lg
from maillake.operators import search


@dataclass(frozen=True)
class Run:
    """An export run: its id and reference instant (epoch milliseconds)."""

    run_id: str
    reference_ms: int


def candidates(
    messages: DataFrame, exports: DataFrame, run: Run | None, use_window: bool = True, at_capture: bool = False
) -> DataFrame:
    """Matched messages of the exports with local day, ISO instant, manifest location and
    named matched attachments (``named``: matched_pos, safe_name, unique_name, ...).

    With ``run`` None the export rows carry their own ``run_id`` and ``reference_ms``; with
    ``at_capture`` the window follows from the time of each capture instead."""
    if run is not None:
        exports = exports.withColumn("run_id", F.lit(run.run_id)).withColumn(
            "reference_ms", F.lit(run.reference_ms).cast("bigint")
        )
    found = search.match_exports(messages, exports, None, use_window=use_window, at_capture=at_capture)
    dt_col, iso_col, uri_col = _stamp_columns()
    found = found.select("*", dt_col.alias("dt"), iso_col.alias("iso")).withColumn("manifest_uri", uri_col)
    return att.with_named(found)


@per_application
def _stamp_columns() -> tuple[Column, Column, Column]:
    tz = F.col("timezone")
    return (
        lt.local_day(F.col("internal_ms"), tz),
        lt.iso_local(F.col("internal_ms"), tz),
        keys.manifest_location(F.col("destination"), F.col("dt"), F.col("message_id")),
    )


def decisions(cands: DataFrame, stored: DataFrame, run: Run, overwrite: bool) -> DataFrame:
    """Candidates with ``decision`` against the stored manifests."""
    return lg.decide_delivery(cands, stored, run.run_id, overwrite)


_PLANNED = (
    "array<struct<ordinal:int,name:string,safe_name:string,path:string,"
    "attachment_id:string,data:string,attachment_ordinal:int>>"
)


def planned_files(decided: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per file each non-SKIP candidate delivers, with the candidate's ``keep`` columns.

    New and erroneous candidates list their matched attachments with safe unique names and
    computed paths; DELIVER_ONLY candidates list the stored manifest's files in order. Both
    kinds are built as one array per message and exploded once, so the candidates are computed
    a single time.
    """
    live = decided.where(F.col("decision") != F.lit(lg.SKIP)).withColumn("_files", _planned_array())
    rows = att.explode_items(live, "_files", ["export_id", "run_id", "message_id", "decision", *keep])
    return rows.select(
        *keep,
        "export_id",
        "run_id",
        "message_id",
        "ordinal",
        "decision",
        "name",
        "safe_name",
        "path",
        "attachment_id",
        "data",
        "attachment_ordinal",
    )


@per_application
def _planned_array() -> Column:
    dest, day, mid = F.col("destination"), F.col("dt"), F.col("message_id")
    fresh = F.transform(
        "named",
        lambda a: F.struct(
            a["matched_pos"].alias("ordinal"),
            a["filename"].alias("name"),
            a["unique_name"].alias("safe_name"),
            keys.location(dest, keys.message_key(dest, day, mid, a["unique_name"])).alias("path"),
            a["attachment_id"].alias("attachment_id"),
            a["data"].alias("data"),
            a["ordinal"].alias("attachment_ordinal"),
        ),
    ).cast(_PLANNED)
    again = F.transform(
        F.coalesce(F.col("stored.files"), F.array().cast("array<struct<name:string,size:bigint,path:string>>")),
        lambda f, i: F.struct(
            i.alias("ordinal"),
            f["name"].alias("name"),
            F.regexp_extract(f["path"], r"([^/]*)\z", 1).alias("safe_name"),
            keys.file_location(F.col("manifest_uri"), f["path"]).alias("path"),
            F.lit(None).cast("string").alias("attachment_id"),
            F.lit(None).cast("string").alias("data"),
            F.lit(None).cast("int").alias("attachment_ordinal"),
        ),
    ).cast(_PLANNED)
    return F.when(F.col("decision") == F.lit(lg.DELIVER_ONLY), again).otherwise(fresh)


def layout(cands: DataFrame) -> DataFrame:
    """Key and location of every file and manifest of the candidates.

    Rows: export_id, message_id, name, key, uri, key_bytes, too_long (over 1,024 bytes).
    """
    dest = F.col("destination")
    names = F.concat(F.transform("named", lambda a: a["unique_name"]), F.array(F.lit(MANIFEST_NAME)))
    rows = cands.select(
        "export_id", "message_id", "destination", "dt", F.explode(names).alias("name")
    )
    key = keys.message_key(dest, F.col("dt"), F.col("message_id"), F.col("name"))
    return rows.select(
        "export_id",
        "message_id",
        "name",
        key.alias("key"),
        keys.location(dest, key).alias("uri"),
        F.octet_length(key).alias("key_bytes"),
        (F.octet_length(key) > keys.MAX_KEY_BYTES).alias("too_long"),
    )


def manifest_documents(
    files: DataFrame, cands: DataFrame, key: Sequence[str] = ("export_id", "run_id", "message_id")
) -> DataFrame:
    """Manifest JSON of each downloaded message.

    ``files`` are the message's delivered files with ``ordinal``, ``name`` (original filename),
    ``size`` (decoded length) and ``key`` (bare object key, or absolute path on a folder); files
    are listed in attachment order. Both frames share the ``key`` columns, which tell deliveries apart.
    Returns export_id, run_id, message_id, manifest_uri, content.
    The list per message is as long as the message's matched attachments.
    """
    entries = files.groupBy(*key).agg(
        F.sort_array(
            F.collect_list(F.struct("ordinal", "name", "size", F.col("key").alias("path")))
        ).alias("entries")
    )
    docs = cands.join(entries, list(key), "left")
    file_list = F.transform(
        F.coalesce(F.col("entries"), F.array().cast("array<struct<ordinal:int,name:string,size:bigint,path:string>>")),
        lambda e: F.struct(e["name"].alias("name"), e["size"].alias("size"), e["path"].alias("path")),
    )
    content = mj.to_manifest_json(
        F.col("source"),
        F.col("message_id"),
        F.col("iso"),
        F.col("subject"),
        F.col("sender"),
        F.col("run_id"),
        file_list,
    )
    return docs.select("export_id", "run_id", "message_id", "manifest_uri", content.alias("content"))


def subject_line(subject: F.Column) -> F.Column:
    """Subject with whitespace runs collapsed to one space and trimmed, or ``(no subject)``."""
    one_line = mime.strip_unicode(F.regexp_replace(subject, r"(?U)\s+", " "))
    return F.when(F.coalesce(one_line, F.lit("")) == F.lit(""), F.lit("(no subject)")).otherwise(one_line)


def run_report(decided: DataFrame, started: DataFrame) -> DataFrame:
    """A line per candidate, and for every started run a TOTAL line with the files of downloaded messages.

    ``started`` lists export_id and run_id; a run without candidates has a TOTAL of 0.

    Redelivered and skipped lines take their subject and file count from the stored manifest.
    """
    from_store = F.col("decision").isin(lg.DELIVER_ONLY, lg.SKIP)
    lines = decided.select(
        "export_id",
        "run_id",
        "message_id",
        "decision",
        subject_line(
            F.when(F.col("decision") == F.lit(lg.DELIVER_ONLY), F.col("stored.subject")).otherwise(F.col("subject"))
        ).alias("subject_line"),
        F.when(from_store, F.size("stored.files")).otherwise(F.size("matched")).alias("n_files"),
    )
    runs = started.select("export_id", "run_id").distinct()
    sums = (
        lines.where(F.col("decision") == F.lit(lg.DOWNLOAD))
        .groupBy("export_id", "run_id")
        .agg(F.sum("n_files").alias("n_files"))
    )
    total = runs.join(sums, ["export_id", "run_id"], "left").select(
        "export_id",
        "run_id",
        F.coalesce(F.col("n_files"), F.lit(0)).cast("int").alias("n_files"),
    )
    total = total.select(
        "export_id",
        "run_id",
        F.lit(None).cast("string").alias("message_id"),
        F.lit("TOTAL").alias("decision"),
        F.lit(None).cast("string").alias("subject_line"),
        "n_files",
    )
    return lines.unionByName(total)
