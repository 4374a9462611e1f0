"""Readiness of exports: is there a match, and is there work no other run has stored.

Both questions are answered for every export at once, from one pass over the archive; an
export with nothing to do still gets its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillake.functions import keys
from maillake.operators import labels as lb
from maillake.operators import ledger as lg
from maillake.plans import delivery as dv


def wait_for_match(messages: DataFrame, exports: DataFrame, labels: DataFrame, run: dv.Run) -> DataFrame:
    """Per export: ready (at least one match) and n_matches. Exports that mark mail do not
    count messages already carrying their processed label."""
    cands = dv.candidates(messages, exports, run).select(
        "export_id", "message_id", "mailbox", "label_ids", "mark_processed", "label_suffix"
    )
    labelled = lb.with_processed_label(cands, labels)
    carries = F.coalesce(
        F.col("mark_processed") & F.array_contains(F.col("label_ids"), F.col("label_id")), F.lit(False)
    )
    counted = labelled.where(~carries).groupBy("export_id").agg(F.count(F.lit(1)).alias("n_matches"))
    out = exports.select("export_id").join(counted, "export_id", "left")
    n = F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint")
    return out.select("export_id", (n > 0).alias("ready"), n.alias("n_matches"))


def object_store_exports(exports: DataFrame) -> DataFrame:
    """Exports with an object-store destination that do not overwrite."""
    return exports.where(keys.is_s3(F.col("destination")) & ~F.col("overwrite"))


def pending(cands: DataFrame, stored: DataFrame, run: dv.Run) -> DataFrame:
    """Candidates that are still work for the run: no stored manifest, or one of this run.
    A corrupt stored manifest keeps the candidate with ``error`` true."""
    decided = lg.decide_delivery(cands, stored, run.run_id, overwrite=False)
    return decided.where(F.col("decision") != F.lit(lg.SKIP)).withColumn(
        "error", F.col("decision") == F.lit(lg.ERROR)
    )


def wait_for_new_work(messages: DataFrame, exports: DataFrame, stored: DataFrame, run: dv.Run) -> DataFrame:
    """Per object-store export without overwrite: ready, n_pending, error. A corrupt manifest
    among the matches makes ``ready`` null and ``error`` true."""
    targets = object_store_exports(exports)
    work = pending(dv.candidates(messages, targets, run), stored, run)
    per_export = work.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_pending"), F.max(F.col("error").cast("int")).alias("n_err")
    )
    out = targets.select("export_id").join(per_export, "export_id", "left")
    n = F.coalesce(F.col("n_pending"), F.lit(0)).cast("bigint")
    error = F.coalesce(F.col("n_err") > 0, F.lit(False))
    return out.select(
        "export_id",
        F.when(error, F.lit(None).cast("boolean")).otherwise(n > 0).alias("ready"),
        n.alias("n_pending"),
        error.alias("error"),
    )


def export_readiness(
    messages: DataFrame, exports: DataFrame, labels: DataFrame, stored: DataFrame, run: dv.Run
) -> DataFrame:
    """Per export: has_match, and has_work (new-work readiness for object-store exports that do
    not overwrite, the same as has_match for the others).

    Mail is matched once; each question counts the matches that answer it."""
    cands = dv.candidates(messages, exports, run)
    looked = lg.lookup_manifests(lb.with_processed_label(cands, labels), stored)
    by_ledger = keys.is_s3(F.col("destination")) & ~F.col("overwrite")
    decision = F.when(by_ledger, lg.decide(run.run_id, False))
    marked = F.coalesce(
        F.col("mark_processed") & F.array_contains(F.col("label_ids"), F.col("label_id")), F.lit(False)
    )
    counted = looked.select("export_id", ~marked, decision).toDF("export_id", "unmarked", "decision").groupBy(
        "export_id"
    ).agg(
        F.count_if("unmarked").alias("n_matches"),
        F.count_if(F.col("decision") != lg.SKIP).alias("n_work"),
        F.count_if(F.col("decision") == lg.ERROR).alias("n_errors"),
    )
    out = exports.select("export_id", by_ledger.alias("by_ledger")).join(counted, "export_id", "left")
    has_match = F.coalesce(F.col("n_matches") > 0, F.lit(False))
    has_work = F.when(F.col("n_errors") > 0, F.lit(None)).otherwise(F.coalesce(F.col("n_work") > 0, F.lit(False)))
    return out.select(
        "export_id", has_match.alias("has_match"), F.when(F.col("by_ledger"), has_work).otherwise(has_match).alias("has_work")
    )
