"""The delivery ledger: stored manifests as a typed table, and the decisions made against it.

Stored ``_manifest.json`` files are the only delivery state. The ledger is a view of them: one
row per valid manifest, corrupt ones listed apart with the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillake.functions import keys
from maillake.functions import localtime as lt
from maillake.functions import manifest_json as mj

DOWNLOAD = "DOWNLOAD_AND_DELIVER"
DELIVER_ONLY = "DELIVER_ONLY"
SKIP = "SKIP"
ERROR = "ERROR"

LEDGER_COLUMNS = (
    "manifest_path",
    "source",
    "message_id",
    "internal_date",
    "received_at",
    "subject",
    "sender",
    "run_id",
    "files",
    "dest_root",
    "local_day",
)


def with_reason(stored: DataFrame) -> DataFrame:
    """Add ``reason``: the first broken rule of each manifest, null when valid."""
    return stored.withColumn("reason", mj.corruption_reason(F.col("content")))


def validate_manifests(stored: DataFrame) -> DataFrame:
    """Corrupt manifests: manifest_path, reason."""
    return with_reason(stored).where(F.col("reason").isNotNull()).select("manifest_path", "reason")


def typed_ledger(checked: DataFrame) -> DataFrame:
    """Ledger rows of the valid manifests of a frame that already has ``reason``."""
    valid = checked.where(F.col("reason").isNull())
    return typed_values(valid).drop("reason")


def typed_values(checked: DataFrame) -> DataFrame:
    """Every manifest of a frame that has ``reason`` with its typed values; corrupt ones have none."""
    m = F.when(F.col("reason").isNull(), mj.parse_manifest(F.col("content")))
    return checked.withColumn("m", m).select(
        "manifest_path",
        *[c for c in checked.columns if c in ("modified_at", "reason")],
        F.col("m.source").alias("source"),
        F.col("m.message_id").alias("message_id"),
        F.col("m.internal_date").alias("internal_date"),
        lt.parse_iso_instant(F.col("m.internal_date")).alias("received_at"),
        F.col("m.subject").alias("subject"),
        F.col("m.from").alias("sender"),
        F.col("m.run_id").alias("run_id"),
        F.col("m.files").alias("files"),
        keys.manifest_dest_root(F.col("manifest_path")).alias("dest_root"),
        keys.manifest_day(F.col("manifest_path")).alias("local_day"),
    )


def build_ledger(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ledger, corrupt) from stored manifests (manifest_path, content)."""
    checked = with_reason(stored)
    corrupt = checked.where(F.col("reason").isNotNull()).select("manifest_path", "reason")
    return typed_ledger(checked), corrupt


def ledger_of(stored: DataFrame) -> DataFrame:
    return build_ledger(stored)[0]


def expand_manifests(ledger: DataFrame) -> DataFrame:
    """One full path per file: manifest_path, file_pos, name, size, path.

    For an ``s3://`` manifest each key is normalized and anchored to the manifest's bucket; an
    empty key gives a null path (an error row). Other manifests pass paths through verbatim.
    """
    return ledger.select(
        "manifest_path", F.posexplode("files").alias("file_pos", "f")
    ).select(
        "manifest_path",
        "file_pos",
        F.col("f.name").alias("name"),
        F.col("f.size").alias("size"),
        keys.file_location(F.col("manifest_path"), F.col("f.path")).alias("path"),
    )


def ledger_conflicts(stored: DataFrame) -> DataFrame:
    """Messages stored more than once in one destination under different day folders."""
    laid_out = stored.select(
        keys.manifest_dest_root(F.col("manifest_path")).alias("dest_root"),
        keys.manifest_folder_id(F.col("manifest_path")).alias("message_id"),
        keys.manifest_day(F.col("manifest_path")).alias("day"),
    ).where(F.col("dest_root").isNotNull() & F.col("day").isNotNull())
    grouped = laid_out.groupBy("dest_root", "message_id").agg(
        F.sort_array(F.collect_set("day")).alias("days"), F.count(F.lit(1)).alias("n_manifests")
    )
    return grouped.where(F.size("days") > 1)


def duplicate_deliveries(ledger: DataFrame) -> DataFrame:
    """Messages whose valid manifests lie under two or more destinations."""
    grouped = ledger.groupBy("message_id").agg(
        F.sort_array(F.collect_set("dest_root")).alias("dest_roots"),
        F.sort_array(F.collect_set("source")).alias("sources"),
        F.count(F.lit(1)).alias("n_manifests"),
    )
    return grouped.where(F.size("dest_roots") >= 2)


def deliveries_by_run(ledger: DataFrame) -> DataFrame:
    """What each run delivered per destination: messages, files, bytes and day span."""
    return ledger.groupBy("dest_root", "run_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.size("files")).cast("bigint").alias("n_files"),
        F.coalesce(
            F.sum(F.aggregate("files", F.lit(0).cast("bigint"), lambda acc, f: acc + f["size"])),
            F.lit(0).cast("bigint"),
        ).alias("bytes"),
        F.min("local_day").alias("first_day"),
        F.max("local_day").alias("last_day"),
    )


def orphan_manifests(ledger: DataFrame, message_ids: DataFrame) -> DataFrame:
    """Manifests whose folder disagrees with the id inside (``folder_mismatch``) or whose
    message is absent from the archive (``not_in_archive``)."""
    known = message_ids.select("message_id").distinct().withColumn("known", F.lit(True))
    joined = ledger.select("manifest_path", "message_id").join(known, "message_id", "left")
    reason = F.when(
        F.coalesce(keys.manifest_folder_id(F.col("manifest_path")), F.lit("")) != F.col("message_id"),
        F.lit("folder_mismatch"),
    ).when(F.col("known").isNull(), F.lit("not_in_archive"))
    return joined.select("manifest_path", "message_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def lookup_manifests(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored manifests at the candidates' ``manifest_uri``, with ``reason`` and typed values.

    Only candidates' manifests are validated, so corruption elsewhere is harmless. A missing
    manifest gives null ``content``. The candidates are computed once; the ledger side carries
    only location and bytes, and adaptive execution broadcasts it when it is small.
    """
    looked = candidates.join(
        stored.select(F.col("manifest_path").alias("manifest_uri"), "content"), "manifest_uri", "left"
    )
    looked = looked.withColumn(
        "reason", F.when(F.col("content").isNotNull(), mj.corruption_reason(F.col("content")))
    )
    return looked.withColumn(
        "stored", F.when(F.col("reason").isNull() & F.col("content").isNotNull(), mj.parse_manifest(F.col("content")))
    )


def decide(run_id: str | F.Column, overwrite: bool | F.Column) -> F.Column:
    """Decision from a looked-up manifest (``content``, ``reason``, ``stored``).

    ``run_id`` and ``overwrite`` may be columns when many runs are decided at once. "Another
    run" means a different id, not an earlier one."""
    run = F.lit(run_id) if isinstance(run_id, str) else run_id
    over = F.lit(overwrite) if isinstance(overwrite, bool) else overwrite
    return (
        F.when(over, F.lit(DOWNLOAD))
        .when(F.col("content").isNull(), F.lit(DOWNLOAD))
        .when(F.col("reason").isNotNull(), F.lit(ERROR))
        .when(F.col("stored.run_id") == run, F.lit(DELIVER_ONLY))
        .otherwise(F.lit(SKIP))
    )


def decide_delivery(
    candidates: DataFrame, stored: DataFrame, run_id: str, overwrite: bool = False
) -> DataFrame:
    """Classify candidates (with ``manifest_uri``) as DOWNLOAD_AND_DELIVER, DELIVER_ONLY, SKIP,
    or ERROR for a corrupt stored manifest. With ``overwrite`` nothing is read and every
    candidate is downloaded. Adds ``decision``, ``stored_run_id`` and ``stored``."""
    if overwrite:
        return (
            candidates.withColumn("decision", F.lit(DOWNLOAD))
            .withColumn("stored_run_id", F.lit(None).cast("string"))
            .withColumn("stored", F.lit(None).cast(mj.MANIFEST_SCHEMA))
            .withColumn("reason", F.lit(None).cast("string"))
        )
    looked = lookup_manifests(candidates, stored)
    return (
        looked.withColumn("decision", decide(run_id, overwrite))
        .withColumn("stored_run_id", F.col("stored.run_id"))
        .drop("content")
    )


def size_reconciliation(files: DataFrame, attachments: DataFrame) -> DataFrame:
    """Manifest files whose recorded size differs from the archived body, or that pair with no
    archived attachment.

    ``files``: manifest_path, message_id (from the manifest), file_pos, name, size.
    ``attachments``: message_id, ordinal, filename, size (decoded bodies only). The k-th file
    named ``n`` in a manifest pairs with the k-th attachment named ``n`` of the message, in
    ordinal order, which is the first one not already paired.
    """
    from pyspark.sql import Window

    f = files.withColumn(
        "k", F.row_number().over(Window.partitionBy("manifest_path", "name").orderBy("file_pos"))
    )
    a = attachments.select(
        "message_id",
        F.col("filename").alias("name"),
        F.col("size").alias("archive_size"),
        F.row_number().over(Window.partitionBy("message_id", "filename").orderBy("ordinal")).alias("k"),
    )
    paired = f.join(a, ["message_id", "name", "k"], "left")
    bad = F.col("archive_size").isNull() | (F.col("archive_size") != F.col("size"))
    return paired.where(bad).select(
        "manifest_path", "file_pos", "name", F.col("size").alias("manifest_size"), "archive_size"
    )
