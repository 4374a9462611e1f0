"""Validation and parsing of stored ``_manifest.json`` documents.

A manifest is corrupt if, checked in this order, it is not UTF-8 (``bad_utf8``), starts with a
byte-order mark (``bom``), is not one JSON text (``bad_json``), is not an object
(``not_object``), lacks one of the seven keys (``missing_key``), has a non-string scalar
(``not_string``), has a non-list ``files`` (``files_not_list``) or has a file entry that is not
an object with string ``name`` and ``path`` and an integer ``size`` (``bad_entry``).

The two byte-level checks run on the JVM. JSON strictness needs the standard JSON parser:
Spark's parsers accept trailing text, and VARIANT cannot tell ``5`` from ``5.0``, so the
structural checks run in a small Arrow-batched UDF. Values of valid manifests are then read with
``from_json`` and a declared schema.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Keys of a manifest, in the order they are written.
MANIFEST_KEYS = ("source", "message_id", "internal_date", "subject", "from", "run_id", "files")

FILE_ENTRY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in MANIFEST_KEYS[:-1]]
    + [T.StructField("files", T.ArrayType(FILE_ENTRY))]
)


def structure_problem(text: str) -> str | None:
    """First structural rule broken by manifest text, or None when it is a valid manifest."""
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "not_object"
    if any(key not in obj for key in MANIFEST_KEYS):
        return "missing_key"
    if any(not isinstance(obj[key], str) for key in MANIFEST_KEYS[:-1]):
        return "not_string"
    files = obj["files"]
    if not isinstance(files, list):
        return "files_not_list"
    for entry in files:
        if not isinstance(entry, dict) or any(k not in entry for k in ("name", "size", "path")):
            return "bad_entry"
        if not isinstance(entry["name"], str) or not isinstance(entry["path"], str):
            return "bad_entry"
        size = entry["size"]
        if not isinstance(size, int) or isinstance(size, bool):
            return "bad_entry"
    return None


@F.pandas_udf(T.StringType())
def _structure_problems(texts: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else structure_problem(t) for t in texts], dtype=object)


def corruption_reason(content: Column) -> Column:
    """Reason code of the first broken rule, or null for a valid manifest."""
    text = content.cast("string")
    utf8 = F.is_valid_utf8(text)
    bom = F.substring(content, 1, 3) == F.lit(bytes([0xEF, 0xBB, 0xBF]))
    structural = _structure_problems(F.when(utf8 & ~bom, text))
    return (
        F.when(content.isNull(), F.lit("missing"))
        .when(~utf8, F.lit("bad_utf8"))
        .when(bom, F.lit("bom"))
        .otherwise(structural)
    )


def parse_manifest(content: Column) -> Column:
    """Typed struct of a manifest's values (meaningful only for valid manifests)."""
    return F.from_json(content.cast("string"), MANIFEST_SCHEMA)


def to_manifest_json(
    source: Column,
    message_id: Column,
    internal_date: Column,
    subject: Column,
    sender: Column,
    run_id: Column,
    files: Column,
) -> Column:
    """Manifest JSON text with keys in their fixed order; non-ASCII text stays literal."""
    doc = F.struct(
        source.alias("source"),
        message_id.alias("message_id"),
        internal_date.alias("internal_date"),
        subject.alias("subject"),
        sender.alias("from"),
        run_id.alias("run_id"),
        files.alias("files"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})
