"""MIME tree expressions over a payload parsed into a VARIANT.

A message payload is a recursive part (``mimeType``, ``filename``, ``headers``, ``body``,
``parts``). A ``StructType`` cannot recurse, so the payload is kept as a VARIANT and walked with
higher-order functions *inside each row*: the walk never shuffles and keeps walk order.

The walk is a fold over tree levels. The frontier holds the parts of one level together with
their path (child indices from the root); each level is itself a fold over its parts that tests
each part once, moving a qualifying part to the result and queueing the children of any other. Paths order the result depth-first, children in
array order. The number of steps is bounded per row by the number of ``"parts"`` keys in the
JSON text, an exact upper bound on the depth, so no tree is ever cut short.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from maillake.functions.cache import per_application

ATTACHMENT_TYPE = (
    "struct<path:array<int>,filename:string,mime_type:string,attachment_id:string,data:string>"
)
_FRONTIER_TYPE = "array<struct<path:array<int>,part:variant>>"
_EMPTY_VARIANTS = "array<variant>"
#: Strict JSON with texts of any length; the default stops at about 20 million characters.
_JSON_OPTIONS = {
    "maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}


def parse_payload(payload: Column) -> Column:
    """Parse payload text into a VARIANT; null for a null or unreadable payload."""
    return F.from_json(payload, "variant", _JSON_OPTIONS)


def depth_bound(payload: Column) -> Column:
    """Upper bound on the number of tree levels: one more than the count of ``"parts"`` keys."""
    return F.size(F.split(F.coalesce(payload, F.lit("")), '"parts"', -1))


def _text(part: Column, path: str) -> Column:
    return F.try_variant_get(part, path, "string")


def children(part: Column) -> Column:
    """The part's child parts; absent or non-array ``parts`` count as none."""
    return F.coalesce(
        F.try_variant_get(part, "$.parts", _EMPTY_VARIANTS), F.array().cast(_EMPTY_VARIANTS)
    )


def headers(part: Column) -> Column:
    """The part's header list; absent headers count as none."""
    return F.coalesce(
        F.try_variant_get(part, "$.headers", _EMPTY_VARIANTS), F.array().cast(_EMPTY_VARIANTS)
    )


def header_value(header_list: Column, name: str) -> Column:
    """Value of the first header whose name equals ``name`` case-insensitively, else null."""
    wanted = name.lower()
    hits = F.filter(header_list, lambda h: F.lower(_text(h, "$.name")) == F.lit(wanted))
    return _text(F.get(hits, 0), "$.value")


def strip_unicode(text: Column) -> Column:
    """Strip Unicode whitespace at both ends (``trim`` only strips ASCII spaces)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def is_inline_image(part: Column) -> Column:
    """A part whose type starts with image/ and whose disposition's first token is inline."""
    disposition = header_value(headers(part), "content-disposition")
    first_token = F.lower(strip_unicode(F.split(disposition, ";", 2).getItem(0)))
    mime_type = F.lower(F.coalesce(_text(part, "$.mimeType"), F.lit("")))
    return F.coalesce(
        (first_token == F.lit("inline")) & mime_type.startswith("image/"), F.lit(False)
    )


def has_body_source(part: Column) -> Column:
    """A non-empty ``body.attachmentId`` or a ``body.data`` key, even when it holds ``""``."""
    attachment_id = _text(part, "$.body.attachmentId")
    data_key = F.try_variant_get(part, "$.body.data", "variant").isNotNull()
    return F.coalesce(attachment_id != F.lit(""), F.lit(False)) | data_key


def has_filename(part: Column) -> Column:
    return F.coalesce(_text(part, "$.filename") != F.lit(""), F.lit(False))


def is_attachment(part: Column) -> Column:
    """A named part with a body source that is not an inline image."""
    return has_filename(part) & has_body_source(part) & ~is_inline_image(part)


def _attachment_record(path: Column, part: Column) -> Column:
    attachment_id = _text(part, "$.body.attachmentId")
    return F.struct(
        path.alias("path"),
        _text(part, "$.filename").alias("filename"),
        F.coalesce(_text(part, "$.mimeType"), F.lit("")).alias("mime_type"),
        F.when(attachment_id != F.lit(""), attachment_id).alias("attachment_id"),
        _text(part, "$.body.data").alias("data"),
    )


@per_application
def attachments(doc_col: str, payload_col: str) -> Column:
    """Attachments of a parsed payload in depth-first walk order.

    A qualifying part is emitted and not entered; every other part is entered, so a forwarded
    message with a body stays one attachment. Returns an array of ``ATTACHMENT_TYPE`` (empty
    when there is none), or null when ``doc`` is null. Takes the names of the parsed payload
    and of its JSON text.
    """
    doc, payload_text = F.col(doc_col), F.col(payload_col)
    root = F.array(F.struct(F.array().cast("array<int>").alias("path"), doc.alias("part")))
    init = F.struct(
        F.array().cast(f"array<{ATTACHMENT_TYPE}>").alias("found"),
        root.cast(_FRONTIER_TYPE).alias("frontier"),
    )

    def visit(acc: Column, x: Column) -> Column:
        # One test per part: emit it, or queue its children for the next level.
        emitted = F.struct(
            F.array_append(acc["found"], _attachment_record(x["path"], x["part"])).alias("found"),
            acc["frontier"].alias("frontier"),
        )
        kids = F.transform(
            children(x["part"]),
            lambda c, i: F.struct(F.concat(x["path"], F.array(i)).alias("path"), c.alias("part")),
        )
        entered = F.struct(
            acc["found"].alias("found"), F.concat(acc["frontier"], kids).alias("frontier")
        )
        return F.when(is_attachment(x["part"]), emitted).otherwise(entered)

    def level(acc: Column, _level: Column) -> Column:
        start = F.struct(
            acc["found"].alias("found"), F.array().cast(_FRONTIER_TYPE).alias("frontier")
        )
        return F.aggregate(acc["frontier"], start, visit)

    walked = F.aggregate(F.sequence(F.lit(1), depth_bound(payload_text)), init, level)
    return F.when(doc.isNotNull(), F.sort_array(walked["found"]))


@per_application
def tree_profile(doc_col: str, payload_col: str) -> Column:
    """Shape of the whole tree: struct(depth, n_parts, n_inline_images).

    ``depth`` counts parts on the longest root-to-leaf path (a lone root is 1), ``n_parts``
    counts every part including the root, ``n_inline_images`` counts named inline images.
    """
    doc, payload_text = F.col(doc_col), F.col(payload_col)
    init = F.struct(
        F.array(doc).cast(_EMPTY_VARIANTS).alias("frontier"),
        F.lit(0).alias("depth"),
        F.lit(0).alias("n_parts"),
        F.lit(0).alias("n_inline_images"),
    )

    def step(acc: Column, _level: Column) -> Column:
        frontier = acc["frontier"]
        n = F.size(frontier)
        inline = F.size(F.filter(frontier, lambda p: has_filename(p) & is_inline_image(p)))
        return F.struct(
            F.flatten(F.transform(frontier, children)).alias("frontier"),
            F.when(n > 0, acc["depth"] + 1).otherwise(acc["depth"]).alias("depth"),
            (acc["n_parts"] + n).alias("n_parts"),
            (acc["n_inline_images"] + inline).alias("n_inline_images"),
        )

    walked = F.aggregate(F.sequence(F.lit(1), depth_bound(payload_text)), init, step)
    return F.when(
        doc.isNotNull(),
        F.struct(
            walked["depth"].alias("depth"),
            walked["n_parts"].alias("n_parts"),
            walked["n_inline_images"].alias("n_inline_images"),
        ),
    )


@per_application
def named_parts(doc_col: str, payload_col: str) -> Column:
    """Filenames of every named part in the whole tree, attachments or not."""
    doc, payload_text = F.col(doc_col), F.col(payload_col)
    init = F.struct(
        F.array(doc).cast(_EMPTY_VARIANTS).alias("frontier"),
        F.array().cast("array<string>").alias("names"),
    )

    def step(acc: Column, _level: Column) -> Column:
        frontier = acc["frontier"]
        names = F.transform(F.filter(frontier, has_filename), lambda p: _text(p, "$.filename"))
        return F.struct(
            F.flatten(F.transform(frontier, children)).alias("frontier"),
            F.concat(acc["names"], names).alias("names"),
        )

    walked = F.aggregate(F.sequence(F.lit(1), depth_bound(payload_text)), init, step)
    return F.coalesce(walked["names"], F.array().cast("array<string>"))
