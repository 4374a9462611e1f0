"""File name expressions: safe names, extensions and unique names within a message.

All of it runs on the JVM with built-in string functions; only encoded words in a name go
through the shared RFC 2047 decoder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from maillake.functions.cache import per_application
from maillake.functions.mime import strip_unicode

#: Name of the per-message manifest; no attachment may take it.
MANIFEST_NAME = "_manifest.json"

#: Byte budget of a safe name: 255 bytes of a path component minus 8 kept for a collision suffix.
MAX_NAME_BYTES = 247

#: Characters that make a key hostile to URL parsers; each becomes "_" in a file name.
FORBIDDEN_NAME_CHARS = '?#%{}^[]<>~|"`'

def split_extension(name: Column) -> tuple[Column, Column]:
    """(stem, extension): the extension starts at the last dot, leading dots never start one."""
    lead = F.regexp_extract(name, r"^(\.*)", 1)
    rest = F.substring(name, F.length(lead) + 1, F.length(name))
    ext = F.regexp_extract(rest, r"(\.[^.]*)\z", 1)
    stem = F.substring(name, F.lit(1), F.length(name) - F.length(ext))
    return stem, ext


def cut_to_bytes(text: Column, max_bytes: Column) -> Column:
    """Longest prefix of ``text`` within ``max_bytes`` UTF-8 bytes, never splitting a character."""
    raw = F.encode(text, "UTF-8")
    candidates = [
        F.try_validate_utf8(F.substring(raw, F.lit(1), max_bytes - F.lit(k)).cast("string"))
        for k in range(4)
    ]
    return F.when(F.octet_length(text) <= max_bytes, text).otherwise(F.coalesce(*candidates))


def cap_name(name: Column) -> Column:
    """Cap a name at ``MAX_NAME_BYTES`` bytes, cutting the stem and keeping the extension."""
    stem, ext = split_extension(name)
    budget = F.lit(MAX_NAME_BYTES)
    stem_budget = budget - F.octet_length(ext)
    return (
        F.when(F.octet_length(name) <= budget, name)
        .when(stem_budget <= 0, cut_to_bytes(name, budget))
        .otherwise(F.concat(cut_to_bytes(stem, stem_budget), ext))
    )


def clean_name(decoded_filename: Column) -> Column:
    """Keep the text after the last ``/`` or ``\\``, delete control characters, delete every
    ``..`` in one left-to-right pass, then strip Unicode whitespace."""
    name = F.coalesce(decoded_filename, F.lit(""))
    name = F.regexp_extract(name, r"([^/\\]*)\z", 1)
    name = F.regexp_replace(name, r"[\x00-\x1f\x7f]", "")
    return strip_unicode(F.replace(name, F.lit(".."), F.lit("")))


def fallback_or_replace(cleaned: Column, position: Column) -> Column:
    """``attachment_<position>`` for a name of dots only (or empty); otherwise the name with
    each URL-hostile character replaced by ``_``."""
    return F.when(
        cleaned.rlike(r"^\.*\z"), F.concat(F.lit("attachment_"), position.cast("string"))
    ).otherwise(F.translate(cleaned, FORBIDDEN_NAME_CHARS, "_" * len(FORBIDDEN_NAME_CHARS)))


def safe_name(decoded_filename: Column, position: Column) -> Column:
    """Traversal-safe, URL-safe name of at most 247 bytes, for one name.

    Takes the filename with encoded words already decoded (``decode_names``; a Python UDF
    cannot run inside array functions). Jobs use ``safe_names``, which stages the same steps
    so that no step is evaluated twice.
    """
    return cap_name(fallback_or_replace(clean_name(decoded_filename), position))


@per_application
def safe_names(decoded_col: str) -> Column:
    """Safe names of an array column of decoded filenames; position ``i`` falls back to
    ``attachment_<i+1>``. Each step is its own array pass, so every step runs once per name."""
    decoded = F.col(decoded_col)
    cleaned = F.transform(decoded, clean_name)
    based = F.transform(cleaned, lambda n, i: fallback_or_replace(n, i + 1))
    return F.transform(based, cap_name)


def unique_names(names: Column) -> Column:
    """Make an array of names unique, in order, with the manifest name taken from the start.

    A free name is kept; a taken one gets the smallest ``_<n>`` before its extension that is
    free. Among ``size(taken) + 1`` candidates at least one is free, so the search is exact.
    """

    def step(taken: Column, name: Column) -> Column:
        stem, ext = split_extension(name)
        candidates = F.transform(
            F.sequence(F.lit(1), F.size(taken) + 1),
            lambda n: F.concat(stem, F.lit("_"), n.cast("string"), ext),
        )
        first_free = F.get(F.filter(candidates, lambda c: ~F.array_contains(taken, c)), 0)
        chosen = F.when(F.array_contains(taken, name), first_free).otherwise(name)
        return F.array_append(taken, chosen)

    taken = F.aggregate(names, F.array(F.lit(MANIFEST_NAME)), step)
    return F.slice(taken, 2, F.size(names))


def extension_of(name: Column) -> Column:
    """Lower-cased text after the last dot, or empty when there is none."""
    return F.lower(F.regexp_extract(name, r"\.([^.]*)\z", 1))
