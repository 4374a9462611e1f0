"""RFC 2047 encoded-word decoding for subjects, senders and filenames.

Spark's ``decode`` knows only a handful of charsets and raises on bad bytes, so decoding runs in
an Arrow-batched pandas UDF built on the standard library codecs. The UDF only sees values that
contain ``=?``; every other value passes through untouched on the JVM side.

Rules:

* ``B`` and ``Q`` words are decoded; a run of adjacent words in one charset is joined as bytes
  before decoding, so a character split across two words survives;
* whitespace between two adjacent encoded words disappears, any other text is kept as is,
  folding whitespace included;
* an unknown charset is read as UTF-8, and undecodable bytes become U+FFFD;
* a word whose base64 cannot be decoded is kept as written.
"""

from __future__ import annotations

import codecs
import re
from email.errors import HeaderParseError
from email.header import decode_header as split_header

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WORD = r"=\?[^?]*\?[BbQq]\?.*?\?="
#: Encoded words with nothing but white space between them.
_RUN = re.compile(rf"{_WORD}(?:\s+{_WORD})*")


def _codec(charset: str) -> str | None:
    """The charset's codec, UTF-8 for an unnamed one, or None if it can't decode text."""
    try:
        return codecs.lookup(charset or "utf-8").name if "a".encode(charset or "utf-8") else None
    except (LookupError, ValueError):
        return None


def _readable(word: str) -> bool:
    try:
        split_header(word)
    except HeaderParseError:
        return False
    return True


def decode_words(raw: str) -> tuple[str, bool, bool]:
    """Decode ``raw``; returns (text, has an encoded word, has a word in an unknown charset)."""
    charsets: list[str | None] = []

    def decode_run(run: re.Match) -> str:
        broken = next((w for w in re.finditer(_WORD, run[0]) if not _readable(w[0])), None)
        if broken:  # stays as written, with the white space around it
            before, after = run[0][:broken.start()], run[0][broken.end():]
            return _RUN.sub(decode_run, before) + broken[0] + _RUN.sub(decode_run, after)
        text = ""
        for data, charset in split_header(" ".join(run[0].split())):
            charsets.append(_codec(charset or ""))
            text += data.decode(charsets[-1] or "utf-8", errors="replace")
        return text

    text = _RUN.sub(decode_run, raw)
    return text, bool(charsets), None in charsets


_DECODED = T.StructType(
    [
        T.StructField("decoded", T.StringType()),
        T.StructField("has_words", T.BooleanType()),
        T.StructField("unknown_charset", T.BooleanType()),
    ]
)


@F.pandas_udf(_DECODED)
def _decode_batch(values: pd.Series) -> pd.DataFrame:
    decoded, has_words, unknown = [], [], []
    for v in values:
        if v is None:
            decoded.append(None)
            has_words.append(None)
            unknown.append(None)
        else:
            text, found, bad = decode_words(v)
            decoded.append(text)
            has_words.append(found)
            unknown.append(bad)
    return pd.DataFrame({"decoded": decoded, "has_words": has_words, "unknown_charset": unknown})


def decode_details(raw: Column) -> Column:
    """struct(decoded, has_words, unknown_charset); values without ``=?`` skip Python."""
    result = _decode_batch(F.when(raw.contains("=?"), raw))
    return F.struct(
        F.coalesce(result["decoded"], raw).alias("decoded"),
        F.coalesce(result["has_words"], F.lit(False)).alias("has_words"),
        F.coalesce(result["unknown_charset"], F.lit(False)).alias("unknown_charset"),
    )


def decode_header(raw: Column) -> Column:
    """Decoded header text; null stays null."""
    return decode_details(raw)["decoded"]


#: A name is decoded only when it holds a complete encoded word with a named charset.
_NAME_WORD = re.compile(r"=\?[^?]+\?[BbQq]\?[^?]*\?=")


def decode_name(name: str | None) -> str | None:
    """Decode a file name when it contains an encoded word; other names pass unchanged."""
    if name is None or not _NAME_WORD.search(name):
        return name
    return decode_words(name)[0]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _decode_name_arrays(arrays: pd.Series) -> pd.Series:
    return pd.Series(
        [None if a is None else [decode_name(n) for n in a] for a in arrays], dtype=object
    )


def decode_names(names: Column) -> Column:
    """Decode every name of an array of file names; arrays without ``=?`` skip Python."""
    needs = F.exists(names, lambda n: F.coalesce(n.contains("=?"), F.lit(False)))
    return F.coalesce(_decode_name_arrays(F.when(needs, names)), names)
