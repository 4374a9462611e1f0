"""Strict base64url decoding on the JVM.

Bodies use the URL-safe alphabet (``A-Z a-z 0-9 - _``), usually without ``=`` padding. Spark's
``unbase64`` silently returns wrong bytes for ``-`` and ``_``, so the text is checked first and
translated to the standard alphabet before decoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid(data: Column) -> Column:
    """Alphabet and length check: a core length of 4n+1 can never be valid; padding, when
    present, must complete the last group exactly."""
    core_len = F.length(F.regexp_replace(data, r"=+\z", ""))
    pad = F.length(data) - core_len
    needed = F.pmod(F.lit(4) - F.pmod(core_len, F.lit(4)), F.lit(4))
    return (
        data.rlike(r"^[A-Za-z0-9_-]*={0,2}\z")
        & (F.pmod(core_len, F.lit(4)) != 1)
        & ((pad == 0) | (pad == needed))
    )


def decode(data: Column) -> Column:
    """Decoded bytes of base64url text, or null when the text is not valid base64url."""
    core = F.regexp_replace(data, r"=+\z", "")
    padding = F.repeat(F.lit("="), F.pmod(F.lit(4) - F.pmod(F.length(core), F.lit(4)), F.lit(4)))
    standard = F.concat(F.translate(core, "-_", "+/"), padding)
    return F.when(is_valid(data), F.unbase64(standard))
