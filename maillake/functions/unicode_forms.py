"""Unicode normal form C, which Spark's string functions lack.

The Arrow-batched UDF only sees values with characters beyond ASCII; all others are composed already.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _compose(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC")


def composed(text: Column) -> Column:
    """``text`` with letters and their marks composed where Unicode has one character for both."""
    return F.coalesce(_compose(F.when(F.regexp_like(text, F.lit(r"[^\x00-\x7F]")), text)), text)
