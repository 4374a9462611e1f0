"""Reuse of large column expressions.

The MIME walk, the naming rules and the search terms are big expression trees; building them
from Python costs hundreds of JVM calls. They depend only on column names, so each is built once
per Spark application and reused by every job.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark import SparkContext


def per_application(builder: Callable) -> Callable:
    """Memoize a Column builder whose arguments are plain values (column names, literals)."""
    built: dict = {}

    @functools.wraps(builder)
    def cached(*args):
        sc = SparkContext._active_spark_context
        key = (id(sc), sc.applicationId if sc is not None else None, args)
        if key not in built:
            built[key] = builder(*args)
        return built[key]

    return cached
