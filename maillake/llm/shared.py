"""Helpers shared by the corpus operators: stored intermediate tables, running totals, batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maillake.session import scratch_dir, ship_package

#: Characters of text that a Python worker handles at once; one longer text comes alone.
BATCH_CHARS = 4_000_000


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then read stored rows instead of repeating expensive work, and a lost executor
    costs only the tasks it was running.
    """
    path = f"{scratch_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_workers(df: DataFrame) -> DataFrame:
    """``df``, after making this package importable by the Python workers of its session."""
    ship_package(df.sparkSession)
    return df


def running_total(df: DataFrame, key: Column, value: Column, spread: list[Column],
                  order: list[Column], name: str, buckets: int = 64,
                  bucket: Column | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come before this one in its key.

    Rows of a key are ordered by a hash bucket of ``spread``, then by ``order``. Each bucket is
    summed in a task of its own and shifted by the totals of the buckets before it, so a key
    that holds most of the table is still spread over ``buckets`` tasks. ``bucket`` takes the place
    of the hash bucket; with one from ``range_bucket``, rows are in ``order`` throughout.
    """
    if bucket is None:
        bucket = F.pmod(F.xxhash64(*spread), F.lit(buckets))
    rows = df.select(F.struct(*df.columns).alias("row"), key.alias("k"), value.alias("v"),
                     bucket.alias("b"),
                     *[c.alias(f"o{i}") for i, c in enumerate(order)])
    before = Window.partitionBy("k", "b").orderBy(*[f"o{i}" for i in range(len(order))])
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("k").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        rows.groupBy("k", "b").agg(F.sum("v").alias("v"))
        .select(F.col("k").alias("k2"), F.col("b").alias("b2"),
                F.coalesce(F.sum("v").over(earlier), F.lit(0)).alias("shift"))
    )
    summed = rows.withColumn("inner", F.coalesce(F.sum("v").over(before), F.lit(0)))
    same = F.col("k").eqNullSafe(F.col("k2")) & (F.col("b") == F.col("b2"))
    return summed.join(shifts, same).select(
        "row.*", (F.col("inner") + F.col("shift")).cast("long").alias(name))


def range_bucket(df: DataFrame, column: str, buckets: int = 64) -> Column:
    """The number, in order of ``column``, of one of about ``buckets`` ranges with equally many rows."""
    cuts = df.agg(F.percentile_approx(column, [i / buckets for i in range(1, buckets)])).first()[0]
    return F.size(F.filter(F.lit(sorted(set(cuts or [0]))), lambda cut: cut < F.col(column)))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                ) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of record batches with their texts (null: empty), of bounded total length."""
    for batch in batches:
        texts = batch.column(column)
        start = size = 0
        rows: list[str] = []
        for i in range(batch.num_rows):
            text = texts[i].as_py() or ""
            if rows and size + len(text) > BATCH_CHARS:
                yield batch.slice(start, len(rows)), rows
                start, size, rows = i, 0, []
            rows.append(text)
            size += len(text)
        if rows:
            yield batch.slice(start, len(rows)), rows


def in_batches(make_rows: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]],
               columns: list[tuple[str, pa.DataType]]) -> Callable:
    """A function for ``mapInArrow`` from one that yields rows, which are sent on in small batches."""
    schema = pa.schema(columns)

    def batched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for row in make_rows(batches):
            rows.append(row)
            size += sum(len(value) for value in row if hasattr(value, "__len__"))
            if size > BATCH_CHARS or len(rows) == 8192:
                yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    return batched
