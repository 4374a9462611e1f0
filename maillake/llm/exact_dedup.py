"""Exact duplicates behind a Bloom filter, so that unique documents never shuffle.

The first pass counts one 64-bit hash per text and puts those that repeat into a Bloom filter sized
by their number. The second pass tests every text against it: only texts that may be repeated go
through a shuffle, where equal SHA-256 digests meet. Every other text is certainly unique and passes
straight through. When the repeated texts outgrow the largest filter, more unique texts take the
shuffle as well, and the result stays the same.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillake.llm.shared import materialize

#: The filter has blocks of 4 kB, at least 16 bits for each repeated hash, and at most 128 MB.
BLOCK_BITS = 1 << 15
MOST_BITS = 1 << 30
#: Texts that hold at least one row in so many; there can't be more such texts than this.
HOT_SHARE = 1000


class RepeatedFilter(NamedTuple):
    """Bitmap blocks (``block``, ``bits``) of a Bloom filter of ``size`` bits."""

    blocks: DataFrame
    size: int


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _positions(mixed: Column, size: int) -> list[Column]:
    """Two positions of a hash, both in one block so that one lookup finds them.

    Positions count from 1, as Spark's bitmap buckets do, so that each block is one bucket.
    """
    first = F.pmod(mixed, F.lit(size))
    second = F.pmod(F.shiftrightunsigned(mixed, 40), F.lit(BLOCK_BITS))
    return [first + 1, first - first % BLOCK_BITS + second + 1]


def _bit(block: Column, position: Column) -> Column:
    at = F.bitmap_bit_position(position)
    byte = F.conv(F.hex(F.substring(block, (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]),
                                        (at % 8 + 1).cast("int"))) != 0


def repeated_filter(digests: DataFrame) -> RepeatedFilter:
    """A filter of the hashes that the ``digest`` column holds twice or more."""
    hashes = digests.groupBy(F.xxhash64("digest").alias("hash")).count().filter("count > 1")
    hashes = materialize(hashes.select("hash"), "repeated-hashes")
    size = min(max(1 << (16 * hashes.count()).bit_length(), BLOCK_BITS), MOST_BITS)
    hits = hashes.select(F.explode(F.array(*_positions(F.col("hash"), size))).alias("position"))
    return RepeatedFilter(hits.groupBy(F.bitmap_bucket_number("position").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bits")), size)


def mark_repeated(rows: DataFrame, known: RepeatedFilter) -> DataFrame:
    """Add ``repeated``: whether the row's ``digest`` may occur more than once."""
    first, second = _positions(F.xxhash64("digest"), known.size)
    found = rows.join(F.broadcast(known.blocks), F.bitmap_bucket_number(first) == F.col("block"), "left")
    both = F.coalesce(_bit(F.col("bits"), first) & _bit(F.col("bits"), second), F.lit(False))
    return found.select(*rows.columns, both.alias("repeated"))


def duplicate_report(docs: DataFrame) -> DataFrame:
    """For every row: which row of its equal texts stays, and how many there are.

    The largest ``doc_id`` stays (a null one only if there is no other). Rows that share text and
    id are copies as well and one of them stays. A null text counts as empty; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    digests = materialize(docs.select("doc_id", _digest(F.col("text")).alias("digest")), "digests")
    marked = materialize(mark_repeated(digests, repeated_filter(digests)), "marked")
    single = marked.filter("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    same = materialize(marked.filter("repeated").groupBy("digest", "doc_id").count(), "copies")
    groups = same.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.sum("count").alias("group_size"))
    # The few texts with very many copies meet their copies where these lie.
    hot = materialize(groups.filter(F.col("group_size") * HOT_SHARE >= digests.count()), "hot-texts")
    rest = same.join(F.broadcast(hot.select("digest")), "digest", "left_anti").join(groups, "digest")
    each = same.join(F.broadcast(hot), "digest").unionByName(rest).withColumn(
        "nth", F.explode(F.sequence(F.lit(1), "count")))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)
    return single.unionByName(each.select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256")))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each text, that with the largest ``doc_id``, with all its columns."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), _digest(F.col("text")).alias("digest"))
    digests = materialize(rows.select("digest"), "digests")
    known = repeated_filter(digests)
    marked = mark_repeated(rows, known._replace(blocks=materialize(known.blocks, "filter")))
    best = (marked.filter("repeated").groupBy("digest")
            .agg(F.max_by("row", F.struct("row.doc_id")).alias("row")))
    return marked.filter("not repeated").select("row.*").unionByName(best.select("row.*"))
