"""Interleaving sources at target weights by hierarchical Pfair scheduling.

Each source is cut into blocks of equal text size. Sources are merged in pairs, lightest first, into
supertasks until one is left. Between the two members of a pair, with weights in proportion w to 1 - w,
the i-th block of the first runs in its Pfair window, from floor((i-1)/w) on and before ceil(i/w), and
the second takes the other slots. So a block's slot follows from its number by one division per pair,
for any number of sources. As the lightest merge first, a pair never holds more than two thirds of the
pair above it, which keeps every source within two blocks of its share in every prefix of the mix.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillake.llm.shared import running_total

BLOCK_CHARS = 1 << 18
#: Weights are whole multiples of one part in so many.
PARTS = 1 << 30


def slot_steps(weights: Mapping[str, float]) -> dict[str, list[tuple[int, int, int]]]:
    """For each source the steps (w, t, c) that lead from a block's number to its slot.

    Each step turns n into (n * t + c) // w: the place in a pair of weight t of the n-th block of
    its member of weight w.
    """
    total = sum(weights.values())
    names = sorted(weights)
    waiting = [(max(1, round(weights[s] / total * PARTS)), node) for node, s in enumerate(names)]
    heapq.heapify(waiting)
    above: dict[int, tuple[int, tuple[int, int, int]]] = {}
    for pair in range(len(names), 2 * len(names) - 1):
        (a, first), (b, second) = heapq.heappop(waiting), heapq.heappop(waiting)
        both, half = a + b, (a + b) // 2
        above[first] = pair, (a, both, both - 1 - half)
        above[second] = pair, (b, both, half)
        heapq.heappush(waiting, (both, pair))
    steps: dict[str, list[tuple[int, int, int]]] = {}
    for node, source in enumerate(names):
        steps[source] = []
        while node in above:
            node, step = above[node]
            steps[source].append(step)
    return steps


def _source(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _placed(docs: DataFrame, carry: list[str], weights: Mapping[str, float] | None,
            block_chars: int, flatten: float) -> DataFrame:
    """``row`` (a struct of the carried columns) with its ``slot`` and ``place``."""
    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    sizes = {r["s"]: float(r["n"]) for r in
             docs.groupBy(_source("source").alias("s")).agg(F.sum(size).alias("n")).collect()}
    wanted = ({s: weights.get(s, min(weights.values())) for s in sizes} if weights
              else {s: n ** flatten for s, n in sizes.items()})
    plan = docs.sparkSession.createDataFrame(
        list(slot_steps(wanted).items()), "of string, steps array<struct<w:long,t:long,c:long>>")
    rows = docs.select(F.struct(*carry).alias("row"), _source("source").alias("of"),
                       "doc_id", size.cast("long").alias("size"))
    spread = [F.col("doc_id"), F.col("size")]
    placed = running_total(rows, F.col("of"), F.col("size"), spread,
                           [F.xxhash64(*spread), *spread], "before")
    # Slots of half a block, as a source may be two slots off its share.
    numbered = placed.join(F.broadcast(plan), "of").withColumn(
        "nth", F.floor(F.col("before") / (block_chars / 2)))
    # n * t could overflow where the slot does not, so whole multiples of w are taken out first.
    slot = F.expr("aggregate(steps, nth, (n, s) -> n div s.w * s.t + (n % s.w * s.t + s.c) div s.w)")
    return numbered.select("row", slot.alias("slot"), F.col("before").alias("place"))


def mix_report(docs: DataFrame, weights: Mapping[str, float] | None = None,
               block_chars: int = BLOCK_CHARS, flatten: float = 0.7) -> DataFrame:
    """Each row's ``doc_id`` and ``source`` with its ``slot`` and ``place`` in the mix.

    The mix is the rows in order of slot, then place. Until a source runs out, every prefix of slots
    holds its share to within ``block_chars``. ``weights`` maps source names to target weights; a
    source that it doesn't name is served as if it had the smallest one. Without it, a source weighs
    its text size to the power ``flatten``, which lifts small sources. Every row appears once: when a
    source runs out, its slots stay empty and the others keep their proportions. Null sources count
    as the source named "". Within a source, rows are in hash order; a row belongs to the slot in
    which its text begins. An empty table gives no rows.
    """
    return _placed(docs, ["doc_id", "source"], weights, block_chars, flatten).select(
        "row.*", "slot", "place")


def mixed(docs: DataFrame, weights: Mapping[str, float] | None = None,
          block_chars: int = BLOCK_CHARS, flatten: float = 0.7, slot: str | None = None) -> DataFrame:
    """The rows of ``docs`` with all their columns, sorted into the order of ``mix_report``.

    ``slot`` names a column to add, which holds the slot of each row.
    """
    ordered = _placed(docs, docs.columns, weights, block_chars, flatten)
    return (ordered.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place")
            .select("row.*", *([F.col("slot").alias(slot)] if slot else [])))
