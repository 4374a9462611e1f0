"""Packing tokenized documents into fixed-length training sequences by linear grouping.

The number of pieces of each length (at most ``capacity`` different lengths) is all that a plan
needs. Long lengths are put into groups of equal cardinality and rounded up to the longest of
their group; a linear program chooses how many sequences to lay out in each combination of the
few rounded lengths; actual lengths are substituted; the rest goes, longest first, to the
sequence that it fits best. The plan is then joined back to the pieces by their rank within their
length, so no task ever holds more than its share of the pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillake.llm.shared import materialize, range_bucket, running_total, text_slices, with_workers
from maillake.llm.tokens import ChunkEncoder, encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, turn long"
#: Parts of an ordered table that are laid out one after another.
STRETCHES = 16


class Layout(NamedTuple):
    """Sequences filled alike: runs of (length, times), and how many sequences there are."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int,
                 order: str | None = None, keep_cache: bool = True) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document, each document closed by ``end_id``.

    Only the first piece of a document may be shorter than ``capacity`` when there are several.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned 32-bit integers.
    ``turn`` is the document's value of the column ``order`` (0 without one, or if it is null).
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(definition) if keep_cache else ChunkEncoder(definition)
        for batch, texts in text_slices(batches):
            ids, sizes = tokens.encode(texts)
            rows, piece, start, length, crc = [], [], [], [], []
            at = 0
            for row, size in enumerate(sizes.tolist()):
                whole = np.append(ids[at:at + size], np.uint32(end_id)).astype("<u4")
                at += size
                edges = [0, *range((size % capacity) + 1, size + 2, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(whole[a:b]))
            of = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of),
                 pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                 batch.column("turn").take(of)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "turn"])

    turn = F.coalesce(F.col(order).cast("long"), F.lit(0)) if order else F.lit(0)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"),
                       turn.cast("long").alias("turn"))
    return with_workers(rows).mapInArrow(cut, PIECES)


def _best_column(sizes: list[int], values: np.ndarray, capacity: int) -> np.ndarray:
    """The combination of sizes within ``capacity`` that is worth most."""
    worth, taken = [np.zeros(capacity + 1)], []
    for _ in range(capacity // min(sizes)):
        best, item = worth[-1].copy(), np.full(capacity + 1, -1)
        for j, size in enumerate(sizes):
            more = worth[-1][:capacity + 1 - size] + values[j]
            better = more > best[size:] + 1e-12
            best[size:][better] = more[better]
            item[size:][better] = j
        worth.append(best)
        taken.append(item)
    column, left = np.zeros(len(sizes)), capacity
    for item in reversed(taken):
        if item[left] >= 0:
            column[item[left]] += 1
            left -= sizes[item[left]]
    return column


def configurations(sizes: list[int], demands: list[int], capacity: int,
                   steps: int = 500) -> list[tuple[np.ndarray, int]]:
    """How many sequences to fill in each combination of a few sizes, by column generation.

    The fractional optimum is rounded down; what that leaves over is packed later.
    """
    columns = np.diag([float(capacity // size) for size in sizes])
    need = np.array(demands, float)
    used = np.linalg.solve(columns, need)
    for _ in range(steps):
        values = np.linalg.solve(columns.T, np.ones(len(sizes)))
        column = _best_column(sizes, values, capacity)
        if values @ column <= 1 + 1e-6:
            break
        change = np.linalg.solve(columns, column)
        ratios = np.where(change > 1e-9, used / np.maximum(change, 1e-9), np.inf)
        columns[:, int(np.argmin(ratios))] = column
        used = np.maximum(np.linalg.solve(columns, need), 0)
    return [(columns[:, j].astype(int), int(used[j] + 1e-7)) for j in range(len(sizes))]


def _substitute(groups: list[deque], chosen: list[tuple[np.ndarray, int]]) -> list[Layout]:
    """Fill the chosen combinations with the actual lengths of each group, longest first."""
    layouts = []
    for column, times in chosen:
        need = [(groups[j], int(n)) for j, n in enumerate(column) if n]
        while times > 0 and need:
            if any(sum(c for _, c in group) < n for group, n in need):
                break
            alike = min(times, *(group[0][1] // n for group, n in need)) if need else 0
            runs: Counter = Counter()
            for group, n in need:
                left = n * max(alike, 1)
                while left:
                    size, count = group[0]
                    part = min(left, count)
                    runs[size] += part // max(alike, 1)
                    left -= part
                    group[0] = (size, count - part)
                    if count == part:
                        group.popleft()
            layouts.append(Layout(tuple(runs.items()), max(alike, 1)))
            times -= max(alike, 1)
    return layouts


def _best_fit(layouts: list[Layout], rest: Counter, capacity: int) -> list[Layout]:
    """Put the remaining lengths, longest first, where the least room is left.

    Sequences filled alike are handled together: the tightest one that a length fits stays the
    tightest until that length no longer fits.
    """
    room: dict[int, list[Layout]] = {}
    gaps: list[int] = []

    def put(layout: Layout) -> None:
        gap = capacity - sum(size * times for size, times in layout.runs)
        if gap not in room:
            room[gap] = []
            insort(gaps, gap)
        room[gap].append(layout)

    for layout in layouts:
        put(layout)
    for size in sorted(rest, reverse=True):
        left = rest[size]
        while left:
            at = bisect_left(gaps, size)
            if at < len(gaps):
                gap = gaps[at]
                layout = room[gap].pop()
                if not room[gap]:
                    del room[gap]
                    gaps.pop(at)
            else:
                gap, layout = capacity, Layout((), left)
            each = min(gap // size, left)
            filled = min(layout.sequences, left // each)
            put(Layout((*layout.runs, (size, each)), filled))
            left -= each * filled
            if layout.runs and layout.sequences > filled:
                put(Layout(layout.runs, layout.sequences - filled))
    return [layout for same in room.values() for layout in same]


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 320) -> list[Layout]:
    """Layouts that hold ``counts[length]`` pieces of every length in few sequences.

    Lengths over a third of ``capacity`` are grouped. More groups round lengths up by less and take
    the driver longer.
    """
    small = capacity // 3
    large = [(size, counts[size]) for size in sorted(counts, reverse=True) if size > small]
    rest = Counter({size: n for size, n in counts.items() if size <= small})
    layouts: list[Layout] = []
    if large:
        share = -(-sum(n for _, n in large) // groups)
        grouped: list[deque] = [deque()]
        room = share
        for size, n in large:
            while n:
                if not room:
                    grouped.append(deque())
                    room = share
                part = min(n, room)
                grouped[-1].append((size, part))
                n -= part
                room -= part
        sizes = [group[0][0] for group in grouped]
        demands = [sum(n for _, n in group) for group in grouped]
        layouts = _substitute(grouped, configurations(sizes, demands, capacity))
        for group in grouped:
            for size, n in group:
                rest[size] += n
    return _best_fit(layouts, rest, capacity)


def _places(layouts: list[Layout]) -> list[tuple[int, int, int, int, int, int]]:
    """For ranks [from, to) within a length: first sequence, pieces per sequence, offset."""
    taken: Counter = Counter()
    places, first = [], 0
    for runs, sequences in layouts:
        offset = 0
        for size, times in runs:
            start = taken[size]
            taken[size] += times * sequences
            places.append((size, start, taken[size], first, times, offset))
            offset += size * times
        first += sequences
    return places


def _in_stretches(layouts: list[Layout]) -> list[Layout]:
    """The same sequences, with those of every layout dealt evenly over ``STRETCHES`` parts.

    Pieces that are ranked in order then share a sequence with pieces from about the same part.
    """
    return [Layout(runs, n) for k in range(STRETCHES) for i, (runs, sequences) in enumerate(layouts)
            if (n := (sequences * (k + 1) + i % STRETCHES) // STRETCHES
                - (sequences * k + i % STRETCHES) // STRETCHES)]


def _in_order(packed: DataFrame) -> DataFrame:
    """Number the sequences by the ``turn`` of their longest piece."""
    packed = materialize(packed, "packed")
    sequences = materialize(packed.groupBy(F.col("sequence_id").alias("old")).agg(
        F.max(F.struct("length", "turn"))["turn"].alias("turn")), "sequences")
    numbered = running_total(sequences, F.lit(0), F.lit(1), [], [F.col("turn"), F.col("old")], "new",
                             bucket=range_bucket(sequences, "turn"))
    return packed.join(numbered.select("old", "new"), F.col("sequence_id") == F.col("old")).withColumn(
        "sequence_id", F.col("new")).drop("old", "new")


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048,
                   end_id: int = 0, order: str | None = None, keep_cache: bool = True) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    ``definition`` is the text of a tokenizer's definition file. A null text counts as empty and
    still takes its end id. Rows that repeat, also with the same or no ``doc_id``, are packed
    each; other columns are ignored. An empty table gives no rows. The driver handles one count
    per length and the layouts made from them, whose number depends on ``capacity`` alone.

    ``order`` names a whole-number column by which documents should follow each other. Pieces of
    equal length do so exactly, and sequences are numbered by the order of their longest piece.
    Workers keep the ids of common words for their next task unless ``keep_cache`` is false, which
    leaves more memory to later steps of the same application.
    """
    pieces = materialize(
        token_pieces(docs, definition, capacity, end_id, order, keep_cache), "token-pieces")
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    layouts = plan_sequences(counts, capacity)
    places = pieces.sparkSession.createDataFrame(
        _places(_in_stretches(layouts) if order else layouts),
        "size long, rank_from long, rank_to long, first long, times long, at long")
    spread = [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")]
    ranked = running_total(pieces, F.col("length"), F.lit(1), spread, [F.col("turn"), *spread], "rank",
                           bucket=range_bucket(pieces, "turn") if order else None)
    inside = ((F.col("length") == F.col("size")) & (F.col("rank") >= F.col("rank_from"))
              & (F.col("rank") < F.col("rank_to")))
    nth = F.col("rank") - F.col("rank_from")
    packed = ranked.join(F.broadcast(places), inside).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "turn",
        (F.col("first") + F.floor(nth / F.col("times"))).cast("long").alias("sequence_id"),
        (F.col("at") + nth % F.col("times") * F.col("length")).alias("offset"))
    return (_in_order(packed) if order else packed).drop("turn")
