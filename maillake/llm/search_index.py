"""An inverted index of documents in shards, with its postings compressed in blocks.

A shard holds the documents of one stretch of a task's input, at most ``SHARD_TERMS`` term occurrences
unless one text has more. Its documents are numbered in order of id and divided into blocks. For each
term and block the index has one row: the documents' numbers and the term's occurrences there, as
variable-length integers, with the largest occurrence count and the smallest document length, from which
a search can bound the scores of a block without decompressing it. One more row per block, without a
term, lists the documents' ids and lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillake.llm.shared import materialize, text_slices, with_workers

SHARD_TERMS = 1 << 22
BLOCK_DOCS = 1024
#: Bytes of a text whose terms are held as Python objects at once.
PIECE_BYTES = 1 << 22

INDEX = ("shard long, block int, term binary, n_docs int, most int, shortest long, postings binary, "
         "doc_ids array<long>, lengths array<long>")
_ARROW = pa.schema([
    ("shard", pa.int64()), ("block", pa.int32()), ("term", pa.binary()), ("n_docs", pa.int32()),
    ("most", pa.int32()), ("shortest", pa.int64()), ("postings", pa.binary()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])

#: Every ASCII character that is neither letter nor digit becomes a blank, and A-Z become a-z.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: str) -> Iterator[list[bytes]]:
    """Terms of a text in order, in lists of bounded length: letters, digits and all beyond ASCII."""
    data = text.encode().translate(_PLAIN)
    start = 0
    while start < len(data):
        end = len(data) if len(data) - start <= PIECE_BYTES else data.rfind(b" ", start, start + PIECE_BYTES)
        if end < 0:
            end = data.find(b" ", start)
            end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end + 1


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers from 0 as bytes of seven bits each, lowest first; and where each number ends.

    The top bit of a byte says that the number goes on.
    """
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 64, 7):
        more = values >> bits > 0
        if not more.any():
            break
        sizes += more
    ends = np.cumsum(sizes)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    for nth in range(int(sizes.max(initial=0))):
        has = sizes > nth
        out[(ends - sizes + nth)[has]] = (values[has] >> 7 * nth & 127) | ((sizes[has] > nth + 1) << 7)
    return out, ends


def unpack_numbers(data: bytes) -> np.ndarray:
    """The numbers that ``pack_numbers`` packed."""
    packed = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(packed < 128)
    starts = np.concatenate([[0], ends[:-1] + 1])
    within = np.arange(len(packed)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((packed & 127).astype(np.int64) << 7 * within, starts)


class _Numbers(dict):
    """Numbers of terms, given on first use."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


class _Shard:
    """Documents gathered for one shard."""

    def __init__(self) -> None:
        self.numbers, self.codes, self.lengths = _Numbers(), [], []
        self.ids: list[int | None] = []
        self.n_terms = 0

    def add(self, doc_id: int | None, text: str) -> None:
        length = 0
        for terms in terms_of(text):
            self.codes.append(np.fromiter(map(self.numbers.__getitem__, terms), np.int32, len(terms)))
            length += len(terms)
        self.ids.append(doc_id)
        self.lengths.append(length)
        self.n_terms += length

    def rows(self, shard: int) -> Iterator[pa.RecordBatch]:
        """The shard's part of the index."""
        by_id = sorted(range(len(self.ids)), key=lambda i: (self.ids[i] is None, self.ids[i] or 0))
        place = np.empty(len(by_id), np.int64)
        place[by_id] = np.arange(len(by_id))
        lengths = np.array(self.lengths, np.int64)
        ids, sizes = [self.ids[i] for i in by_id], lengths[by_id]
        starts = range(0, len(ids), BLOCK_DOCS)
        yield pa.RecordBatch.from_pylist([
            {"shard": shard, "block": b, "doc_ids": ids[at:at + BLOCK_DOCS], "lengths": sizes[at:at + BLOCK_DOCS]}
            for b, at in enumerate(starts)], schema=_ARROW)
        if not self.n_terms:
            return
        codes = np.concatenate(self.codes).astype(np.int64)
        self.codes = []
        # Occurrences in order of term and document; equal ones next to each other.
        keys = np.sort(codes << 32 | np.repeat(place, lengths))
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.diff(new, append=len(keys))
        keys = keys[new]
        doc, group = keys & 0xFFFFFFFF, keys >> 32
        block = doc // BLOCK_DOCS
        first = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        gaps = np.diff(doc, prepend=0)
        gaps[first] = doc[first] % BLOCK_DOCS
        data, ends = pack_numbers(np.stack([gaps, times], axis=1).ravel())
        counts = np.diff(first, append=len(doc))
        edges = np.concatenate([[0], ends[2 * (first + counts) - 1]]).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(edges), pa.py_buffer(data)])
        terms = pa.array(list(self.numbers), pa.binary()).take(pa.array(group[first]))
        columns = [pa.array(np.full(len(first), shard)), pa.array(block[first].astype(np.int32)), terms,
                   pa.array(counts.astype(np.int32)),
                   pa.array(np.maximum.reduceat(times, first).astype(np.int32)),
                   pa.array(np.minimum.reduceat(sizes[doc], first)), packed,
                   *[pa.nulls(len(first), pa.list_(pa.int64()))] * 2]
        whole = pa.RecordBatch.from_arrays(columns, schema=_ARROW)
        yield from (whole.slice(at, 65536) for at in range(0, len(first), 65536))


def build_index(docs: DataFrame, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """The index of all rows of ``docs``, stored in the checkpoint folder.

    A null text has no terms. Rows that repeat, or share an id, or have none, are documents of their
    own; columns other than ``doc_id`` and ``text`` are ignored.
    """

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = _Shard(), TaskContext.get().partitionId() << 32
        for batch, texts in text_slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                shard.add(doc_id, text)
                if shard.n_terms >= shard_terms or len(shard.ids) >= shard_terms:
                    yield from shard.rows(number)
                    shard, number = _Shard(), number + 1
        if shard.ids:
            yield from shard.rows(number)

    return materialize(with_workers(docs.select("doc_id", "text")).mapInArrow(index, INDEX), "search-index")


def index_size(index: DataFrame) -> tuple[int, int]:
    """Number of documents with at least one term, and of all their terms."""
    found = index.filter("term is null").agg(
        F.sum(F.size(F.filter("lengths", lambda n: n > 0))),
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    return found[0] or 0, found[1] or 0
