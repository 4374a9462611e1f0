"""Ranked search with Block-Max MaxScore.

Each shard keeps a heap of the best documents of a query. The terms' highest possible scores split its
posting lists in two: documents that occur only in the lists of low-scoring terms can no longer enter the
heap, so only the other, essential lists are read for candidates. From a non-essential list, a block is
decompressed only while some candidate in it could still enter the heap with the block's highest
possible score. The heaps of all shards are then merged.

Scores are whole numbers, so they are the same in every order of addition.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maillake.llm.search_index import (BLOCK_DOCS, SHARD_TERMS, build_index, index_size, terms_of,
                                       unpack_numbers)
from maillake.llm.shared import materialize, with_workers

#: Queries that all executors hold at once; more are searched in such blocks.
QUERIES_AT_ONCE = 1000
#: Share of the document's length in its norm, in percent.
LENGTH_SHARE = 75


class Query(NamedTuple):
    number: int
    weights: Mapping[bytes, int]


def term_weight(n_docs: int, n_with_term: int) -> int:
    """Thousandfold logarithm of how rare a term is."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_with_term + 1)))


class _Postings:
    """One term's block of postings: a bound from its row, and the postings once they are needed."""

    def __init__(self, most: int, norm: int, packed: bytes):
        self.bound = 1_000_000_000 * most // (1000 * most + 8 * norm)
        self._packed, self._read = packed, None

    def read(self, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and the score of one unit of the term's weight in each."""
        if self._read is None:
            gaps, times = unpack_numbers(self._packed).reshape(-1, 2).T
            docs = np.cumsum(gaps)
            self._read = docs, 1_000_000_000 * times // (1000 * times + 8 * norms[docs])
        return self._read


class Shard:
    """The part of a shard's index that some queries need."""

    def __init__(self, table: pa.Table, n_docs: int, n_terms: int):
        rows = table.sort_by("block").to_pydict()
        self.norms: list[np.ndarray] = []
        self.ids: list[int | None] = []
        self.lists: dict[bytes, dict[int, _Postings]] = {}

        def norm(length):
            return 100 - LENGTH_SHARE + LENGTH_SHARE * length * n_docs // max(n_terms, 1)

        for term, ids, lengths in zip(rows["term"], rows["doc_ids"], rows["lengths"]):
            if term is None:
                self.ids += ids
                self.norms.append(norm(np.array(lengths, np.int64)))
        for term, block, most, shortest, packed in zip(
                *[rows[c] for c in ("term", "block", "most", "shortest", "postings")]):
            if term is not None:
                self.lists.setdefault(term, {})[block] = _Postings(most, norm(shortest), packed)
        self.most = {term: max(p.bound for p in blocks.values()) for term, blocks in self.lists.items()}

    def best(self, weights: Mapping[bytes, int], k: int) -> list[tuple[int | None, int]]:
        """Ids and scores of the ``k`` documents with the highest scores above 0; ties by order of id."""
        terms = sorted((t for t in weights if weights[t] > 0 and t in self.lists),
                       key=lambda t: weights[t] * self.most[t])
        reach = np.cumsum([weights[t] * self.most[t] for t in terms])
        bounds = Counter()
        for term in terms:
            for block, postings in self.lists[term].items():
                bounds[block] += weights[term] * postings.bound
        heap_docs, heap_scores, floor = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        for block, bound in bounds.most_common():
            if bound < floor:
                break
            # Together, the lists before this one cannot lift a document into the heap.
            essential = int(np.searchsorted(reach, floor))
            docs, scores = self._in_block(block, terms, essential, weights, floor)
            heap_docs = np.concatenate([heap_docs, docs + block * BLOCK_DOCS])
            heap_scores = np.concatenate([heap_scores, scores])
            kept = np.lexsort((heap_docs, -heap_scores))[:k]
            heap_docs, heap_scores = heap_docs[kept], heap_scores[kept]
            if len(kept) == k:
                floor = int(heap_scores[-1])
        return [(self.ids[doc], int(score)) for doc, score in zip(heap_docs, heap_scores)]

    def _in_block(self, block: int, terms: list[bytes], essential: int, weights: Mapping[bytes, int],
                  floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block that may score ``floor`` or more, with their scores."""
        norms = self.norms[block]
        scores = np.zeros(len(norms), np.int64)
        for term in terms[essential:]:
            if found := self.lists[term].get(block):
                docs, units = found.read(norms)
                scores[docs] += weights[term] * units
        candidates = np.flatnonzero(scores)
        others = [(weights[t] * p.bound, weights[t], p) for t in terms[:essential]
                  if (p := self.lists[t].get(block))]
        left = sum(bound for bound, *_ in others)
        for bound, weight, postings in reversed(others):
            candidates = candidates[scores[candidates] + left >= floor]
            if not len(candidates):
                break
            docs, units = postings.read(norms)
            scores[docs] += weight * units
            left -= bound
        candidates = candidates[scores[candidates] >= floor]
        return candidates, scores[candidates]


def _search(index: DataFrame, queries: DataFrame, size: tuple[int, int], k: int) -> DataFrame:
    """Best documents of every shard for a bounded number of queries (``number``, ``terms``)."""
    spark = index.sparkSession
    wanted = queries.select(F.explode("terms").alias("term")).distinct()
    postings = index.join(F.broadcast(wanted), "term", "left_semi")
    with_term = {bytes(r["term"]): r["n"] for r in
                 postings.groupBy("term").agg(F.sum("n_docs").alias("n")).collect()}
    weight = {term: term_weight(size[0], n) for term, n in with_term.items()}
    asked = [Query(r["number"], {t: times * weight[t] for t, times in Counter(map(bytes, r["terms"])).items()
                                 if t in weight}) for r in queries.collect()]
    shared = spark.sparkContext.broadcast(asked)

    def search(table: pa.Table) -> pa.Table:
        shard = Shard(table, *size)
        found = [(q.number, doc, score) for q in shared.value for doc, score in shard.best(q.weights, k)]
        number, doc_id, score = zip(*found) if found else ((), (), ())
        return pa.table({"number": pa.array(number, pa.int64()), "doc_id": pa.array(doc_id, pa.int64()),
                         "score": pa.array(score, pa.int64())})

    parts = postings.unionByName(index.filter("term is null"))
    return parts.groupBy("shard").applyInArrow(search, "number long, doc_id long, score long")


def search_documents(docs: DataFrame, questions: DataFrame, k: int = 10,
                     shard_terms: int = SHARD_TERMS) -> DataFrame:
    """The ``k`` best documents for the text of each row of ``questions``, best first by ``rank``.

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score``. Only scores above 0 count, so a query may
    have fewer documents, or none. Equal scores are ordered by id, documents without an id last. Each
    row of ``questions`` is a query of its own, even if another has the same id. Null texts have no
    terms.
    """
    index = build_index(docs, shard_terms)
    size = index_size(index)

    def terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[t for part in terms_of(text or "") for t in part] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("number"), pa.array(found, pa.list_(pa.binary()))], names=["number", "terms"])

    numbered = materialize(questions.select(
        F.monotonically_increasing_id().alias("number"), "item_id", "text"), "questions")
    texts = with_workers(numbered.select("number", "text")).mapInArrow(terms, "number long, terms array<binary>")
    blocks = max(1, -(-numbered.count() // QUERIES_AT_ONCE))
    found = reduce(DataFrame.unionByName, [
        _search(index, texts.filter(F.col("number") % blocks == b), size, k) for b in range(blocks)])
    best = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.join(numbered.select("number", "item_id"), "number").select(
        "item_id", "rank", "doc_id", "score")
