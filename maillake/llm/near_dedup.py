"""Near-duplicates by circulant MinHash, banding and exact Jaccard similarity.

Two permutations of a fixed domain give every coordinate of a signature: the first scatters the
shingles, and the k-th coordinate is the least value of the second, shifted by k places, over the
scattered shingles. Texts with equal shingle sets form one class. Classes that agree in a band of
coordinates become candidates of one cluster; inside a cluster all sets are compared exactly, large
clusters in blocks of bounded size, and only the links that join groups leave a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillake.llm.components import components
from maillake.llm.shared import materialize, text_slices, with_workers

#: Coordinates per band and bands. Two sets of similarity 0.8 share no band once in 200,000 cases.
BAND_ROWS, BANDS = 6, 40
DOMAIN = 1 << 20
#: Sets in one block of a large cluster.
BLOCK_SETS = 512
NO_ID = -(1 << 63)


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and for each place the second one's next coordinates in a row."""
    rng = np.random.default_rng(20)
    first, second = rng.permutation(DOMAIN), rng.permutation(DOMAIN).astype(np.uint32)
    size = BAND_ROWS * BANDS
    return first, sliding_window_view(np.concatenate([second, second[:size - 1]]), size)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(33))


def shingles(text: str, width: int, known: _WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words, A-Z lower-cased.

    A text with fewer words has one shingle, and one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    ends = len(words) - width + 1
    mixed = _mix(hashes[:ends])
    for k in range(1, width):
        mixed = _mix(mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + ends])
    return np.unique(mixed)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key per band of the circulant MinHash signature of a non-empty set."""
    first, shifted = _permutations()
    places = first[(found & np.uint64(DOMAIN - 1)).astype(np.int64)]
    signature = np.full(BAND_ROWS * BANDS, DOMAIN, np.uint32)
    for start in range(0, len(places), 4096):
        np.minimum(signature, shifted[places[start:start + 4096]].min(0), out=signature)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, BAND_ROWS).T:
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1))
    return keys.view(np.int64)


def signatures(docs: DataFrame, width: int, digest: str | None = None) -> DataFrame:
    """``doc_id``, number of shingles, class of equal sets (null: no words) and band keys.

    ``digest`` names a string column of ``docs`` to keep.
    """
    extra = [digest] if digest else []

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch, texts in text_slices(batches):
            sizes, classes, keys = [], [], []
            for text in texts:
                found = shingles(text, width, known)
                sizes.append(len(found))
                classes.append(_class_of(found) if len(found) else None)
                keys.append(band_keys(found) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), *map(batch.column, extra)],
                names=["doc_id", "n_shingles", "class", "bands", *extra])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *extra)
    return with_workers(rows).mapInArrow(sign, ", ".join(
        ["doc_id long, n_shingles long, class long, bands array<long>", *[f"{c} string" for c in extra]]))


def _class_of(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links of ``percent`` similarity or more lead to."""
    sizes = np.array([len(s) for s in sets])
    names, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    group, marked = np.full(len(sets), -1), np.zeros(len(names), np.int64)
    for seed in range(len(sets)):
        if group[seed] >= 0:
            continue
        group[seed], waiting = seed, [seed]
        while waiting:
            at = waiting.pop()
            mine = places[starts[at]:starts[at] + sizes[at]]
            marked[mine] = 1
            common = np.add.reduceat(marked[places], starts)
            marked[mine] = 0
            close = 100 * common >= percent * (sizes + sizes[at] - common)
            new = np.flatnonzero(close & (group < 0))
            group[new] = seed
            waiting.extend(new.tolist())
    return group


def class_links(docs: DataFrame, signed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between classes that connect exactly the similar ones.

    A cluster larger than a block is cut into blocks, and every two blocks are compared in a task
    of their own.
    """
    classes = signed.filter("class is not null").groupBy("class").agg(
        F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("id"), F.first("bands").alias("bands"))
    classes = materialize(classes, "classes")
    keyed = classes.select("class", F.explode("bands").alias("key"))
    heads = keyed.groupBy("key").agg(F.min("class").alias("b"), F.count("*").alias("n")).filter("n > 1")
    near = keyed.join(heads, "key").select(F.col("class").alias("a"), "b").filter("a != b")
    clusters = materialize(components(near), "clusters")
    blocks = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    members = (classes.select("class", "id").join(clusters, F.col("class") == F.col("node"))
               .join(blocks, "root"))
    mine = F.pmod(F.xxhash64("class"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: k != F.col("mine"))))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    compared = (texts.join(members.withColumn("mine", mine), "id").withColumn("other", other)
                .select("root", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"),
                        "class", "text"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        known, sets = _WordHashes(), {}
        for name, text in zip(group["class"], group["text"]):
            found = shingles(text or "", width, known)
            if len(found) and _class_of(found) == name:  # another text may carry the same id
                sets[name] = found
        names = np.array(sorted(sets), np.int64)
        if not len(names):
            return pd.DataFrame({"a": names, "b": names})
        first = linked_groups([sets[name] for name in names], percent)
        linked = first != np.arange(len(names))
        return pd.DataFrame({"a": names[linked], "b": names[first[linked]]})

    return with_workers(compared).groupBy("root", "i", "j").applyInPandas(link, "a long, b long")


def grouped_classes(docs: DataFrame, signed: DataFrame, width: int, percent: int) -> DataFrame:
    """``class``, ``root`` and least ``id`` of the classes whose group has more than one row."""
    links = materialize(class_links(docs, signed, width, percent), "links")
    roots = components(links)
    classes = signed.filter("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("n"))
    grouped = classes.join(roots, F.col("class") == F.col("node"), "left").filter("n > 1 or root is not null")
    return materialize(grouped.select("class", F.coalesce("root", "class").alias("root"), "id"), "groups")


def near_duplicate_report(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row: size of its shingle set, the least ``doc_id`` that links lead to, and whether it is it.

    Texts are linked if the Jaccard similarity of their sets is ``percent`` or more. Texts without
    words, and null ones, are linked with nothing. Rows that repeat an id are reported each. A row
    without an id belongs to its group, but doesn't name it.
    """
    signed = materialize(signatures(docs, width), "signatures")
    grouped = grouped_classes(docs, signed, width, percent)
    least = grouped.groupBy("root").agg(F.min("id").alias("least"))
    named = grouped.join(least, "root").select("class", "least")
    component = F.coalesce("least", "doc_id")
    return signed.drop("bands").join(named, "class", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-duplicates, that with the least id, with all its columns.

    A row without an id stays only if no row of its group has one. Rows are told apart by id and text,
    so other texts under the same id, or without one, are not affected.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    signed = materialize(signatures(
        docs.select("doc_id", "text", F.md5(text).alias("digest")), width, "digest"), "signatures")
    grouped = grouped_classes(docs, signed, width, percent)
    members = materialize(signed.join(grouped.select("class", "root"), "class")
                          .groupBy("root", "doc_id", "digest").count(), "members")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    best = members.groupBy("root").agg(F.min(order).alias("best"))
    marked = members.join(best, "root").select(
        F.col("doc_id").alias("of"), F.col("digest").alias("like"), "count", order.eqNullSafe(F.col("best")).alias("stays"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"),
                       F.md5(text).alias("digest"))
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("like"))
    others = rows.join(marked.filter("not stays or count > 1"), same, "left_anti")
    repeated = rows.join(marked.filter("stays and count > 1"), same, "left_semi")
    once = repeated.groupBy("id", "digest").agg(F.first("row").alias("row"))
    return others.select("row.*").unionByName(once.select("row.*"))
