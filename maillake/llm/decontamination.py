"""Benchmark passages in documents, found by a prefix-filtered set join.

Every window of ten words of a benchmark item counts as a set of three-word shingles. A document that
holds the window holds all of them, so it is enough to look for one: the rarest, by the number of times
each occurs in all documents. Where a document has that shingle, the window's place follows from it.
Windows that would begin before the text or end after it are ruled out, and the rest are compared word
by word. Documents are read twice, once to count shingles and once to search, and never shuffled: what
is shuffled is one row for each document and found window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillake.llm.shared import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Windows sent to all executors at once, some 20 MB; a larger benchmark is searched in such blocks.
WINDOWS_AT_ONCE = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Capital letters other than A-Z, which keep their case.
_OTHER_CAPITALS = r"[\p{IsUppercase}\p{Lt}&&[^\x00-\x7F]]"


def words_of(text: Column) -> Column:
    """Words of a text: letters and digits, with A-Z lower-cased and all beyond ASCII as it is."""
    text = F.coalesce(text, F.lit(""))
    lower = F.when(F.rlike(text, F.lit(_OTHER_CAPITALS)), F.translate(text, _UPPER, _LOWER)).otherwise(
        F.lower(text))
    return F.array_remove(F.split(lower, _SEPARATORS), "")


def _shingles(words: str, width: int) -> Column:
    """Hashes of the ``width`` words from each word on; the last ones, with fewer words, match nothing."""
    return F.transform(words, lambda word, i: F.xxhash64(
        F.lit(width), word, *[F.get(F.col(words), i + k) for k in range(1, width)]))


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``item`` (its id as text, null: empty) and ``window`` (an array of words), each pair once.

    An item with fewer than ``length`` words is one window; one without words has none.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (length - 1), F.lit(1)))
    return items.select("item", F.explode_outer(
        F.transform(starts, lambda s: F.slice("words", s, F.lit(length)))).alias("window")).distinct()


def _window_shingles(width: int) -> Column:
    """Shingles of ``window`` that lie wholly inside it."""
    return F.slice(_shingles("window", width), F.lit(1), F.size("window") - (width - 1))


def _search(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """A row for each document (``at`` 0) and for each place where one of the windows occurs."""
    widths = sorted({min(r["n"], SHINGLE_WORDS) for r in
                     windows.select(F.size("window").alias("n")).distinct().collect()})
    own = reduce(lambda rest, w: F.when(F.size("window") >= w, _window_shingles(w)).otherwise(rest),
                 widths, F.array().cast("array<long>"))
    parts = windows.select("item", "window", F.posexplode_outer(own).alias("offset", "shingle"))
    words = docs.select("doc_id", F.xxhash64("text").alias("digest"), words_of(F.col("text")).alias("words"))
    # The first shingle, which is null, stands for the document itself. Outer generators keep the
    # optimizer from filtering rows first by their shingles, which it would compute from each word anew.
    texts = words.select("*", F.size("words").alias("n_words"), F.concat(
        F.array(F.lit(None).cast("long")), *[_shingles("words", w) for w in widths]).alias("shingles"))
    seen = (texts.select(F.explode_outer("shingles").alias("shingle"))
            .join(F.broadcast(parts.select("shingle").distinct()), "shingle").groupBy("shingle").count())
    rarest = materialize(parts.join(seen, "shingle").groupBy("item", "window").agg(
        F.count("*").alias("found"), F.min(F.struct("count", "offset", "shingle")).alias("rarest"))
        .filter(F.col("found") == F.size(own)).select(
            "item", "window", "rarest.offset", F.col("rarest.shingle").alias("token")), "windows")
    places = texts.select("doc_id", "digest", "n_words", "words", F.posexplode_outer("shingles").alias("at", "shingle"))
    start = (F.col("at") - 1) % F.col("n_words") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.col("n_words"))
    same = F.when(fits, F.slice("words", start + 1, F.size("window")) == F.col("window"))
    found = places.join(F.broadcast(rarest), (F.col("shingle") == F.col("token")) & same, "left")
    return found.filter("at = 0 or item is not null").select(
        "doc_id", "digest", "n_words", "at", "item",
        F.when(F.col("item").isNotNull(), F.struct(
            start.alias("start"), (start + F.size("window")).alias("end"))).alias("span"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """For every row of ``docs``: ``n_words``, and the ``spans`` and ``items`` of benchmark windows in it.

    A span runs from the word numbered ``start``, counting from 0, up to and without ``end``; spans may
    overlap. Both arrays are sorted, and empty for a clean document. Null texts have no words. Repeated
    rows are returned each; an empty benchmark leaves every document clean.
    """
    windows = materialize(benchmark_windows(benchmark, length), "benchmark-windows")
    blocks = max(1, -(-windows.count() // WINDOWS_AT_ONCE))
    number = F.pmod(F.xxhash64("item", "window"), F.lit(blocks))
    found = [_search(docs, windows.filter(number == b)) for b in range(blocks)]
    rows = reduce(DataFrame.unionByName, [found[0], *[f.filter("at > 0") for f in found[1:]]])
    leaks = rows.groupBy("doc_id", "digest", "n_words").agg(
        F.count_if(F.col("at") == 0).alias("copies"), F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.collect_set("item")).alias("items"))
    return leaks.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", "n_words", "spans", "items")


def _covered(spans: str) -> Column:
    """Words in at least one of the sorted spans."""
    step = F.aggregate(
        spans, F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda done, s: F.struct(
            (done["words"] + F.greatest(s["end"] - F.greatest(s["start"], done["reach"]), F.lit(0))).alias("words"),
            F.greatest(s["end"], done["reach"]).alias("reach")))
    return step["words"].cast("long")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How many words of every document belong to benchmark windows, and to how many items."""
    return find_leaks(docs, benchmark).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), _covered("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
