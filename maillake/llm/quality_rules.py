"""Quality rules per document, and verdicts on the hosts whose documents keep failing them.

Failures are counted per host. Hosts with few documents are judged with caution: their rate is
shrunk towards that of all hosts with a beta prior fitted to the hosts' rates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillake.llm.shared import materialize

BLANKS = r"[\x20\x09-\x0D]+"
BLANK_CHARS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(s: Column) -> Column:
            twice = F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"])
                             | (F.get(s, k + 1)["h"] == x["h"]))
            starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
            return _let(starts, lambda at: F.aggregate(
                F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(
                    F.get(at, k + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b))

        some = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(some, _let(placed, count)).otherwise(0)

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, _let(_let(hashes, windows), covered)).otherwise(0)


def document_rules(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``host`` (the source) and the measures of the whole text of every row."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split("text", BLANKS), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, BLANK_CHARS, "")) > 0)
    measured = docs.select("doc_id", F.col("source").cast("string").alias("host"), text.alias("text"))
    measured = measured.select("doc_id", "host", _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("repeated"),
    )).alias("w"), F.length(F.translate("text", BLANK_CHARS, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    failed = (F.col("w.n_words") < 10) | (100 * F.col("w.repeated") > 20 * F.col("w.n_words"))
    return measured.select(
        "doc_id", "host", "w.n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.col("w.repeated").alias("n_repeat_words"), failed.alias("base_failed"))


def host_verdicts(rules: DataFrame, most_failing: float = 0.5) -> DataFrame:
    """``host`` and ``host_ok``: whether its shrunk failure rate is at most ``most_failing``.

    The prior's mean and strength come from the mean and variance of the hosts' rates. Rates of few
    documents also differ by chance, and the variance that chance explains is taken off first. If
    the hosts hardly differ beyond it, the strength is held at 1,000 documents.
    """
    hosts = rules.groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"),
                      F.avg(1 / F.col("n")).alias("chance")).first()
    mean, spread, chance = (prior[c] or 0.0 for c in ("mean", "var", "chance"))
    # A beta-binomial rate over n documents varies by mean * (1 - mean) * (1/n + (1 - 1/n) / (strength + 1)).
    real = (spread / (mean * (1 - mean)) - chance) / (1 - chance) if spread and chance < 1 else 0.0
    strength = min(max(1 / real - 1, 1.0), 1000.0) if real > 0 else 1000.0
    shrunk = (F.col("bad") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", (shrunk <= most_failing).alias("host_ok"))


def quality_rules_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row: kept if it passes its own rules and its host is sound.

    Documents without a source are judged as one host. A null text has no words and fails. Repeated
    rows are judged each; columns other than ``doc_id``, ``text`` and ``source`` are ignored.
    """
    rules = materialize(document_rules(docs), "rules")
    hosts = host_verdicts(rules).withColumnRenamed("host", "judged")
    joined = rules.join(hosts, F.col("host").eqNullSafe(F.col("judged")), "left")
    return joined.select(*[c for c in rules.columns if c != "host"],
                         (~F.col("base_failed") & F.col("host_ok")).alias("kept"))
