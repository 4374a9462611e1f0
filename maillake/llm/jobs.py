"""The corpus operators as jobs over a folder of tables: ``documents``, ``labels``, ``pages``
and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maillake.llm import (decontamination, exact_dedup, fill_middle, licenses, mixing, near_dedup, packing,
                          quality, quality_rules, ranked_search, toxicity, url_filter)
from maillake.llm.token_files import token_file_index
from maillake.llm.tokens import tokenizer_file
from maillake.llm.url_filter import UrlRule
from maillake.session import scratch_dir

#: Hosts and folders that an editor has allowed or blocked.
URL_RULES = [
    UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"), UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as pieces of 2,048-token training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return quality.quality_report(_table(spark, tables_dir, "documents"),
                                  _table(spark, tables_dir, "labels"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    return toxicity.toxicity_report(_table(spark, tables_dir, "documents"),
                                    _table(spark, tables_dir, "labels"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return licenses.license_report(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every document in a mix that lifts small sources."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures of every document, and whether it and its host pass."""
    return quality_rules.quality_rules_report(_table(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as Simple-8b token files and index them from the files."""
    return token_file_index(_table(spark, tables_dir, "documents"),
                            tokenizer_file("word_bpe_49k.json"), scratch_dir(spark, "token-files"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.filter_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each set of identical texts stays."""
    return exact_dedup.duplicate_report(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 80 % common two-word shingles."""
    return near_dedup.near_duplicate_report(_table(spark, tables_dir, "documents"), width=2)


def fill_in_the_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with checksums."""
    return fill_middle.fill_middle_report(_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search_documents(_table(spark, tables_dir, "documents"),
                                          _table(spark, tables_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is taken from benchmark items."""
    return decontamination.contamination_report(_table(spark, tables_dir, "documents"),
                                                _table(spark, tables_dir, "benchmark"))
