"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the documents that the one before it kept and, but for the last, returns rows with
the same columns, to which the mix adds its order. Stages are stored one by one, so a run can be inspected and resumed between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maillake.llm.exact_dedup import drop_duplicates
from maillake.llm.mixing import mixed
from maillake.llm.near_dedup import drop_near_duplicates
from maillake.llm.packing import pack_documents
from maillake.llm.shared import materialize
from maillake.llm.tokens import tokenizer_file
from maillake.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model trained on the folder's labelled documents."""
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with at least 80 % common five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents, with sources interleaved at their target weights in order of ``mix_slot``."""
    return mixed(docs, slot="mix_slot")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their training sequence and place in it, sequences in the order of the mix."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), order="mix_slot", keep_cache=False)


STAGES = [("toxicity", toxicity), ("exact dedup", exact_dedup), ("near dedup", near_dedup),
          ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, storing what each one returns."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
