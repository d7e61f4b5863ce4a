"""From raw documents to packed training sequences.

The stages run one after another, each over everything that the one before it
kept. Between stages the documents are written as Parquet and read again, so a
lost executor costs no more than the current stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.durable import shared_folder
from marketlens.llm.common import free_name, table, tokenizer_file
from marketlens.llm.decontamination import benchmark_overlap, contamination
from marketlens.llm.jaccard_join import near_duplicates
from marketlens.llm.language_id import language_of
from marketlens.llm.line_dedup import remove_boilerplate
from marketlens.llm.packing import pack_documents


def _without(docs: DataFrame, gone: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``gone`` names by doc_id.

    For this, rows go by their place in the files that ``docs`` is read from:
    ids may be missing or repeated.
    """
    row, place = free_name(docs, "row"), F.monotonically_increasing_id()
    found = gone(docs.withColumn("doc_id", place)).select(F.col("doc_id").alias(row))
    return docs.withColumn(row, place).join(found, row, "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that the corpus has labels for; ``lang`` is kept where it is given."""
    return _without(docs, lambda rows: language_of(rows, F.lit(True)).where("rejected"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many sites share; those with nothing left go."""
    cleaned = remove_boilerplate(docs)
    kept = cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component, the first in the files; repeated rows are duplicates too."""
    return _without(docs, lambda rows: near_duplicates(rows.select("doc_id", "text")).where("doc_id <> component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark items in a twentieth of their words or more."""
    items = table(spark, sf_dir, "benchmark")
    return _without(docs, lambda rows: contamination(benchmark_overlap(rows, items)).where("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``sf_dir``'s documents, with each stage's result stored in the shared folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
