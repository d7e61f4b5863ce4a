"""Corpus jobs with the signature ``(spark, folder) -> DataFrame``: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.chat_format import chat_windows, conversation_digests
from marketlens.llm.common import id_fold, table, tokenizer_file
from marketlens.llm.decontamination import benchmark_overlap, contamination
from marketlens.llm.html_extraction import extract_text
from marketlens.llm.jaccard_join import near_duplicates
from marketlens.llm.language_id import language_of
from marketlens.llm.line_dedup import remove_boilerplate
from marketlens.llm.lm_scoring import score_documents
from marketlens.llm.packing import pack_documents
from marketlens.llm.quality_rules import judge
from marketlens.llm.similarity_sketch import sketched_duplicates
from marketlens.llm.substring_dedup import remove_repeated_passages
from marketlens.llm.token_alignment import align_tokens


def run_best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of at most 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def run_benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words repeat a benchmark item, which items, and whether it is contaminated."""
    found = contamination(benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark")))
    ids = F.concat_ws(",", F.array_sort(F.transform("items", lambda x: x.cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand on many sites."""
    return remove_boilerplate(table(spark, folder, "documents"))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of four folds in five."""
    documents = table(spark, folder, "documents")
    held_out = id_fold(F.col("doc_id"), 5) == 0
    found = language_of(documents, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits", "rejected")


def run_html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: what its formatted windows hold, read back from them."""
    return conversation_digests(chat_windows(turns))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and a verdict for every document."""
    return judge(table(spark, folder, "documents"), table(spark, folder, "labels"))


def run_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the near-duplicate component that it belongs to."""
    return near_duplicates(table(spark, folder, "documents"))


def run_suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 100 bytes or more that stand earlier in the corpus."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is, by counts and by a language model, learned from nine folds in ten."""
    held_out = id_fold(F.col("doc_id"), 10) == 0
    scores = score_documents(table(spark, folder, "documents"), ~held_out, tokenizer_file("byte_bpe_50k.tiktoken"))
    return scores.withColumn("held_out", id_fold(F.col("doc_id"), 10) == 0)


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common its pairs are in the corpus."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokens(table(spark, folder, "documents"), *paths).withColumn("groups_sha256", groups).drop("groups")


def run_sketched_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate component over runs of four words, and whether it is the one to keep."""
    return sketched_duplicates(table(spark, folder, "documents"))
