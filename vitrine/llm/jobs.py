"""Jobs over a folder of corpus tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import decontamination, lexical_search, mixing, ngram_join, outliers, sharding, token_records, toxicity, url_filters
from vitrine.sources.tables import read_table

#: Verdict, host and path of the hand-written URL rules.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARDS = 40


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return url_filters.url_verdicts(read_table(spark, data_dir, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and list what the files hold; ``TOKENIZER_DIR`` names the tokenizers' folder."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_records.token_digests(read_table(spark, data_dir, "documents"), tokenizer, END_ID)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontamination.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.shard_sizes(read_table(spark, data_dir, "documents"), SHARDS)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document among near duplicates."""
    return ngram_join.similar_texts(read_table(spark, data_dir, "documents")).drop("text_hash")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return mixing.mix_table(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, and whether it is usual enough for its language and source to be kept."""
    return outliers.judged_texts(read_table(spark, data_dir, "documents"))


def item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item by their words."""
    return lexical_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
