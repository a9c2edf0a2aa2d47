"""The operators applied to the tables of a folder; each function takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import (
    class_model,
    exact_search,
    languages,
    lexical_search,
    licences,
    main_text,
    mixing,
    near_duplicates,
    packing,
    repeated_passages,
    tree_search,
    url_filter,
)
from cardledger.llm.tables import saved

#: Which hosts and paths may be used; the longest fitting rule wins.
URL_RULES = (
    url_filter.Rule(url_filter.ALLOW, "com", "/"),
    url_filter.Rule(url_filter.BLOCK, "example.com", "/en/"),
    url_filter.Rule(url_filter.ALLOW, "www.example.com", "/en/"),
    url_filter.Rule(url_filter.BLOCK, "net", "/es/"),
    url_filter.Rule(url_filter.BLOCK, "net", "/fr/"),
)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2,048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return packing.packed_documents(docs, tokenizer_file())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all words, weighted by source, takes from each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = saved(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document-sizes")
    rates = mixing.source_rates(sizes, "doc_id", (3, 1, 2), 1.5, 2.0, seed=17)
    return (mixing.copies(sizes, rates, "doc_id", "source", seed=17)
            .select("doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                    (F.col("size") * F.col("_copies")).alias("taken"), "source"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that share four fifths of their four-word shingles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (near_duplicates.near_duplicate_groups(docs, shingle=4, percent=80)
            .select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                    (F.col("id") == F.col("component")).alias("kept")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words, those that repeat a passage of an earlier document, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return (repeated_passages.without_repeated_passages(docs, window=13, keep_layout=False)
            .select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = languages.id_remainder("doc_id") == 0
    model = languages.fit_languages(docs.filter(~held_out))
    return (languages.identified_languages(docs.select("doc_id", "text"), model)
            .select("row.doc_id", "lang_pred", "score").withColumn("held_out", held_out)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability, learned from four fifths of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = class_model.document_scores(docs, languages.id_remainder("doc_id") != 1)
    return (scores.withColumnRenamed("id", "doc_id").withColumn("held_out", languages.id_remainder("doc_id") == 1)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth embedding among all embeddings."""
    return exact_search.exact_nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 100 == 0, k=10)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty near partners of every twentieth embedding among all embeddings."""
    return tree_search.tree_nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 20 == 0, k=20)


def main_texts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's article without the page furniture around it."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return (main_text.page_texts(pages)
            .select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars")))


def licences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return licences.licence_notices(docs).withColumnRenamed("id", "doc_id")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host and path, the rule that decides its URL, and whether it may be used."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    weights = url_filter.fit_url_model(url_filter.labelled_by_rules(pages, URL_RULES))
    return url_filter.judged_urls(pages, URL_RULES, weights).select("row.page_id", "host", "path", "rule", "verdict")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that best match the words of each benchmark item."""
    items, docs = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("benchmark", "documents"))
    return lexical_search.best_documents(items, docs, k=20)
