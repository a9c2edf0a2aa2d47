"""The training-corpus pipeline: from raw documents to packed token sequences.

``STAGES`` lists the stages in order. Each takes the session, the documents that the
stage before it kept and the folder of input tables; its result is written as Parquet
and read again for the next. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.languages import UNDETERMINED, fit_languages, identified_languages
from cardledger.llm.mixing import mixed_documents
from cardledger.llm.near_duplicates import near_duplicate_groups
from cardledger.llm.packing import packed_documents
from cardledger.llm.queries import tokenizer_file
from cardledger.llm.repeated_passages import without_repeated_passages
from cardledger.llm.tables import saved

#: Below this a text resembles none of the learned languages.
LEAST_LANGUAGE_SCORE = 0.05


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts that resemble no learned language.

    Documents without any label teach no language; then all of them stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    scored = identified_languages(docs, model)
    return scored.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate group."""
    groups = near_duplicate_groups(docs)
    kept = groups.filter(F.col("id") == F.col("component")).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; drop documents left empty by it."""
    cut = without_repeated_passages(docs, window=50)
    text = {"text": F.col("text"), "doc_id": F.col("id"), "n_chars": F.char_length("text").cast("long")}
    return (cut.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
            .select(*[text.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns]))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them, with their token ids, into sequences of 2,048 tokens."""
    return packed_documents(docs, tokenizer_file(), keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
