"""Five-stage pipeline that turns raw documents into packed training tokens.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the `documents` schema. Each result is written as Parquet to shared storage and read
back, so losing an executor never causes an earlier stage to be recomputed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from gridloom.llm.language_id import filter_by_language, train_language_model
from gridloom.llm.minhash_dedup import drop_near_duplicates
from gridloom.llm.packing import pack_pieces
from gridloom.llm.pii import replace_pii
from gridloom.llm.quality import filter_by_quality, train_quality_model
from gridloom.llm.queries import (
    PIECE_COLUMNS,
    build_document_pieces,
    read_corpus_table,
    get_surrogate_key,
)
from gridloom.runtime import materialize, working_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.5 on a compression classifier trained on `labels`.

    Null and empty texts are also dropped. Duplicate rows and rows with nulls in other columns are scored
    on their text and keep all their columns. Without labels, the classifier rejects nothing.
    """
    return filter_by_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which fewer than half of the words are in the languages learned from `lang`.

    Texts that are null or contain no letters are also dropped; texts that mix learned languages are kept.
    Duplicate rows and rows with nulls in other columns are scored on their text and keep all their columns.
    If no row has a `lang` to train on, every text that contains a letter is kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest `doc_id` per group of exact and near duplicates.

    All columns are kept. Null and empty texts count as duplicates of each other, and rows without an id pass through.
    """
    return drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, and update `n_chars` where the text changed.

    All rows and columns are preserved. Null, empty and PII-free texts are unchanged.
    """
    spans_col = f"spans_{uuid.uuid4().hex}"
    pseudonymized_df = replace_pii(docs, get_surrogate_key(spark), spans_col=spans_col)
    n_chars = when(size(spans_col) > 0, length("text")).otherwise(col("n_chars"))
    return pseudonymized_df.withColumn("n_chars", n_chars).drop(spans_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its `tokens` and its position in a sequence of at most 4,096 tokens.

    A null or empty text yields only the end-of-document id. Duplicate rows and rows without an id are
    packed like any others. Other input columns are dropped.
    """
    return pack_pieces(build_document_pieces(docs)).select(*PIECE_COLUMNS, "tokens")


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input gives empty output at every stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with working_tables(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
