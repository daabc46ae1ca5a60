"""Queries that run each operator with its default settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from gridloom.llm.bpe import BytePairCodec, bpe_decode, bpe_encode
from gridloom.llm.embedding_dedup import find_embedding_components
from gridloom.llm.language_id import identify_language, train_language_model
from gridloom.llm.licenses import scan_licenses
from gridloom.llm.minhash_dedup import find_near_duplicate_classes
from gridloom.llm.packing import split_into_pieces, pack_pieces, tokenize
from gridloom.llm.pii import replace_pii
from gridloom.llm.quality import score_quality, train_quality_model
from gridloom.llm.search import build_index, search_index
from gridloom.llm.tokens import resolve_vocabulary_path
from gridloom.llm.warc import read_warc, write_warc
from gridloom.llm.word_tokenizer import WordTokenizer
from gridloom.runtime import materialize, create_scratch_folder

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.gridloom.surrogates.secret"
PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_key(spark: SparkSession) -> bytes | None:
    """Return the secret key for PII surrogates from the session config, or None if it is not set."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "").encode() or None


def build_document_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into pieces for packing, each with the CRC-32 of its token ids."""
    tokenizer = WordTokenizer(
        resolve_vocabulary_path(WORD_VOCABULARY_FILE, tokenizer_dir)
    )
    pieces = split_into_pieces(
        tokenize(docs.select("doc_id", "text"), tokenizer, END_OF_DOCUMENT_ID)
    )
    return pieces.withColumn("ids_crc32", crc32("tokens"))


def _is_in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9, connected component and keep flag."""
    return find_embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every license passage found in the documents, with its template, containment and position."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC (to scratch space by default), read them back and return each record's metadata."""
    archive_dir = archive_dir or create_scratch_folder(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are `held_out` of training to evaluate accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, folds=4)
    model = train_language_model(docs.filter(~held_out))
    return identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into sequences of at most 4,096 tokens and return each piece's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_pieces(
        build_document_pieces(docs, tokenizer_dir).drop("tokens")
    ).select(PIECE_COLUMNS)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    return find_near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good. A third are `held_out` of training to evaluate accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, folds=3)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_file(
        resolve_vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    encoded = bpe_encode(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), codec
    )
    return bpe_decode(encoded, codec).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(replace(string(btrim(binary(to_json(token_ids)), binary('[]'))), ',', ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for each document whose id is divisible by 100."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return search_index(
        materialize(build_index(docs)), docs.filter("doc_id % 100 = 0"), id_col="doc_id"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates, along with their spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_pii(docs, get_surrogate_key(spark)).withColumn(
        "n_replaced", size("pii_spans")
    )
