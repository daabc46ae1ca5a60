"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes the documents it reads, so neither texts nor postings are shuffled. Document
frequencies and the mean document length are aggregated across all shards, so per-shard scores match
those of a single index and merging their top-k results is exact. Queries are written to shared
scratch space and streamed through each shard in blocks, so their number is not limited by memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, spark_partition_id

from gridloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from gridloom.llm.batches import from_binary_array, make_text_udf, iter_text_slices
from gridloom.llm.wand import BlockMaxIndex
from gridloom.llm.words import split_words
from gridloom.runtime import materialize, working_tables
from gridloom.sources.task_files import resolve_filesystem

INDEX_SCHEMA = (
    "n_docs long, n_words long, terms array<long>, frequencies array<long>, "
    "doc_ids binary, lengths binary, posting_docs binary, posting_counts binary"
)

# Term scores are quantized to this unit so that their sum doesn't depend on term order.
_SCORE_UNIT = 2.0**-24
# A shard is flushed once it reaches this many documents. Even with the final slice, local indices fit in 16 bits.
_SHARD_DOCS = 60_000
_QUERIES_PER_BLOCK = 4096
# About one in this many shards is searched first. The k-th best score is the initial threshold for the rest.
_SHARD_SAMPLE_STRIDE = 8


def _count_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term hash and term frequency of each distinct word in each text, in text order."""
    words = split_words(texts)
    pairs, counts = np.unique(
        offsets_to_row_indices(words.offsets) << 32 | words.forms, return_counts=True
    )
    terms = words.form_hashes().view(np.int64)[pairs & 0xFFFFFFFF]
    return (pairs >> 32).astype(np.uint16), terms, counts.astype(np.uint32)


def _build_shard_row(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Build a shard's inverted index. Documents are numbered longest first to keep block-max bounds tight."""
    doc_ids, doc_indices, terms, counts = map(np.concatenate, zip(*parts, strict=True))
    lengths = np.bincount(doc_indices, counts, len(doc_ids)).astype(np.int64)
    length_order = np.argsort(-lengths, kind="stable")
    doc_indices = np.argsort(length_order).astype(np.uint16)[doc_indices]
    # Pack (term, document, count) into one integer so that a single sort orders the postings and their counts.
    encoded_terms = pa.array(terms).dictionary_encode()
    vocabulary, term_indices = np.unique(
        encoded_terms.dictionary.to_numpy(), return_inverse=True
    )
    count_radix = int(counts.max(initial=0)) + 1
    packed = (
        term_indices[encoded_terms.indices.to_numpy()] << 16 | doc_indices
    ) * count_radix + counts
    packed.sort()
    postings, counts = np.divmod(packed, count_radix)
    posting_offsets = find_run_offsets(postings >> 16)
    arrays = {"doc_ids": doc_ids[length_order], "lengths": lengths[length_order]}
    arrays |= {
        "posting_docs": postings.astype(np.uint16),
        "posting_counts": counts.astype(np.uint32),
    }
    return pa.record_batch(
        {
            "n_docs": [len(doc_ids)],
            "n_words": [lengths.sum()],
            "terms": [vocabulary],
            "frequencies": [np.diff(posting_offsets)],
            **{name: [values.tobytes()] for name, values in arrays.items()},
        }
    )


def build_index(
    docs: DataFrame,
    shard_postings: int = 3_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a full-text inverted index with one row per shard. Write it to Parquet and read it back before searching.

    Terms are 64-bit hashes of lowercased words. Null and empty texts count as zero-length documents,
    duplicate rows count as separate documents, and rows with a null id are dropped. Other columns are ignored.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n_docs, n_postings = [], 0, 0
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                text_indices, terms, counts = _count_terms(texts.to_pylist())
                parts.append(
                    (
                        batch["id"][rows].to_numpy().copy(),
                        text_indices + n_docs,
                        terms,
                        counts,
                    )
                )
                n_docs = n_docs + len(texts)
                n_postings = n_postings + len(terms)
                if n_docs >= _SHARD_DOCS or n_postings >= shard_postings:
                    yield _build_shard_row(parts)
                    parts, n_docs, n_postings = [], 0, 0
        if parts:
            yield _build_shard_row(parts)

    texts = docs.select(
        docs[id_col].cast("long").alias("id"),
        docs[text_col].cast("string").alias("text"),
    )
    return (
        texts.filter("id IS NOT NULL")
        .mapInArrow(build_shards, INDEX_SCHEMA)
        .withColumn("split", spark_partition_id())
    )


@dataclass(frozen=True)
class _ShardRanker:
    k: int
    k1: float
    b: float
    mean_length: float

    def _open(
        self, shard: pa.RecordBatch, term_indices: np.ndarray, idfs: np.ndarray
    ) -> BlockMaxIndex:
        """Build a block-max index over the given terms' posting lists, scored with corpus-wide statistics."""
        frequencies = shard["frequencies"].flatten().to_numpy()
        postings = concat_ranges(
            lengths_to_offsets(frequencies)[term_indices], frequencies[term_indices]
        )
        doc_indices = from_binary_array(shard["posting_docs"], np.uint16)[0][postings]
        counts = from_binary_array(shard["posting_counts"], np.uint32)[0][postings]
        length_norms = self.k1 * (
            1
            - self.b
            + self.b
            * from_binary_array(shard["lengths"], np.int64)[0]
            / self.mean_length
        )
        scores = (
            np.repeat(idfs * (self.k1 + 1) / _SCORE_UNIT, frequencies[term_indices])
            * counts
            / (counts + length_norms[doc_indices])
        )
        impacts = np.maximum(np.rint(scores), 1).astype(np.int64)
        doc_ids = from_binary_array(shard["doc_ids"], np.int64)[0]
        return BlockMaxIndex(
            doc_ids, lengths_to_offsets(frequencies[term_indices]), doc_indices, impacts
        )

    def search(self, shard: pa.RecordBatch, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return the shard's top-k documents for each query in a block."""
        terms = shard["terms"].flatten()
        term_indices = pc.index_in(queries["terms"].flatten(), terms)
        is_in_shard = term_indices.is_valid().to_numpy(zero_copy_only=False)
        term_indices = term_indices.drop_null().to_numpy()
        idfs = np.zeros(len(terms))
        idfs[term_indices] = queries["idfs"].flatten().to_numpy()[is_in_shard]
        is_queried = np.bincount(term_indices, minlength=len(terms)) > 0
        index = self._open(shard, np.flatnonzero(is_queried), idfs[is_queried])
        posting_list_ids = lengths_to_offsets(is_queried).take(term_indices)

        query_offsets = lengths_to_offsets(is_in_shard)[
            lengths_to_offsets(queries["terms"].value_lengths().to_numpy())
        ].tolist()
        thresholds = queries["floor"].to_pylist()
        hits = [
            index.top_k(posting_list_ids[start:end], self.k, threshold)
            for (start, end), threshold in zip(
                pairwise(query_offsets), thresholds, strict=True
            )
        ]
        query_ids = np.repeat(
            queries["query_id"].to_numpy(), [len(ids) for ids, _ in hits]
        )
        doc_ids, quantized_scores = map(np.concatenate, zip(*hits, strict=True))
        return pa.record_batch(
            {"query_id": query_ids, "doc_id": doc_ids, "units": quantized_scores}
        )


def _search_shards(
    shards: DataFrame, stored_queries: DataFrame, ranker: _ShardRanker
) -> DataFrame:
    file_system, folder = resolve_filesystem(
        shards.sparkSession, stored_queries.inputFiles()[0].rpartition("/")[0]
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = [
            file.path
            for file in file_system.get_file_info(FileSelector(folder))
            if file.extension == "parquet"
        ]
        for shard in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            for block in _iter_query_blocks(
                pq.ParquetFile(file, filesystem=file_system) for file in files
            ):
                yield ranker.search(shard, block)

    return shards.filter("n_words > 0").mapInArrow(
        search_partition, "query_id long, doc_id long, units long"
    )


def _iter_query_blocks(files: Iterator[pq.ParquetFile]) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in (
        batch
        for file in files
        for batch in file.iter_batches(_QUERIES_PER_BLOCK, use_threads=False)
    ):
        buffered.append(batch)
        if sum(map(len, buffered)) >= _QUERIES_PER_BLOCK:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _extract_distinct_terms(texts: list[str]) -> pa.ListArray:
    text_indices, terms, _ = _count_terms(texts)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))), terms
    )


def _get_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = expr("row_number() OVER (PARTITION BY query_id ORDER BY units DESC, doc_id)")
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    id_col: str = "query_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each query's top `k` documents by BM25 as (query_id, rank, doc_id, score). Ties go to the lower id.

    A query consists of the distinct words in its full text. A word that occurs in n of N documents has an IDF
    of ln(1 + (N - n + 0.5) / (n + 0.5)). Term scores are rounded to multiples of 2**-24, so ties are exact.

    Only documents that share a word with the query are returned, so null, empty and unmatched queries
    produce no rows. Rows with the same id are merged into one query, and rows with a null id are dropped.
    Other columns are ignored, and an empty index or query table produces an empty result.
    """
    n_docs, n_words = index.selectExpr(
        "coalesce(sum(n_docs), 1)", "greatest(sum(n_words), 1)"
    ).first()
    ranker = _ShardRanker(k, k1, b, n_words / n_docs)
    query_terms = queries.filter(queries[id_col].isNotNull()).select(
        queries[id_col].cast("long").alias("query_id"),
        explode(
            make_text_udf(_extract_distinct_terms, "array<long>")(queries[text_col])
        ).alias("term"),
    )
    with working_tables(index.sparkSession) as materialize_fn:
        doc_frequencies = materialize_fn(
            index.selectExpr("inline(arrays_zip(terms, frequencies))")
            .groupBy(col("terms").alias("term"))
            .agg(F.sum("frequencies").alias("n"))
        )
        weighted_queries = materialize_fn(
            query_terms.join(doc_frequencies, "term")
            .groupBy("query_id")
            .agg(
                expr(
                    f"collect_set(struct(term, ln(1 + ({n_docs} - n + 0.5D) / (n + 0.5D)) AS idf))"
                ).alias("pairs")
            )
            .selectExpr(
                "query_id", "pairs.term AS terms", "pairs.idf AS idfs", "0L AS floor"
            )
        )
        is_sampled = col("split") % _SHARD_SAMPLE_STRIDE == 0
        sample_hits = materialize_fn(
            _get_top_k_hits(
                _search_shards(index.filter(is_sampled), weighted_queries, ranker), k
            )
        )
        thresholds = sample_hits.filter(col("rank") == k).selectExpr(
            "query_id", "units AS floor"
        )
        thresholded_queries = materialize_fn(
            weighted_queries.drop("floor")
            .join(thresholds, "query_id", "left")
            .fillna({"floor": 0})
        )
        hits = sample_hits.drop("rank").union(
            _search_shards(index.filter(~is_sampled), thresholded_queries, ranker)
        )
        score = (col("units") * _SCORE_UNIT).alias("score")
        return materialize(
            _get_top_k_hits(hits, k).select("query_id", "rank", "doc_id", score)
        )
