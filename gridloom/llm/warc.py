"""A deterministic, sharded WARC writer and its matching reader.

The same rows always produce byte-identical files, regardless of input partitioning: shard
boundaries come from a hash-based sample, records are totally ordered, and no header uses the
current time. Task retries are therefore idempotent. Files are renamed into place once complete,
and the archive is committed by renaming its manifest, which is written last.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    length,
    lit,
    sha2,
    struct,
    unix_seconds,
    xxhash64,
)

from gridloom.llm.batches import map_rows
from gridloom.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    parse_headers,
    read_records,
    format_sha1_digest,
)
from gridloom.runtime import glob_paths, rename_folder, working_tables
from gridloom.sources.task_files import resolve_filesystem, whole_file

MAX_SHARDS = 20_000
MANIFEST_SCHEMA = "file string, shard int, n_records long, n_bytes long, sha256 string, first_key string, last_key string"
RECORD_SCHEMA = (
    "page_id long, url string, date string, record_type string, record_id string, refers_to long, "
    "refers_to_record string, payload_digest string, payload_bytes long, payload binary, file string"
)

_SAMPLES_PER_SHARD = 16
_CAPTURE_COLUMNS = list(Capture._fields)
_AUTHORITY_PATTERN = "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)"
# Host labels are reversed (SURT order, as in web archive indexes) so a site's pages sort together. The key
# has a bounded length, and two rows share a key only if all their fields are equal.
_SORT_KEY_EXPR = f"""concat_ws(
    ' ',
    left(concat(array_join(reverse(split(lower(regexp_extract(url, '{_AUTHORITY_PATTERN}')), '[.]')), ','), ')',
                regexp_replace(url, '{_AUTHORITY_PATTERN}', '')), 200),
    date, page_id, left(sha2(concat_ws(' ', content, url), 256), 32))"""


def _select_captures(
    pages: DataFrame, id_col: str, url_col: str, payload_col: str, date_col: str | None
) -> DataFrame:
    epoch_seconds = (
        unix_seconds(pages[date_col].cast("timestamp")) if date_col else lit(0)
    )
    # Unlike `date_format`, this cast to string does not depend on the session time zone.
    timestamp_expr = (
        "string(timestampadd(SECOND, coalesce(seconds, 0), TIMESTAMP_NTZ '1970-01-01'))"
    )
    return (
        pages.select(
            pages[id_col].cast("long").alias("page_id"),
            pages[url_col].cast("string").alias("url"),
            coalesce(pages[payload_col].cast("binary"), lit(b"")).alias("payload"),
            epoch_seconds.alias("seconds"),
        )
        .withColumns(
            {
                "date": expr(f"concat(replace({timestamp_expr}, ' ', 'T'), 'Z')"),
                "content": sha2("payload", 256),
            }
        )
        .withColumn("key", expr(_SORT_KEY_EXPR))
    )


def _compute_shard_boundaries(sizes_df: DataFrame, shard_bytes: int) -> list[str]:
    """Return keys that split the records into ranges of similar byte size, using a bounded size-weighted sample."""
    sizes_df = sizes_df.selectExpr("key", "n_bytes + 512 AS n_bytes")
    total_bytes = sizes_df.agg(F.sum("n_bytes")).first()[0] or 1
    n_shards = min(math.ceil(total_bytes / shard_bytes), MAX_SHARDS)
    bytes_per_sample = math.ceil(total_bytes / (n_shards * _SAMPLES_PER_SHARD))
    sampled_df = sizes_df.filter(
        f"pmod(xxhash64(key), {bytes_per_sample}) < n_bytes"
    ).distinct()
    sample = sorted(
        sampled_df.orderBy(xxhash64("key"), "key")
        .limit(2 * n_shards * _SAMPLES_PER_SHARD)
        .collect()
    )
    if not sample:
        return []
    cum_bytes = np.cumsum([max(row.n_bytes, bytes_per_sample) for row in sample])
    return sorted(
        {
            sample[i].key
            for i in np.searchsorted(
                cum_bytes, cum_bytes[-1] * np.arange(1, n_shards) / n_shards
            )
        }
    )


def _iter_gzip_members(
    rows: Iterable[dict], content_type: str
) -> Iterator[tuple[Capture, bytes]]:
    """Encode a shard's sorted rows as WARC records.

    A row with a null payload is a marker that identifies the original capture for the following rows with its key.
    """
    for key, key_rows in groupby(rows, itemgetter("key")):
        original, duplicate_counter = None, count()
        for row in key_rows:
            if row["payload"] is None:
                original = Capture(
                    **row["original"] | {"key": f"{row['original']['key']} 0"}
                )
                continue
            capture = Capture(
                f"{key} {next(duplicate_counter)}",
                row["page_id"],
                row["url"],
                row["date"],
            )
            is_revisit = original and original.key != capture.key
            yield capture, build_page_record(
                capture, row["payload"], content_type, original if is_revisit else None
            )


def _write_rolling_files(
    members: Iterator[tuple[Capture, bytes]],
    file_system: FileSystem,
    folder: str,
    prefix: str,
    max_file_bytes: int,
) -> Iterator[dict]:
    """Write records to numbered files, rolling over at `max_file_bytes`, and yield a manifest entry per file."""
    pending = next(members, None)
    for file_index in count():
        if not pending:
            return
        file_name, (first_capture, member) = (
            f"{prefix}-{file_index:05}.warc.gz",
            pending,
        )
        entry = {
            "file": file_name,
            "n_records": 0,
            "n_bytes": 0,
            "first_key": first_capture.key,
        }
        digest = hashlib.sha256()
        pending = (
            first_capture,
            build_warcinfo_record(file_name, first_capture) + member,
        )
        with whole_file(file_system, f"{folder}/{file_name}") as stream:
            while pending and (
                not entry["n_records"]
                or entry["n_bytes"] + len(pending[1]) <= max_file_bytes
            ):
                capture, member = pending
                stream.write(member)
                digest.update(member)
                entry["n_records"] += 1
                entry["n_bytes"] += len(member)
                pending = next(members, None)
        yield entry | {"last_key": capture.key, "sha256": digest.hexdigest()}


def write_warc(
    pages: DataFrame,
    path: str,
    max_file_bytes: int = 1_000_000_000,
    shard_bytes: int = 32 << 20,
    min_revisit_bytes: int = 0,
    content_type: str = "text/html; charset=utf-8",
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date_col: str | None = None,
) -> DataFrame:
    """Write one WARC record per row to a new archive directory and return its manifest, with one row per file.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the highest ID becomes
    a `response` record and the others become `revisit` records that refer to it. Each shard holds about
    `shard_bytes` of payload, or more if needed to stay within `MAX_SHARDS`. A file exceeds `max_file_bytes`
    only if it holds a single oversized record.

    A null payload is written as empty, a null or empty URL as `about:blank`, and a missing date as the Unix
    epoch. Null IDs rank lowest. Duplicate rows each get their own record, other columns are ignored, and
    empty input produces an archive with no files. An interrupted run can be retried, but a committed
    archive is never overwritten.
    """
    spark = pages.sparkSession
    if glob_paths(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds an archive")
    file_system, folder = resolve_filesystem(spark, path)
    captures_df = _select_captures(pages, id_col, url_col, payload_col, date_col)
    staging_path = f"{path}/_manifest-{uuid.uuid4().hex}"

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            members = _iter_gzip_members(shard_rows, content_type)
            for entry in _write_rolling_files(
                members, file_system, folder, f"pages-{shard:05}", max_file_bytes
            ):
                yield entry | {"shard": shard}

    with working_tables(spark) as materialize:
        index_df = materialize(
            captures_df.select(
                *_CAPTURE_COLUMNS,
                "content",
                length("payload").cast("long").alias("n_bytes"),
            )
        )
        originals_df = materialize(
            index_df.filter(col("n_bytes") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(struct("page_id", "key", "url", "date")).alias("original"),
                F.count("*").alias("n"),
            )
            .filter("n > 1")
        )
        boundaries = spark.sparkContext.broadcast(
            _compute_shard_boundaries(index_df, shard_bytes)
        )

        def assign_shards(keys: pa.Array) -> pa.Array:
            return pa.array(
                [bisect_right(boundaries.value, key) for key in keys.to_pylist()],
                pa.int32(),
            )

        # Sort a small marker row identifying the original before each duplicate, so payloads are shuffled only once.
        sorted_df = (
            captures_df.select(*_CAPTURE_COLUMNS, "payload")
            .unionByName(
                index_df.join(originals_df, "content").select("key", "original"),
                allowMissingColumns=True,
            )
            .withColumn("shard", arrow_udf(assign_shards, "int")("key"))
            .repartitionById(len(boundaries.value) + 1, "shard")
            .sortWithinPartitions("shard", "key", col("original").isNull())
        )
        map_rows(sorted_df, write_partition, MANIFEST_SCHEMA).write.json(staging_path)
    rename_folder(spark, staging_path, f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed archive's manifest, which lists each file's record count, size, SHA-256 and key range."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/manifest")


def _record_to_page_row(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    is_response = headers["warc-type"] == "response"
    if is_response and format_sha1_digest(payload) != headers["warc-payload-digest"]:
        raise ValueError(
            f"The payload of WARC record {headers['warc-record-id']} doesn't match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": headers["warc-target-uri"],
        "date": headers["warc-date"],
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": refers_to,
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
        "payload_bytes": int(
            parse_headers(http_headers.splitlines()[1:])["content-length"]
        ),
        "payload": payload if is_response else None,
    }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in an archive's manifest as one row per page record. Each file is streamed by a single task.

    Digests and record counts are validated while reading. Revisit records include the payload size
    and digest, but their payload is null.
    """
    file_system, folder = resolve_filesystem(spark, path)

    def read_partition(entries: Iterator[dict]) -> Iterator[dict]:
        for entry in entries:
            n_records = 0
            with file_system.open_input_stream(
                f"{folder}/{entry['file']}", None, 1 << 20
            ) as stream:
                for headers, block in read_records(stream):
                    if headers["warc-type"] != "warcinfo":
                        n_records += 1
                        yield _record_to_page_row(headers, block) | {
                            "file": entry["file"]
                        }
            if n_records != entry["n_records"]:
                raise ValueError(
                    f"{entry['file']} has {n_records} records instead of {entry['n_records']}"
                )

    manifest_df = read_manifest(spark, path)
    return map_rows(
        manifest_df.repartitionByRange(max(manifest_df.count(), 1), "file"),
        read_partition,
        RECORD_SCHEMA,
    )
