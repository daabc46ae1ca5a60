from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from gridloom.llm import warc
from gridloom.llm.queries import read_corpus_table, warc_round_trip
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
PAGES = [
    (
        n,
        f"https://{'hot' if n % 3 else n}.example.org/{n % 50}",
        generate_text(150, n % 120),
    )
    for n in range(300)
]
SMALL_SIZE_LIMITS = {"max_file_bytes": 12_000, "shard_bytes": 100_000}


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def build_expected_records(pages) -> list[tuple]:
    original_id_by_html = {
        html or "": page_id
        for page_id, _, html in sorted(pages, key=lambda page: page[0])
    }
    return [
        (page_id, len((html or "").encode()), digest(html), *type_and_ref)
        for page_id, _, html in pages
        for type_and_ref in [
            (
                ("response", None)
                if original_id_by_html[html or ""] == page_id
                else ("revisit", original_id_by_html[html or ""])
            )
        ]
    ]


def read_archive_bytes(directory) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes()
        for file in sorted(Path(directory).glob("*.warc.gz"))
    }


def test_sorted_size_limited_files_match_manifest_and_round_trip(spark, store_dir):
    manifest = (
        warc.write_warc(
            table(spark, PAGES, PAGES_SCHEMA), store_dir, **SMALL_SIZE_LIMITS
        )
        .orderBy("file")
        .collect()
    )
    files = read_archive_bytes(store_dir)
    assert [(row.file, row.n_bytes, row.sha256) for row in manifest] == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert (
        max(map(len, files.values())) <= 12_000
        and len(files) > len({row.shard for row in manifest}) >= 4
    )
    keys = [key for row in manifest for key in (row.first_key, row.last_key)]
    assert keys == sorted(keys)

    records = warc.read_warc(spark, store_dir).collect()
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert_rows(
        ([row[name] for name in columns] for row in records),
        build_expected_records(PAGES),
    )
    payloads = {row.record_id: row.payload for row in records}
    restored = [
        (row.page_id, row.url, payloads[row.refers_to_record or row.record_id].decode())
        for row in records
    ]
    assert sorted(restored) == PAGES


def test_record_is_gzip_member_in_standard_warc_format(spark, store_dir):
    page = (
        7,
        "http://example.org/a b\r\nEvil: é",
        "<p>é</p>",
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    )
    warc.write_warc(
        table(spark, [page], f"{PAGES_SCHEMA}, fetched timestamp"),
        store_dir,
        date_col="fetched",
    )
    [content], decompressor = read_archive_bytes(
        store_dir
    ).values(), zlib.decompressobj(wbits=31)
    assert decompressor.decompress(content).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )
    header, _, body = (
        gzip.decompress(decompressor.unused_data).decode().partition("\r\n\r\n")
    )
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 9\r\n\r\n<p>é</p>"
    assert body == f"{block}\r\n\r\n"
    assert set(header.split("\r\n")) >= {
        "WARC-Type: response",
        "WARC-Date: 2024-03-10T02:30:00Z",
        "WARC-Target-URI: http://example.org/a%20b%0D%0AEvil:%20%C3%A9",
        f"WARC-Payload-Digest: sha1:{digest('<p>é</p>')}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        f"Content-Length: {len(block.encode())}",
    }


def test_output_is_byte_identical_after_interruption_and_repartitioning(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    baseline_dir = str(tmp_path / "first")
    retry_dir = str(tmp_path / "second")
    warc.write_warc(
        table(spark, PAGES, PAGES_SCHEMA), baseline_dir, **SMALL_SIZE_LIMITS
    )
    shuffled_df = table(spark, PAGES[::-1], PAGES_SCHEMA).repartition(5)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warc, "rename_folder", raise_interrupted)
        warc.write_warc(shuffled_df, retry_dir, **SMALL_SIZE_LIMITS)
    assert not Path(retry_dir, "manifest").exists()
    warc.write_warc(shuffled_df, retry_dir, **SMALL_SIZE_LIMITS)
    assert read_archive_bytes(baseline_dir) == read_archive_bytes(retry_dir)
    with pytest.raises(FileExistsError):
        warc.write_warc(shuffled_df, retry_dir)


def test_writes_one_record_per_edge_case_row(spark, store_dir):
    long_text = generate_text(400_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "u", "same"),
        (3, "u", "same"),
        (None, "u", "same"),
    ]
    rows += [(4, "u" * 5000, long_text), (5, "u", "\r\n\r\nWARC/1.1\r\n")]
    pages_df = with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "key shard payload content date original"
    )
    warc.write_warc(pages_df, store_dir, max_file_bytes=100_000, min_revisit_bytes=1)
    records_df = warc.read_warc(spark, store_dir)
    assert collect_sorted_rows(
        records_df, "page_id", "record_type", "refers_to", "payload_bytes"
    ) == [
        *[
            (None, "revisit", 3, 4),
            (1, "response", None, 0),
            (2, "response", None, 0),
            (3, "response", None, 4),
        ],
        *[
            (3, "revisit", 3, 4),
            (4, "response", None, len(long_text)),
            (5, "response", None, 14),
        ],
    ]
    assert len(set(collect_sorted_rows(records_df, "record_id"))) == len(rows)


def test_empty_input_produces_empty_archive(spark, store_dir):
    assert warc.write_warc(table(spark, [], PAGES_SCHEMA), store_dir).isEmpty()
    assert warc.read_warc(spark, store_dir).isEmpty()


def test_read_detects_corrupted_payload(spark, store_dir):
    warc.write_warc(table(spark, [(1, "u", "the payload")], PAGES_SCHEMA), store_dir)
    [file] = Path(store_dir).glob("*.warc.gz")
    # Simulate corruption by changing one payload byte.
    file.write_bytes(
        gzip.compress(
            gzip.decompress(file.read_bytes()).replace(b"the payload", b"the peyload")
        )
    )
    with pytest.raises(PythonException, match="damaged"):
        warc.read_warc(spark, store_dir).collect()


def test_sample_pages_round_trip(spark, medium_dir):
    pages = collect_sorted_rows(read_corpus_table(spark, medium_dir, "pages"))
    assert_rows(
        warc_round_trip(spark, medium_dir).drop("file").collect(),
        build_expected_records(pages),
    )
