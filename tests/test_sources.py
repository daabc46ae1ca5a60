"""Test source file formats. The malformed files are synthetic."""

from __future__ import annotations

from pathlib import Path
from gridloom.plans.audits import parse_release_pages
from gridloom.plans.fact_store import export_fact_csv
from tests import brute_force
from tests.builders import make_download, make_feed_line, make_workbook, write_tables
from tests.compare import assert_rows


def test_parsed_release_pages_match_brute_force(spark, medium_dir):
    pages = brute_force.fetch_rows(
        "SELECT snapshot_id, source_id, fetched_at, html FROM release_pages", medium_dir
    )
    assert_rows(
        parse_release_pages(spark, medium_dir).collect(),
        [(*ids, *brute_force.parse_announcement(html)) for *ids, html in pages],
    )
