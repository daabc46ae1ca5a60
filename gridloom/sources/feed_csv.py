"""Read and write the curtailment feed as CSV: one file per source, with a header and five fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions import csv_text
from gridloom.schema import FEED_HEADERS
from gridloom.sources.csv_files import read_lines, write_csv_files


def write_feed_csv(lines_df: DataFrame, path: str) -> str:
    """Write feed lines in `line_id` order and return the output folder.

    Line breaks inside a field are escaped, so the record stays on one line and the field remains unparseable.
    """
    field_exprs = {
        header: rf"replace(replace({name}, '\r', r'\r'), '\n', r'\n')"
        for name, header in FEED_HEADERS.items()
    }
    return write_csv_files(lines_df, path, "feed.csv", ["line_id"], field_exprs)


def scan_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read feed files into `source_id`, `line_id` and the five feed fields, mapped by position."""
    lines_df = read_lines(spark, path).filter("line_no > 0")
    split_df = lines_df.selectExpr(
        "source_id", "line_no", f"{csv_text.split_fields('line_text')} AS fields"
    )
    field_exprs = [
        f"get(fields, {position}) AS {name}"
        for position, name in enumerate(FEED_HEADERS)
    ]
    return split_df.selectExpr("source_id", "line_no AS line_id", *field_exprs)
