"""Tests for scalar functions. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import re
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.functions import clamp, clock, csv_text, sum_ignoring_nulls, text


def evaluate_expression(
    spark, expression: str, values, sql_type: str = "string"
) -> list:
    df = spark.createDataFrame(pa.table({"x": list(values)})).selectExpr(
        f"CAST(x AS {sql_type})"
    )
    return [row[0] for row in df.selectExpr(expression).collect()]


CASES = {
    "number": (
        text.number("x"),
        {" -12.50 ": -12.5, "07": 7.0}
        | dict.fromkeys([None, "", "+1", "1.", ".5", "1e3", "NaN", "\t1", "1\n", "٣"]),
    ),
    "whole_number": (
        text.whole_number("x"),
        {"7": 7, "07": 7, " 7.00 ": 7, "-2147483648": -(2**31), "0" * 30 + "5": 5}
        | dict.fromkeys(["7.5", "2147483648", "-", "9" * 30]),
    ),
    "us_date": (
        text.parse_us_date("x"),
        {"1/5/2024": date(2024, 1, 5), "02/29/2024": date(2024, 2, 29)}
        | dict.fromkeys(
            [
                "2/29/2023",
                "13/1/2024",
                "1/5/24",
                " 1/5/2024",
                "1/5/2024\n",
                "2024-01-05",
                "1/1/0000",
            ]
        ),
    ),
    "feed_date": (
        text.normalize_feed_date("x"),
        {"2024-03-10 02:30:00": date(2024, 3, 10)}
        | dict.fromkeys(
            [
                "2024-03-10",
                "2024-3-10 00:00:00",
                "2024-02-30 00:00:00",
                "2024-03-10 24:00:00",
            ]
        ),
    ),
    "slot_label": (
        clock.parse_slot_label("x"),
        {"0:00": 0, "00:55": 11, "1:05": 13, "23:55": 287}
        | dict.fromkeys(["00:07", "24:00", "1:5", " 1:05", "001:05"]),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_text_parsing_is_strict(spark, name):
    expression, expected = CASES[name]
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected)))
        == expected
    )


def test_decimals_use_shortest_non_scientific_format(spark):
    expected = {
        0.0: "0.0",
        12.25: "12.25",
        0.1 + 0.2: "0.30000000000000004",
        -1e-5: "-0.00001",
        1.5e10: "15000000000.0",
    }
    assert evaluate_expression(
        spark, text.format_plain_decimal("x"), expected, "double"
    ) == list(expected.values())


def test_utc_offsets_and_day_keys_across_dst_transitions(spark):
    days = ["2020-03-08", "2020-03-09", "2020-11-01", "2020-11-02"]
    assert evaluate_expression(spark, clock.utc_offset_hours("x"), days, "date") == [
        8,
        7,
        7,
        8,
    ]
    assert evaluate_expression(
        spark, clock.next_day_epoch_ms("x"), days[:1], "date"
    ) == [1583712000000]
    assert evaluate_expression(
        spark, clock.calendar_fields("x")["weekday_no"], days[:2], "date"
    ) == [0, 1]


def test_clamp_and_sum_return_null_for_all_null_input(spark):
    assert evaluate_expression(spark, clamp("x", 0, 5), [None, -1, 3, 9], "int") == [
        None,
        0,
        3,
        5,
    ]
    assert evaluate_expression(
        spark, sum_ignoring_nulls(["x", "int(NULL)", "x"]), [None, 2**31 - 1], "int"
    ) == [None, 2**32 - 2]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_csv_splitting_matches_standard_library(spark, rng):
    texts = [
        "".join(rng.choices('ab1 ,,,"""\r\né', k=rng.randrange(25))) for _ in range(150)
    ]
    expected = [
        [next(csv.reader([line])) for line in re.findall(r"[^\r\n]+", content)]
        for content in texts
    ]
    lines_expr = csv_text.split_lines("x")
    struct_expr = f"""struct(
        transform({lines_expr}, line -> {csv_text.split_fields("line")}),
        transform({lines_expr}, line -> {csv_text.first_field("line")}),
        {csv_text.header_has_multiple_columns(lines_expr)})"""
    assert evaluate_expression(spark, struct_expr, texts) == [
        (rows, [row[0] for row in rows], bool(rows) and len(rows[0]) > 1)
        for rows in expected
    ]


def test_very_long_quoted_field_is_not_truncated(spark):
    label = 'a,"' * 100_000
    line = '"' + label.replace('"', '""') + '",5'
    assert evaluate_expression(spark, csv_text.split_fields("x"), [line]) == [
        [label, "5"]
    ]
