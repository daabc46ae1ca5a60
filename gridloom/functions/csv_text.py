"""Expressions for parsing and formatting CSV text stored in a column.

Spark's CSV source applies one header to all the files it reads, but every report has its
own header, so reports are parsed with these expressions instead. Every CR or LF ends a line,
and an unclosed quote extends only to the end of its line, so a malformed line can't corrupt others.
"""

from __future__ import annotations

from gridloom.functions.text import whole_number

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PART_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_PART_PATTERN})?+[^,]*+"
_PLAIN_INTEGERS_PATTERN = r"^(?:,-?[0-9]++)*+,?\z"


def split_lines(text: str) -> str:
    """Split text into non-empty lines, stripping any byte-order mark. Null yields an empty array."""
    content = (
        rf"IF(startswith({text}, '\uFEFF'), substring({text}, 2), coalesce({text}, ''))"
    )
    return rf"array_remove(split(replace({content}, '\r', '\n'), '\n'), '')"


def _unquote(field: str) -> str:
    quoted_content = f"""replace(regexp_extract({field}, r'^"({_QUOTED_CONTENT_PATTERN})', 1), '""', '"')"""
    suffix = f"regexp_replace({field}, r'^{_QUOTED_PART_PATTERN}', '')"
    return (
        f"""IF(startswith({field}, '"'), concat({quoted_content}, {suffix}), {field})"""
    )


def split_fields(line: str) -> str:
    """Split a line into unquoted fields without trimming whitespace."""
    raw_fields = f"regexp_extract_all(concat(',', {line}), r',({_FIELD_PATTERN})', 1)"
    return f"""IF(contains({line}, '"'), transform({raw_fields}, raw -> {_unquote("raw")}), split({line}, ','))"""


def _quote(field: str) -> str:
    quoted = f"""concat('"', replace({field}, '"', '""'), '"')"""
    return (
        f"""IF(contains({field}, ',') OR contains({field}, '"'), {quoted}, {field})"""
    )


def join_fields(column_types: dict[str, str]) -> str:
    """Format columns as a CSV line. Nulls become empty fields, and only fields containing a comma or quote are quoted."""
    fields = (
        _quote(name) if sql_type == "string" else f"string({name})"
        for name, sql_type in column_types.items()
    )
    return (
        "concat_ws(',', "
        + ", ".join(f"coalesce({field}, '')" for field in fields)
        + ")"
    )


def first_field(line: str) -> str:
    """Extract and unquote the first field of a line."""
    return _unquote(f"regexp_extract({line}, r'^{_FIELD_PATTERN}', 0)")


def blank_first_field(line: str) -> str:
    """Replace the first field of a line with an empty string."""
    return f"regexp_replace({line}, r'^{_FIELD_PATTERN}', '')"


def header_has_multiple_columns(lines: str) -> str:
    """Check whether the first line of a file has more than one field."""
    return f"coalesce(get({lines}, 0) RLIKE r'^{_FIELD_PATTERN},', false)"


def parse_integer_fields(line: str, limit: int | str) -> str:
    """Parse up to `limit` fields after a line's empty first field as integers. Invalid fields become null.

    Nearly every line contains only plain integers. These take a fast path of one regex check
    and one array cast, and the remaining lines are parsed field by field.
    """
    fast_path = f"try_cast(slice(split({line}, ','), 2, {limit}) AS ARRAY<INT>)"
    slow_path = f"transform(slice({split_fields(line)}, 2, {limit}), cell -> {whole_number('cell')})"
    return f"IF({line} RLIKE r'{_PLAIN_INTEGERS_PATTERN}', {fast_path}, {slow_path})"


def starts_with_integers(line: str, count: int) -> str:
    """Check whether `count` plain integers of up to nine digits follow the first field, without splitting the line."""
    return rf"{line} RLIKE r'^{_FIELD_PATTERN}(?:,-?[0-9]{{1,9}}+){{{count}}}+(?:,|\z)'"
