"""Strict parsing and formatting of numbers and dates. Invalid input parses to null."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_NUMBER_PATTERN = r"^ *-?[0-9]+(\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"^ *-?[0-9]+(\.0+)? *\z"
_US_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_FEED_DATE_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def number(text: str) -> str:
    """Parse a plain decimal such as ` -12.5 ` as a double. Plus signs, exponents and `NaN` are rejected."""
    return f"IF({text} RLIKE r'{_NUMBER_PATTERN}', try_cast({text} AS DOUBLE), NULL)"


def whole_number(text: str) -> str:
    """Parse a 32-bit integer written as `7`, `07` or `7.0`."""
    return f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast(substring_index({text}, '.', 1) AS INT), NULL)"


def parse_us_date(text: str) -> str:
    """Parse a valid date in strict month/day/year format, with a four-digit year."""
    iso_date = f"regexp_replace({text}, r'{_US_DATE_PATTERN}', '$3-$1-$2')"
    return f"IF({text} RLIKE r'{_US_DATE_PATTERN}', try_cast({iso_date} AS DATE), NULL)"


def normalize_feed_date(text: str) -> str:
    """Extract the date from a valid timestamp in strict `YYYY-MM-DD HH:MM:SS` format."""
    return f"IF({text} RLIKE r'{_FEED_DATE_PATTERN}', try_cast(substring({text}, 1, 10) AS DATE), NULL)"


def null_if_empty(text: str) -> str:
    """Replace an empty string with null."""
    return f"IF({text} = '', NULL, {text})"


def format_us_date(day: str) -> str:
    """Format a date as `MM/DD/YYYY`."""
    return f"date_format({day}, 'MM/dd/yyyy')"


def format_feed_date(day: str) -> str:
    """Format a date as a midnight timestamp in the feed's format."""
    return f"concat(string({day}), ' 00:00:00')"


def format_plain_decimal(value: str) -> str:
    """Format a double with just enough digits to round-trip, never using scientific notation."""
    fixed_point = f"format_number({value}, concat('0.0', repeat('#', 339)))"
    return f"IF({value} = 0 OR abs({value}) BETWEEN 1e-3 AND 9999999, string({value}), {fixed_point})"


def ascii_lower(text: str, drop: str = "") -> str:
    """Lowercase ASCII letters only, and remove the characters in `drop`."""
    return f"translate({text}, '{ascii_uppercase}{drop}', '{ascii_lowercase}')"
