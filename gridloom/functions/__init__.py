"""Scalar functions.

Each takes and returns Spark SQL expression strings, for use in `selectExpr`, `filter` and
`named_columns`. The tables here are wide, and an expression string reaches the JVM in one call,
whereas the equivalent `Column` tree takes dozens.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg` from `name="SQL expression"` pairs."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def with_pushdown_barrier(**expressions: str) -> str:
    """Build aliased columns for `selectExpr` that block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, which repeats
    expensive parsing. Filters on a generator's output are not pushed down, so this wraps the
    expressions in a single-row generator.
    """
    return f"inline(array(struct({', '.join(f'{sql} AS {name}' for name, sql in expressions.items())})))"


def sum_columns(columns: Iterable[str]) -> str:
    """Sum columns using 64-bit arithmetic. The result is null if any input is null."""
    return "(0L + " + " + ".join(columns) + ")"


def sum_ignoring_nulls(columns: list[str]) -> str:
    """Sum columns, ignoring nulls. The result is null only if all inputs are null."""
    total = sum_columns(f"coalesce({column}, 0)" for column in columns)
    return f"IF(coalesce({', '.join(columns)}) IS NULL, NULL, {total})"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null unless the denominator is positive."""
    return f"IF(({denominator}) > 0, ({numerator}) / ({denominator}), NULL)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a value to a range. Unlike `least` and `greatest`, this preserves nulls."""
    return f"CASE WHEN ({value}) < {low} THEN {low} WHEN ({value}) > {high} THEN {high} ELSE {value} END"


def double_array(values: Iterable[float]) -> str:
    """Build an array literal of doubles without losing precision."""
    return "array(" + ", ".join(f"{float(value)!r}D" for value in values) + ")"


def has_multiple_values(column: str) -> str:
    """Aggregate: check whether a column has more than one distinct value. Unlike a variance check, this is exact."""
    return f"(min({column}) < max({column}))"


def safe_correlation(x: str, y: str) -> str:
    """Aggregate: compute the Pearson correlation, returning null instead of failing if either input is constant."""
    return f"IF({has_multiple_values(x)} AND {has_multiple_values(y)}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
