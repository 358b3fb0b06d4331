"""Helpers for building Spark SQL expression strings.

Tables here have up to two hundred columns that all get the same transformation. A SQL string costs one JVM call, while
the same expression built from ``Column`` objects costs several per operator, so wide projections and aggregations use
these helpers. Except for ``ident``, ``quote_identifiers`` and ``literal``, they take SQL expression strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.layout import TEST, TRAIN

ASCII_WHITE_SPACE = " \t\n\v\f\r"
PADDING_PATTERN = r"^\s++|(?<!\s)\s++\z"
INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"
DECIMAL_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def ident(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(ident, names))


def literal(value: object) -> str:
    """Format None, a number or a string as a SQL literal, or a list of those as an array."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"DOUBLE('{value}')"
    if isinstance(value, (list, tuple)):
        return array(map(literal, value))
    return str(value)


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def is_in(value: str, allowed: Iterable[object]) -> str:
    """Build an ``IN`` predicate over the Python values ``allowed`` that evaluates to false instead of null."""
    return f"coalesce({value} IN ({', '.join(map(literal, allowed))}), false)"


def to_aliased_columns(
    expressions: Mapping[str, str] | None = None, **named_exprs: str
) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expr} AS {ident(name)}")
        for name, expr in {**(expressions or {}), **named_exprs}.items()
    ]


def to_column_map(
    expressions: Mapping[str, str] | None = None, **named_exprs: str
) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {
        name: F.expr(expr)
        for name, expr in {**(expressions or {}), **named_exprs}.items()
    }


def trim_whitespace(expr: str) -> str:
    """Strip all leading and trailing ASCII whitespace; the built-in ``trim`` strips only spaces."""
    return f"regexp_replace({expr}, {literal(PADDING_PATTERN)}, '')"


def normalize_regime(expr: str, common_values: Iterable[str] = ()) -> str:
    """Trim and uppercase a regime. Trimming costs more than the scan itself, so ``common_values`` bypass it."""
    already_normalized = [
        value
        for value in common_values
        if value == value.strip(ASCII_WHITE_SPACE).upper()
    ]
    return _passthrough_if_in(
        expr, already_normalized, f"upper({trim_whitespace(expr)})"
    )


def normalize_split(expr: str) -> str:
    """Trim and lowercase a split name."""
    return _passthrough_if_in(expr, [TRAIN, TEST], f"lower({trim_whitespace(expr)})")


def _passthrough_if_in(expr: str, values: list[str], otherwise: str) -> str:
    condition = " OR ".join(f"{expr} = {literal(value)}" for value in values)
    return f"IF({condition}, {expr}, {otherwise})" if values else otherwise


def finite_or_null(number: str) -> str:
    """Cast to double, replacing NaN and infinities with null. Spark orders NaN above infinity."""
    return f"IF(abs(DOUBLE({number})) < DOUBLE('inf'), DOUBLE({number}), NULL)"


def is_decimal(expr: str) -> str:
    """Check for decimal notation with an optional exponent. A plain cast would also accept ``1f`` or ``0x1p3``."""
    return f"({expr} RLIKE {literal(DECIMAL_PATTERN)})"


def parse_decimal(expr: str) -> str:
    """Parse a string as a double, or null if invalid. Surrounding spaces are ignored; huge exponents give infinity."""
    return f"IF({is_decimal(expr)}, try_cast({expr} AS DOUBLE), NULL)"


def parse_integer(expr: str) -> str:
    """Parse a string as a 64-bit integer, or null if invalid. Surrounding spaces are ignored."""
    return (
        f"IF({expr} RLIKE {literal(INTEGER_PATTERN)}, try_cast({expr} AS BIGINT), NULL)"
    )


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over pairwise-complete rows; null if either column is constant on them.

    The built-in ``corr`` fails on a constant column in ANSI mode, and rounding can hide that a column is constant.
    """
    both_vary = " AND ".join(
        f"min(IF({other} IS NULL, NULL, {expr})) < max(IF({other} IS NULL, NULL, {expr}))"
        for expr, other in ((x, y), (y, x))
    )
    return f"IF({both_vary}, try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))), NULL)"
