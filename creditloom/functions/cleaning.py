"""SQL expressions for cleaning raw numeric and categorical values.

These helpers take a column name and return a SQL string. They are applied to hundreds of columns at
once, and one `selectExpr` call is ten times faster to build than the equivalent tree of `Column` objects.
"""

from __future__ import annotations

from collections.abc import Iterable

UNKNOWN_CATEGORY = "unknown"


def quoted(name: str) -> str:
    """Quote and escape an arbitrary column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return a SQL string literal, hex-encoded so that any characters are safe."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def number_literal(value: float) -> str:
    """Return a full-precision SQL double literal. Infinite values are supported."""
    return f"double('{float(value)!r}')"


def typed_array_sql(expressions: Iterable[str], element_type: str) -> str:
    """Build an array of SQL expressions that keeps its element type even when empty."""
    return f"CAST(array({', '.join(expressions)}) AS ARRAY<{element_type}>)"


def number(name: str) -> str:
    """Cast the column to double; true becomes 1 and false becomes 0."""
    return f"CAST({quoted(name)} AS DOUBLE)"


def is_finite_sql(name: str) -> str:
    """Return a predicate that is true for finite values, false for NaN and infinities, and null for null."""
    return f"(abs({number(name)}) < double('inf'))"


def finite_or_null_sql(name: str) -> str:
    """Cast the column to double, replacing NaN and infinities with null."""
    return f"IF({is_finite_sql(name)}, {number(name)}, NULL)"


def filled_number(name: str) -> str:
    """Cast the column to double, replacing null and NaN with 0."""
    return f"coalesce(nanvl({number(name)}, 0D), 0D)"


def finite_or_zero(name: str) -> str:
    """Like `filled_number`, but also replace infinities with 0, since linear models cannot be fitted to them."""
    return f"IF({is_finite_sql(name)}, {number(name)}, 0D)"


def filled_category(name: str) -> str:
    """Replace null and empty strings with 'unknown', leaving other values unchanged."""
    return f"IF({quoted(name)} <> '', {quoted(name)}, '{UNKNOWN_CATEGORY}')"
