"""Column expression helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def only_if(condition: Column, value: ColumnOrName) -> Column:
    """Return ``value`` where ``condition`` is true, otherwise null so that aggregates ignore the row."""
    return F.when(condition, as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return ``value`` if it is positive, otherwise null."""
    value = as_column(value)
    return F.when(value > 0, value)


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs. Values may be columns or literals."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse 1/0 or true/false (case-insensitive) as a boolean. Any other value becomes null."""
    text = as_column(text)
    return (
        F.when(text.isin("0", "1"), text == "1")
        .when(text.rlike(r"(?i)\Atrue\z"), True)
        .when(text.rlike(r"(?i)\Afalse\z"), False)
    )


def has_line_break(columns: Iterable[str]) -> Column:
    """Check whether any of the string columns contains a line feed or carriage return."""
    concatenated = F.concat_ws("", *columns)
    return concatenated.contains("\n") | concatenated.contains("\r")
