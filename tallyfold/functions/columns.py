"""Helpers for column references and row-level expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    monotonically_increasing_id,
    struct,
    xxhash64,
)


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]


def row_struct(names: Iterable[str]) -> Column:
    """Pack the columns into a non-null struct that compares field by field."""
    return struct(*columns(names))


def row_hash(names: Iterable[str]) -> Column:
    """Compute a 64-bit hash of the columns.

    Spark's hash functions skip nulls, which would make (null, 'a') and ('a', null) collide, so the
    null mask is hashed too.
    """
    cols = columns(names)
    return xxhash64(*[col.isNull() for col in cols], *cols)


def row_index_in_partition() -> Column:
    """Return the 0-based row index in the partition: the low 33 bits of the monotonic id."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Predicate pushdown inlines a projected expression everywhere the filter references it.
    Catalyst does not push such filters through a generator, so this wraps the expression in one
    that yields a single row.
    """
    return explode(array(expression))
