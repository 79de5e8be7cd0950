"""Array expressions for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression for every element wherever a lambda references it.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def array_cumsum(values: Column) -> Column:
    """Compute the inclusive prefix sum of an array.

    The stride doubles with each pass (a Hillis-Steele scan), so this is O(n log n). Appending to
    an array n times would be O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    def scan(array: Column) -> Column:
        last_level = floor(log2(greatest(size(array), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), last_level), array, scan_step)

    return let(values.cast("array<long>"), scan)
