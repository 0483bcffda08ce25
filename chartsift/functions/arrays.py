"""Array functions that run in near-linear time, so that one very long note cannot stall a task."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return get(transform(array(value), func), 0)


def prefix_sums(numbers: Column, count: Column) -> Column:
    """Compute the inclusive prefix sums of ``count`` integers in O(log n) passes."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return transform(
            totals, lambda total, i: total + zeroifnull(get(totals, i - stride))
        )

    return aggregate(_descending_powers_of_two(count), numbers, scan_step)


def binary_search_last(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the last item matching ``predicate``. Matching items must form a prefix."""

    def advance(last_index: Column, stride: Column) -> Column:
        next_index = last_index + stride
        return when(predicate(get(items, next_index)), next_index).otherwise(last_index)

    return get(
        items, aggregate(_descending_powers_of_two(size(items)), lit(-1), advance)
    )


def _descending_powers_of_two(count: Column) -> Column:
    """Return the powers of two up to ``count``, in descending order."""
    exponents = sequence(floor(log2(greatest(count, lit(1)))), lit(0))
    return transform(exponents, lambda exponent: F.pow(2.0, exponent).cast("int"))
