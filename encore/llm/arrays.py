"""Column expressions over arrays that stay linear in the array's length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x)


def _running(numbers: Column) -> Column:
    return F.aggregate(numbers, F.array().cast("array<int>"),
                       lambda a, x: F.array_append(a, F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(0)) + x))


def running_total(numbers: Column) -> Column:
    """Running totals of an array, summed in blocks so that long arrays stay cheap."""
    def in_blocks(a: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(a), F.lit(BLOCK))
        blocks = F.transform(starts, lambda i: F.slice(a, i, F.lit(BLOCK)))
        return let(blocks, lambda b: F.flatten(F.zip_with(
            b, _running(F.transform(b, total)),
            lambda block, upto: F.transform(_running(block), lambda x: x + upto - total(block)))))
    return let(numbers, lambda a: F.when(F.size(a) > 0, in_blocks(a)).otherwise(F.array().cast("array<int>")))
