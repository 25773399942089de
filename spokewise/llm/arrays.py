"""Building blocks for per-row algorithms written as SQL array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan (e.g. running sum or max) of non-negative integers in O(n log n)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            return combine(value, F.coalesce(F.get(acc, index - stride), F.lit(0)))

        return F.transform(acc, combine_with_previous)

    def scan(array: Column) -> Column:
        strides = F.expr(f"array({', '.join(str(1 << power) for power in range(31))})")
        return F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(array)), array, scan_step
        )

    return let(values, scan)
