"""List operations on array columns, all built from Spark's higher-order array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def head(arr: Column | str) -> Column:
    """First element; NULL for an empty array."""
    return F.get(_col(arr), 0)


def tail(arr: Column | str) -> Column:
    """Every element after the first, in order; empty when there is at most one."""
    a = _col(arr)
    return F.filter(a, lambda x, i: i > 0)


def sorted_distinct(arr: Column | str) -> Column:
    """Distinct elements in ascending order."""
    return F.array_sort(F.array_distinct(_col(arr)))


def total(arr: Column | str) -> Column:
    """Sum of the elements as a bigint; 0 for an empty array."""
    return F.aggregate(_col(arr), F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def multiples_of(arr: Column | str, k: int) -> Column:
    """Elements divisible by ``k``, in order, repeats kept."""
    return F.filter(_col(arr), lambda x: F.pmod(x, F.lit(k)) == 0)


def contains(arr: Column | str, value: Column | str) -> Column:
    """Whether ``value`` is among the elements."""
    return F.array_contains(_col(arr), _col(value))


def left_fold(arr: Column | str, op) -> Column:
    """Left fold seeded by the first element: op(...op(op(a1, a2), a3)..., an).

    NULL for an empty array; the single element when there is one.
    """
    a = _col(arr)
    return F.when(F.size(a) > 0, F.aggregate(tail(a), F.get(a, 0), op))
