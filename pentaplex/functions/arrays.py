"""Null-aware reductions over array columns, used to aggregate inside one match row.

A match's ten participants live in one array, so team and match totals are computed with
higher-order functions on that row instead of exploding and shuffling.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(arr: Column, value: Callable[[Column], Column], keep=None) -> Column:
    """Sum of ``value(x)`` over the elements kept by ``keep``; nulls skipped, null when none."""
    items = F.filter(arr, keep) if keep is not None else arr
    vals = F.filter(F.transform(items, lambda x: value(x).cast("bigint")), lambda v: v.isNotNull())
    return F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0).cast("bigint"), lambda a, v: a + v))


def array_mean(arr: Column, value: Callable[[Column], Column], keep=None) -> Column:
    """Mean of the non-null ``value(x)``; null when none."""
    items = F.filter(arr, keep) if keep is not None else arr
    vals = F.filter(F.transform(items, lambda x: value(x).cast("double")), lambda v: v.isNotNull())
    total = F.aggregate(vals, F.lit(0.0), lambda a, v: a + v)
    return F.when(F.size(vals) > 0, total / F.size(vals))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
