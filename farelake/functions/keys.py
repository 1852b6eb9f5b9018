"""Join conditions and grouping helpers where NULL is a value of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equi-join condition that treats NULL as equal to NULL on every column.

    Catalyst turns ``<=>`` into ordinary hash keys, so the join still shuffles or
    broadcasts on these columns rather than falling back to a nested loop.
    """
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def any_null(columns: list[str]) -> Column:
    """True when any of the columns is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def all_set(columns: list[str]) -> Column:
    """True when none of the columns is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    extra: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping the left side's key columns.

    The right side's keys are renamed first, so the same table may appear on both
    sides (self-joins after an aggregate) without ambiguous column references.
    ``extra`` may refer to right-side non-key columns by name.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__right_{k}")
    condition = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__right_{k}"]) for k in keys])
    if extra is not None:
        condition = condition & extra
    joined = left.join(renamed, condition, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__right_{k}" for k in keys])
