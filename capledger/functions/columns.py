"""NULL-aware column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so sums skip it instead of being poisoned by it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def sum_or_zero(c: Column) -> Column:
    """Sum that skips NULLs and gives 0.0 when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division that gives NULL instead of failing or yielding infinity on 0."""
    return F.try_divide(numerator, denominator)


def strict_int(text: Column) -> Column:
    """Integer value of text made of an optional sign and digits, else NULL.

    ``' 2017'`` or ``'2017.0'`` are not such text and give NULL, as does a
    number outside the integer range.
    """
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def rename_values(c: Column, renames: Iterable[tuple[str, str]]) -> Column:
    """Whole-value renames; values without a rename, and NULL, stay as they are."""
    out = None
    for old, new in renames:
        out = (F.when(c == F.lit(old), F.lit(new)) if out is None
               else out.when(c == F.lit(old), F.lit(new)))
    return c if out is None else out.otherwise(c)


def group_without_null_keys(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """``groupBy(keys).agg(aggs)`` without the groups in which a key is NULL.

    NULL-key groups are dropped after aggregating (``count(key) > 0``) rather
    than by filtering rows first. A row filter on these keys would be pushed
    down into shared upstream steps, such as the de-duplication of contract
    histories, making otherwise identical branches of one plan differ so
    that Spark could no longer run their shuffle once and reuse it.
    """
    present = [F.count(F.col(k)).alias(f"_n_{k}") for k in keys]
    grouped = df.groupBy(*keys).agg(*aggs, *present)
    keep = reduce(lambda a, b: a & b, [F.col(f"_n_{k}") > 0 for k in keys])
    return grouped.where(keep).drop(*[f"_n_{k}" for k in keys])
