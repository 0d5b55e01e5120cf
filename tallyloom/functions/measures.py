"""Aggregation, ratio and allocation expressions that distinguish null from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data type of all published monetary totals.
MONEY_TYPE = "decimal(28,2)"

# HyperLogLog with 2^14 registers estimates a distinct count with a standard error of 0.8%.
REGISTER_BITS = 14


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over rows matching `condition`, returning null if there are no values."""
    return F.sum(F.when(condition, _to_column(value)))


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `condition`, returning 0 if there are no values."""
    return F.coalesce(
        F.sum(value) if condition is None else sum_if(condition, value), F.lit(0)
    )


def sum_money(value: Column | str, condition: Column | None = None) -> Column:
    """Return `sum_or_zero` cast to `MONEY_TYPE`."""
    return sum_or_zero(value, condition).cast(MONEY_TYPE)


def unique_value_or_null(value: Column | str) -> Column:
    """Return the group's only distinct non-null value, or null if there are none or several."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def build_distinct_sketch(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(value, REGISTER_BITS)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def allocate_evenly(total: Column | str, row_count: Column | str) -> Column:
    """Split a header-level total evenly across rows. A total of 0 means unset and returns null."""
    return safe_divide(F.nullif(_to_column(total), F.lit(0)), row_count)
