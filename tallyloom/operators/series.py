"""Monthly time series operators.

Inputs must already be aggregated to one row per series and month. The size of a series is then
bounded by the number of months, regardless of skew in the source, so it fits in a single task.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.functions.periods import date_array, month_number

# Scores closer to zero than this are floating-point noise.
SCORE_EPSILON = 1e-9


def calendar_window(keys: Sequence[str], month_col: str) -> WindowSpec:
    """Return a per-series window in which `rangeBetween` counts calendar months, not rows."""
    return Window.partitionBy(*keys).orderBy(month_number(month_col))


def lag_months(value: Column | str, window: WindowSpec, months: int) -> Column:
    """Return the value exactly `months` calendar months earlier; null if that month has no row."""
    return F.first(value).over(window.rangeBetween(-months, -months))


def trailing_average(
    value: Column | str, window: WindowSpec, months: int = 3
) -> Column:
    """Average the non-null values in the `months` calendar months before the current one."""
    return window_mean(value, window.rangeBetween(-months, -1))


def window_mean(value: Column | str, window: WindowSpec) -> Column:
    """Return the window mean as a double; decimals are summed exactly before the division."""
    return F.try_divide(
        F.sum(value).over(window).cast("double"), F.count(value).over(window)
    )


def collect_month_map(month_col: str, value: Column | str) -> Column:
    """Aggregate a series to a map from month to value, skipping rows with a null month."""
    return F.map_from_entries(
        F.collect_list(F.when(F.isnotnull(month_col), F.struct(month_col, value)))
    )


def fill_missing_months(
    df: DataFrame, keys: Sequence[str], month_col: str, months: Sequence[date]
) -> DataFrame:
    """Return one row per series for each of `months`, filling missing values with 0.

    All columns other than the keys and the month are measures. A series is included even if all
    its rows fall outside `months`. Each series is exploded within its partition, so the filled
    rows are never joined or shuffled.
    """
    measures = [name for name in df.columns if name not in (*keys, month_col)]
    month_maps = df.groupBy(*keys).agg(
        collect_month_map(month_col, F.struct(*measures)).alias("_months")
    )
    entry = F.try_element_at("_months", month_col)
    return month_maps.withColumn(month_col, F.explode(date_array(months))).select(
        *keys,
        month_col,
        *(F.coalesce(entry[name], F.lit(0)).alias(name) for name in measures)
    )


def with_streaks(
    df: DataFrame, keys: Sequence[str], month_col: str, status_col: str
) -> DataFrame:
    """Add `previous_status`, `streak_start` and `streak_months`.

    A streak is a run of consecutive calendar months with the same status. A missing month or a
    null status ends it, and rows with a null status belong to no streak.
    """
    window = calendar_window(keys, month_col)
    current_status = F.col(status_col)
    is_streak_start = ~current_status.eqNullSafe(F.col("previous_status"))
    latest_start = F.max(F.when(is_streak_start, F.col(month_col))).over(window)
    streak_length = month_number(month_col) - month_number("streak_start") + 1
    return (
        df.withColumn("previous_status", lag_months(status_col, window, 1))
        .withColumn("streak_start", F.when(current_status.isNotNull(), latest_start))
        .withColumn("streak_months", streak_length.cast("bigint"))
    )


def z_score(value: str, window: WindowSpec) -> Column:
    """Standardize by the series' mean and sample standard deviation; null for a constant series."""
    has_variance = F.min(value).over(window) < F.max(value).over(window)
    deviation = F.col(value) - F.avg(value).over(window)
    return F.when(
        has_variance, F.try_divide(deviation, F.stddev_samp(value).over(window))
    )


def snap_to_zero(score: Column) -> Column:
    return F.when(F.abs(score) < SCORE_EPSILON, 0.0).otherwise(score)
