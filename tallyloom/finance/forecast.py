"""Forecast monthly amounts with a linear trend and annual seasonality.

All series share the same calendar, so each least-squares forecast is the same weighted sum of
that series' history. The weights depend only on the calendar, so any number of series can be
forecast in a single aggregation.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import safe_divide
from tallyloom.functions.periods import date_array

# Number of most recent months averaged for the naive baseline forecast.
BASELINE_MONTHS = 3

# Minimum months of history each model needs for its terms to be identifiable.
HISTORY_MONTHS = {"level": BASELINE_MONTHS, "trend": 6, "seasonal": 18}


def predict(
    amounts: DataFrame,
    keys: Sequence[str],
    months: Sequence[date],
    horizon: int,
    model: str = "seasonal",
) -> DataFrame:
    """Forecast the last `horizon` of the consecutive `months`, training on the earlier ones.

    `amounts` must have an `amount` for every series in each training month. Amounts in the
    forecast months are returned as `actual_amount` and excluded from training. `model` is "level"
    (intercept only), "trend" (adds a linear trend) or "seasonal" (also adds annual seasonality).
    """
    n_train_months = len(months) - horizon
    if model not in HISTORY_MONTHS:
        raise ValueError(
            f"model must be one of {', '.join(HISTORY_MONTHS)}, not {model}"
        )
    if horizon < 1 or n_train_months < HISTORY_MONTHS[model]:
        raise ValueError(
            f"cannot forecast {horizon} months from {max(n_train_months, 0)} months of history;"
            f" the {model} model needs {HISTORY_MONTHS[model]}"
        )

    sorted_observations = F.sort_array(F.collect_list(F.struct("post_month", "amount")))
    series = amounts.groupBy(*keys).agg(sorted_observations["amount"].alias("amounts"))

    history = F.slice("amounts", 1, n_train_months).cast("array<double>")
    weights = F.lit(compute_forecast_weights(n_train_months, horizon, model).tolist())[
        F.col("step")
    ]
    weighted_amounts = F.zip_with(
        history, weights, lambda amount, weight: amount * weight
    )
    baseline_sum = sum(
        F.col("amounts")[n_train_months - lag - 1] for lag in range(BASELINE_MONTHS)
    )
    forecast_steps = F.posexplode(date_array(months[n_train_months:])).alias(
        "step", "post_month"
    )
    return series.select("*", forecast_steps).select(
        *keys,
        "post_month",
        F.get("amounts", n_train_months + F.col("step")).alias("actual_amount"),
        (baseline_sum.cast("double") / BASELINE_MONTHS).alias("baseline_amount"),
        F.aggregate(weighted_amounts, F.lit(0.0), lambda acc, x: acc + x).alias(
            "forecast_amount"
        ),
    )


def compute_backtest_error(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute forecast and baseline errors and their ratio."""
    actual = F.col("actual_amount")
    return forecasts.agg(
        F.sum(F.abs(F.col("forecast_amount") - actual)).alias("forecast_error"),
        F.sum(F.abs(F.col("baseline_amount") - actual)).alias("baseline_error"),
    ).withColumn("error_ratio", safe_divide("forecast_error", "baseline_error"))


def compute_forecast_weights(
    n_train_months: int, horizon: int, model: str
) -> np.ndarray:
    """Return the least-squares forecast weights as a `(horizon, n_train_months)` matrix."""
    month_index = np.arange(n_train_months + horizon)
    angle = 2 * np.pi * month_index / 12
    regressors = {
        "level": [],
        "trend": [month_index],
        "seasonal": [month_index, np.sin(angle), np.cos(angle)],
    }
    design_matrix = np.column_stack([np.ones(len(month_index)), *regressors[model]])
    return design_matrix[n_train_months:] @ np.linalg.pinv(
        design_matrix[:n_train_months]
    )
