"""Forecasts of each sensor's next 5-minute mean temperature."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.times import floor_time
from tallymill.models.regression import fit_lad_regression, prediction
from tallymill.operators.sensor_history import WINDOW_SECONDS
from tallymill.operators.sensors import filter_complete_readings
from tallymill.plans.scratch import materialize

# Changes up to this many degrees are treated as normal drift and noise rather than spikes.
_TYPICAL_CHANGE = 1.0
# Changes above this many degrees are device faults, clipped so they do not dominate the fit.
_MAX_CHANGE = 100.0
# Residuals below this many degrees all get the same weight in the fit.
_RESIDUAL_FLOOR = 0.1


def forecast_temperature(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the forecast, actual and previous mean per sensor and window from ``cutoff`` onwards.

    A single linear model for all sensors predicts the change from the previous window. It is
    trained on windows that end by ``cutoff`` and minimises absolute error to be robust to spikes.
    """
    window_start = F.col("window_start")
    windows = (
        filter_complete_readings(readings)
        .groupBy(
            "sensor_id",
            floor_time(F.col("reading_ts"), WINDOW_SECONDS).alias("window_start"),
        )
        .agg(
            F.avg("temperature").alias("actual_temp"),
            F.min("temperature").alias("lowest"),
            F.max("temperature").alias("highest"),
        )
    )
    features = _build_features()
    change = F.col("actual_temp") - F.col("previous_temp")
    examples = materialize(
        windows.withColumns(
            {"previous_temp": _lag_by_sensor("actual_temp", 1), **features}
        )
        .where(F.col("previous_temp").isNotNull())
        .withColumn("change", _clip(change, _MAX_CHANGE))
    )
    training = examples.where(window_start < floor_time(F.lit(cutoff), WINDOW_SECONDS))
    coefficients = fit_lad_regression(
        training, list(features), "change", _RESIDUAL_FLOOR
    )
    forecast = F.col("previous_temp") + prediction(coefficients)
    return examples.where(window_start >= cutoff).select(
        "sensor_id",
        "window_start",
        "actual_temp",
        "previous_temp",
        forecast.alias("forecast_temp"),
    )


def _lag_by_sensor(column: str, offset: int) -> Column:
    return F.lag(column, offset).over(
        Window.partitionBy("sensor_id").orderBy("window_start")
    )


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(F.zeroifnull(value), F.lit(limit)), F.lit(-limit))


def _build_features() -> dict[str, Column]:
    """Build lag features as differences from the previous mean, or 0 where history is missing."""
    lag_1, lag_2, lag_3 = (
        _lag_by_sensor("actual_temp", offset) for offset in (1, 2, 3)
    )
    median = F.greatest(F.least(lag_1, lag_2), F.least(F.greatest(lag_1, lag_2), lag_3))
    # A spike skews a window's mean, but the opposite extreme stays near the true level.
    level = F.greatest(
        F.least(median, _lag_by_sensor("highest", 1)), _lag_by_sensor("lowest", 1)
    )
    trends = {
        f"trend_{offset}": _clip(
            lag_1 - _lag_by_sensor("actual_temp", offset), _TYPICAL_CHANGE
        )
        for offset in (2, 3, 5, 12)
    }
    return {
        "to_level": _clip(level - lag_1, _MAX_CHANGE),
        "near_level": _clip(level - lag_1, _TYPICAL_CHANGE),
        "to_median": _clip(median - lag_1, _MAX_CHANGE),
        "near_median": _clip(median - lag_1, _TYPICAL_CHANGE),
        **trends,
    }
