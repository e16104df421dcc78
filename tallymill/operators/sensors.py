"""Temperature statistics for both streaming and batch DataFrames.

``readings`` is the output of ``sensor_readings``. Counts include readings with a null temperature,
while mean, min and max ignore them. Windows are epoch-aligned and end-exclusive. Every aggregate
uses map-side partial aggregation, so a high-volume sensor or window does not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import finite_or_null
from tallymill.functions.times import (
    SECONDS_PER_DAY,
    add_seconds,
    duration_micros,
    parse_iso_time,
)
from tallymill.plans.evaluation import with_column_once
from tallymill.plans.scratch import materialize

WATERMARK_DELAY = "2 minutes"
WINDOW = "5 minutes"
SLIDING_WINDOW = "10 minutes"
SESSION_GAP = "15 minutes"

# Spark's watermark starts at the Unix epoch and would drop timestamps up to then, e.g. from a reset
# sensor clock. Streams therefore shift event time forward by enough days to cover the year 0.
STREAM_CLOCK = "stream_clock"
_CLOCK_OFFSET_SECONDS = 720_000 * SECONDS_PER_DAY


def with_finite_temperature(raw_readings: DataFrame) -> DataFrame:
    """Replace non-finite temperatures with null. Sufficient for time-independent statistics."""
    return raw_readings.withColumn("temperature", finite_or_null(F.col("temperature")))


def sensor_readings(
    raw_readings: DataFrame, lateness: str | None = WATERMARK_DELAY
) -> DataFrame:
    """Replace ``reading_time`` with the parsed ``reading_ts``, and non-finite temperatures with null.

    On a stream, a window is finalized once a reading at least ``lateness`` past its end is seen.
    The watermark is set on an additional ``STREAM_CLOCK`` column; see ``from_stream_clock``.
    """
    ts = parse_iso_time(F.col("reading_time"))
    readings = with_column_once(with_finite_temperature(raw_readings), "reading_ts", ts)
    if raw_readings.isStreaming and lateness:
        shifted_ts = add_seconds(F.col("reading_ts"), _CLOCK_OFFSET_SECONDS)
        readings = readings.withColumn(STREAM_CLOCK, shifted_ts).withWatermark(
            STREAM_CLOCK, lateness
        )
    return readings.drop("reading_time")


def from_stream_clock(shifted_ts: Column) -> Column:
    """Convert a ``STREAM_CLOCK`` timestamp, such as a window bound, back to event time."""
    return add_seconds(shifted_ts, -_CLOCK_OFFSET_SECONDS)


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Drop readings that are missing a sensor id, timestamp or temperature."""
    return readings.dropna(subset=["sensor_id", "reading_ts", "temperature"])


def _time_column_name(readings: DataFrame) -> str:
    return STREAM_CLOCK if STREAM_CLOCK in readings.columns else "reading_ts"


def _to_event_time(readings: DataFrame, name: str) -> Column:
    return (
        from_stream_clock(F.col(name))
        if _time_column_name(readings) == STREAM_CLOCK
        else F.col(name)
    )


def _epoch_aligned_window(
    readings: DataFrame, size: str, slide: str | None = None
) -> Column:
    """Build epoch-aligned windows of any duration, compensating for the ``STREAM_CLOCK`` offset."""
    slide, offset = slide or size, 0
    if _time_column_name(readings) == STREAM_CLOCK:
        offset = _CLOCK_OFFSET_SECONDS * 1_000_000 % duration_micros(slide)
    return F.window(_time_column_name(readings), size, slide, f"{offset} microseconds")


def _window_bounds(
    readings: DataFrame, window_col: str = "window", prefix: str = "window_"
) -> list[Column]:
    return [
        _to_event_time(readings, f"{window_col}.{bound}").alias(prefix + bound)
        for bound in ("start", "end")
    ]


def compute_running_sensor_stats(readings: DataFrame) -> DataFrame:
    """Compute all-time mean, count, min and max per sensor, including late and null-timestamp rows."""
    return readings.groupBy("sensor_id").agg(
        F.avg("temperature").alias("avg_temp"),
        F.count("*").alias("reading_count"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    )


def compute_tumbling_stats(readings: DataFrame, size: str = WINDOW) -> DataFrame:
    """Compute the mean temperature and reading count per tumbling window, across all sensors."""
    return (
        readings.groupBy(_epoch_aligned_window(readings, size))
        .agg(
            F.avg("temperature").alias("avg_temp"), F.count("*").alias("reading_count")
        )
        .select(*_window_bounds(readings), "avg_temp", "reading_count")
    )


def compute_sliding_stats(
    readings: DataFrame, size: str = SLIDING_WINDOW, slide: str = WINDOW
) -> DataFrame:
    """Compute the maximum temperature and reading count per sensor and sliding window."""
    return (
        readings.groupBy(_epoch_aligned_window(readings, size, slide), "sensor_id")
        .agg(
            F.max("temperature").alias("max_temp"), F.count("*").alias("reading_count")
        )
        .select(*_window_bounds(readings), "sensor_id", "max_temp", "reading_count")
    )


def compute_window_partials(readings: DataFrame, size: str = WINDOW) -> DataFrame:
    """Compute partial aggregates (counts, sums, maxima) per sensor and ``window`` for rollups."""
    return _aggregate_partials(readings, size).withColumn(
        "window", F.struct(*_window_bounds(readings, prefix=""))
    )


def _aggregate_partials(readings: DataFrame, size: str) -> DataFrame:
    return readings.groupBy("sensor_id", _epoch_aligned_window(readings, size)).agg(
        F.count("*").alias("reading_count"),
        F.count("temperature").alias("temp_count"),
        F.sum("temperature").alias("temp_sum"),
        F.max("temperature").alias("max_temp"),
        F.max("reading_ts").alias("last_ts"),
    )


def window_mean() -> Column:
    """Return the mean temperature for one row of ``compute_window_partials``."""
    return F.try_divide("temp_sum", "temp_count")


def pooled_mean() -> Column:
    """Return the count-weighted mean of ``compute_window_partials`` rows, not a mean of means."""
    return F.try_divide(F.sum("temp_sum"), F.sum("temp_count"))


def compute_hourly_rollup(readings: DataFrame) -> DataFrame:
    """Roll up each sensor's 5-minute windows into hourly statistics."""
    return (
        _aggregate_partials(readings, WINDOW)
        .groupBy("sensor_id", F.window("window", "1 hour").alias("hour"))
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.count("*").alias("window_count"),
            pooled_mean().alias("avg_temp"),
            F.max(window_mean()).alias("peak_5min_avg"),
        )
        .withColumn("hour", _to_event_time(readings, "hour.start"))
        .withColumnRenamed("hour", "hour_start")
    )


def sessionize_readings(readings: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Group each sensor's readings into session windows that end ``gap`` after the last reading."""
    return (
        readings.groupBy(
            "sensor_id", F.session_window(_time_column_name(readings), gap)
        )
        .agg(
            F.count("*").alias("reading_count"), F.avg("temperature").alias("avg_temp")
        )
        .select(
            "sensor_id",
            *_window_bounds(readings, "session_window", "session_"),
            "reading_count",
            "avg_temp",
        )
    )


def hottest_sensors(cells: DataFrame, k: int = 3) -> DataFrame:
    """Return each window's top ``k`` sensors by maximum temperature, with the fleet-wide mean.

    ``cells`` is the output of ``compute_window_partials``.
    """
    valid_partials = cells.where(F.col("temp_count") > 0)
    cells = materialize(valid_partials).withColumn(
        "window_start", F.col("window.start")
    )
    rank_window = Window.partitionBy("window_start").orderBy(
        F.desc("max_temp"), "sensor_id"
    )
    fleet_means = cells.groupBy("window_start").agg(
        pooled_mean().alias("fleet_avg_temp")
    )
    return (
        cells.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= k)
        .join(fleet_means, "window_start")
        .select("window_start", "place", "sensor_id", "max_temp", "fleet_avg_temp")
    )
