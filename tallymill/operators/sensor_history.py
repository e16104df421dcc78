"""Batch analyses of historical readings. ``readings`` is the output of ``sensor_readings``.

Window functions partitioned by sensor process one row per 5 minutes, regardless of the sensor's
reading volume. Steps that need individual readings in order use ``ordered_scan``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import add_present, differs_by_more_than
from tallymill.functions.times import add_seconds, parse_duration, floor_time
from tallymill.operators.sensors import (
    WATERMARK_DELAY,
    SLIDING_WINDOW,
    WINDOW,
    window_mean,
    filter_complete_readings,
    pooled_mean,
    compute_window_partials,
)
from tallymill.plans import ordered
from tallymill.plans.joins import lookup_join
from tallymill.plans.scratch import materialize

WINDOW_SECONDS = 300
LATENESS_CANDIDATES_MINUTES = (2, 10, 60, 240)

# Relative tolerance below which a difference between means is treated as floating-point noise.
_MEAN_TOLERANCE = 1e-12


def compute_all_windows(
    readings: DataFrame, lateness: str = WATERMARK_DELAY
) -> DataFrame:
    """Compute the tumbling and sliding windows in batch, including late readings and open windows.

    ``temperature`` is the mean for kind ``tumbling`` and the maximum for kind ``sliding``.
    ``finished`` indicates whether a streaming query over all readings would have emitted the window.
    """
    partials = materialize(compute_window_partials(readings))
    reading_count = F.sum("reading_count").alias("reading_count")
    tumbling = partials.groupBy("window").agg(
        pooled_mean().alias("temperature"), reading_count
    )
    sliding = (
        partials.select("*", "window.start")
        .groupBy(F.window("start", SLIDING_WINDOW, WINDOW), "sensor_id")
        .agg(F.max("max_temp").alias("temperature"), reading_count)
    )
    watermark = partials.agg(F.max("last_ts")).scalar() - parse_duration(lateness)
    return (
        sliding.withColumn("kind", F.lit("sliding"))
        .unionByName(
            tumbling.withColumn("kind", F.lit("tumbling")), allowMissingColumns=True
        )
        .select(
            "kind",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "sensor_id",
            "temperature",
            "reading_count",
            (F.col("window.end") <= watermark).alias("finished"),
        )
    )


def compute_window_means(readings: DataFrame) -> DataFrame:
    """Return ``sensor_id, window_start, avg_temp`` per 5-minute window of complete readings."""
    return compute_window_partials(filter_complete_readings(readings)).select(
        "sensor_id",
        F.col("window.start").alias("window_start"),
        window_mean().alias("avg_temp"),
    )


def resample(readings: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Resample each sensor to 5-minute means, filling short gaps by linear interpolation."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("window_start")
    start = F.col("window_start")
    mean = F.col("avg_temp")
    step = F.col("step")
    gap = F.unix_seconds(F.lead(start).over(sensor_window)) - F.unix_seconds(start)
    steps = F.when(
        F.col("gap") <= max_gap_minutes * 60, F.col("gap") / WINDOW_SECONDS
    ).otherwise(1)
    interpolated_temp = mean + (F.col("next_temp") - mean) * step / F.col("steps")
    return (
        compute_window_means(readings)
        .withColumns({"gap": gap, "next_temp": F.lead(mean).over(sensor_window)})
        .withColumn("steps", steps.cast("int"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
        .select(
            "sensor_id",
            add_seconds(start, step * WINDOW_SECONDS).alias("window_start"),
            F.when(step == 0, mean).otherwise(interpolated_temp).alias("avg_temp"),
            (step > 0).alias("interpolated"),
        )
    )


def detect_spikes(
    readings: DataFrame,
    threshold: float = 5.0,
    history_minutes: int = 60,
    min_history: int = 5,
) -> DataFrame:
    """Return readings more than ``threshold`` degrees from the sensor's trailing mean.

    A sliding window frame would re-aggregate a busy sensor's history for every reading. Instead,
    time is split into blocks as long as the lookback, and each per-timestamp aggregate is copied
    into the next block at its expiry time (``is_echo``). A row's history is then the preceding
    original rows plus the following copies in its block. Expired values are never subtracted, so
    an extreme outlier leaves no residual rounding error.
    """
    history_seconds = history_minutes * 60
    ts = F.col("reading_ts")
    is_copy = F.col("is_echo")
    readings = filter_complete_readings(readings).select(
        "sensor_id", "reading_ts", "temperature"
    )
    events = (
        readings.groupBy("sensor_id", "reading_ts")
        .agg(
            F.count("*").alias("n"),
            F.sum("temperature").alias("total"),
            F.min("temperature").alias("lowest"),
            F.max("temperature").alias("highest"),
        )
        .withColumn("is_echo", F.explode(F.lit([False, True])))
        .withColumn(
            "reading_ts",
            F.when(is_copy, add_seconds(ts, history_seconds)).otherwise(ts),
        )
        .withColumn("block", floor_time(ts, history_seconds))
    )
    scanned = ordered.ordered_scan(
        events,
        by=["sensor_id", "block"],
        order=["reading_ts", "is_echo"],
        own_n=ordered.preceding_sum(F.when(~is_copy, F.col("n"))),
        own_total=ordered.preceding_sum(F.when(~is_copy, F.col("total"))),
        echoed_n=ordered.following_sum(F.when(is_copy, F.col("n"))),
        echoed_total=ordered.following_sum(F.when(is_copy, F.col("total"))),
    )

    def is_spike(column_name: str) -> Column:
        return differs_by_more_than(F.col(column_name), F.col("history_avg"), threshold)

    history_total = add_present(F.col("own_total"), F.col("echoed_total"))
    spike_timestamps = (
        scanned.withColumn(
            "history_count", add_present(F.col("own_n"), F.col("echoed_n"))
        )
        .withColumn("history_avg", history_total / F.col("history_count"))
        .where(~is_copy & (F.col("history_count") >= min_history))
        .where(is_spike("lowest") | is_spike("highest"))
        .select("sensor_id", "reading_ts", "history_count", "history_avg")
    )
    candidates = lookup_join(readings, spike_timestamps, ["sensor_id", "reading_ts"])
    return candidates.where(is_spike("temperature"))


def fit_calibration(readings: DataFrame, min_windows: int = 12) -> DataFrame:
    """Fit a least-squares regression of each sensor's 5-minute means on the fleet-wide means.

    A healthy sensor has a slope near 1. A constant bias appears in the intercept, a stuck sensor
    has a slope of 0, and a noisy sensor has a large ``rmse``.
    """
    partials = materialize(compute_window_partials(filter_complete_readings(readings)))
    fleet_means = partials.groupBy("window").agg(pooled_mean().alias("x"))
    slope = F.regr_slope("y", "x")
    residual_variance = F.var_pop("y") - slope * F.covar_pop("y", "x")
    return (
        lookup_join(partials.withColumn("y", window_mean()), fleet_means, ["window"])
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("window_count"),
            slope.alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
            (F.max("x") - F.min("x") > _MEAN_TOLERANCE * F.max(F.abs("x"))).alias(
                "x_varies"
            ),
        )
        .where((F.col("window_count") >= min_windows) & F.col("x_varies"))
        .drop("x_varies")
    )


def build_lateness_report(
    readings: DataFrame, delays_minutes: Sequence[int] = LATENESS_CANDIDATES_MINUTES
) -> DataFrame:
    """Count the readings that would have been late, per batch and candidate watermark delay.

    ``cutoff`` is the maximum event time of all earlier batches minus the delay. Windowed streaming
    queries drop a reading older than the cutoff only if its window has also been finalized.
    """
    ts = F.col("reading_ts")
    prior_max_timestamps = ordered.ordered_scan(
        readings.groupBy("batch_no").agg(F.max(ts).alias("latest")),
        by=[],
        order=["batch_no"],
        seen=ordered.preceding_max("latest"),
    )

    def build_delay_metrics(delay_minutes: int) -> Column:
        cutoff = add_seconds(F.col("seen"), -60 * delay_minutes)
        return F.struct(
            F.lit(delay_minutes).alias("delay_minutes"),
            cutoff.alias("cutoff"),
            F.count("*").alias("reading_count"),
            F.count_if(ts.isNull()).alias("no_time"),
            F.count_if(ts < cutoff).alias("behind_cutoff"),
            F.count_if(ts < floor_time(cutoff, WINDOW_SECONDS)).alias(
                "in_finished_window"
            ),
        )

    return (
        lookup_join(readings, prior_max_timestamps, ["batch_no"])
        .groupBy("batch_no", "seen")
        .agg(F.array(*map(build_delay_metrics, delays_minutes)).alias("outcomes"))
        .select("batch_no", F.inline("outcomes"))
    )


def compute_baselines(
    readings: DataFrame,
    min_readings: int = 30,
    num_stddevs: float = 3.0,
    min_tolerance: float = 1.0,
) -> DataFrame:
    """Compute the mean and anomaly tolerance per sensor with at least ``min_readings`` values."""
    tolerance = F.greatest(
        num_stddevs * F.stddev_pop("temperature"), F.lit(min_tolerance)
    )
    return (
        readings.dropna(subset=["sensor_id", "temperature"])
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("temp_count"),
            F.avg("temperature").alias("baseline_avg"),
            tolerance.alias("allowed_gap"),
        )
        .where(F.col("temp_count") >= min_readings)
        .drop("temp_count")
    )


@dataclass(frozen=True)
class HeatLimits:
    """Temperatures at which an alert opens and clears, with hysteresis to prevent flapping."""

    open_above: float = 30.0
    clear_below: float = 28.0

    def __post_init__(self) -> None:
        if self.clear_below > self.open_above:
            raise ValueError(
                "an alert cannot clear above the temperature at which it opens"
            )


DEFAULT_HEAT_THRESHOLDS = HeatLimits()


def to_heat_points(readings: DataFrame) -> DataFrame:
    """Convert complete readings to points for ``detect_heat_episodes``, with ``times`` set to 1."""
    return filter_complete_readings(readings).select(
        "sensor_id", "reading_ts", "temperature", F.lit(1).cast("bigint").alias("times")
    )


def detect_heat_episodes(points: DataFrame, thresholds: HeatLimits) -> DataFrame:
    """Return one row per alert from points with ``sensor_id, reading_ts, temperature, times``.

    An alert is open at a point if the last preceding hot point is later than the last cool one.
    Using a scan instead of a state machine lets one sensor's points be spread across tasks.
    ``times`` is the number of timestamps a point represents, which lets a streaming query compact
    the history of an open alert.
    """
    ts = F.col("reading_ts")
    is_hot = F.col("temperature") > thresholds.open_above
    is_cool = F.col("temperature") < thresholds.clear_below
    scanned = ordered.ordered_scan(
        points.groupBy("sensor_id", "reading_ts").agg(
            F.max("temperature").alias("temperature"), F.max("times").alias("times")
        ),
        by=["sensor_id"],
        order=["reading_ts"],
        last_hot=ordered.preceding_max(F.when(is_hot, ts)),
        last_cool=ordered.preceding_max(F.when(is_cool, ts)),
    )
    was_open = F.greatest("last_hot", "last_cool") == F.col("last_hot")
    return (
        scanned.where(is_hot | was_open)
        .groupBy("sensor_id", "last_cool")
        .agg(
            F.min(ts).alias("opened_at"),
            F.max(F.when(is_cool, ts)).alias("cleared_at"),
            F.max("temperature").alias("peak_temp"),
            F.sum(F.when(~is_cool, F.col("times"))).alias("time_count"),
        )
        .drop("last_cool")
    )


def heat_alerts(
    readings: DataFrame, thresholds: HeatLimits = DEFAULT_HEAT_THRESHOLDS
) -> DataFrame:
    """Return all open and cleared alerts, using the maximum temperature per sensor and timestamp."""
    return detect_heat_episodes(to_heat_points(readings), thresholds)
