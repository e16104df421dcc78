"""Statistics over a stream of raw readings: ``sensor_id, temperature, reading_time``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators import sensors
from tallymill.operators.sensors import (
    WATERMARK_DELAY,
    STREAM_CLOCK,
    from_stream_clock,
    sensor_readings,
)
from tallymill.streaming.runner import (
    CONTINUOUS,
    RunningStream,
    StreamOptions,
    append_rows,
    append_micro_batches,
    keep_complete_result,
    merge_micro_batches,
)

READING_SCHEMA = "sensor_id string, reading_ts timestamp, temperature double"
HOTTEST_SENSORS_SCHEMA = "window_start timestamp, place int, sensor_id string, max_temp double, fleet_avg_temp double"

# Metric column names in the output tables include the window duration.
TUMBLING_COLUMN_ALIASES = {"avg_temp": "avg_temp_5min", "reading_count": "count_5min"}
SLIDING_COLUMN_ALIASES = {"max_temp": "max_temp_10min", "reading_count": "count_10min"}

_MERGE_LOCAL_SESSIONS_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def start_running_stats(
    raw: DataFrame, path: str, options: StreamOptions = CONTINUOUS
) -> RunningStream:
    """Maintain all-time statistics per sensor. Late readings are always included."""
    stats_df = sensors.compute_running_sensor_stats(
        sensors.with_finite_temperature(raw)
    )
    return keep_complete_result(stats_df, path, options)


def start_tumbling_stats(
    raw: DataFrame,
    path: str,
    options: StreamOptions = CONTINUOUS,
    lateness: str = WATERMARK_DELAY,
) -> RunningStream:
    """Append the mean and count over all sensors for each finalized 5-minute window."""
    stats_df = sensors.compute_tumbling_stats(sensor_readings(raw, lateness))
    return append_rows(
        stats_df.withColumnsRenamed(TUMBLING_COLUMN_ALIASES), path, options
    )


def start_sliding_stats(
    raw: DataFrame,
    path: str,
    options: StreamOptions = CONTINUOUS,
    lateness: str = WATERMARK_DELAY,
) -> RunningStream:
    """Append each sensor's maximum and count per finalized 10-minute window (5-minute slide)."""
    stats_df = sensors.compute_sliding_stats(sensor_readings(raw, lateness))
    return append_rows(
        stats_df.withColumnsRenamed(SLIDING_COLUMN_ALIASES), path, options
    )


def start_hourly_rollup(
    raw: DataFrame,
    path: str,
    options: StreamOptions = CONTINUOUS,
    lateness: str = WATERMARK_DELAY,
) -> RunningStream:
    """Append each sensor's finalized hourly statistics, rolled up from its 5-minute windows."""
    return append_rows(
        sensors.compute_hourly_rollup(sensor_readings(raw, lateness)), path, options
    )


def start_sessions(
    raw: DataFrame,
    path: str,
    options: StreamOptions = CONTINUOUS,
    lateness: str = WATERMARK_DELAY,
) -> RunningStream:
    """Append each sensor's session windows once an inactivity gap closes them.

    Sessions are merged within each partition before the shuffle to avoid skew. Otherwise all
    readings from a high-volume sensor would go to one task.
    """
    sessions_df = sensors.sessionize_readings(sensor_readings(raw, lateness))
    return append_rows(
        sessions_df, path, options.with_setting(_MERGE_LOCAL_SESSIONS_CONF, True)
    )


def start_hottest(
    raw: DataFrame,
    path: str,
    options: StreamOptions = CONTINUOUS,
    lateness: str = WATERMARK_DELAY,
) -> RunningStream:
    """Append the three hottest sensors of each finalized window, with the fleet-wide mean.

    A window's partial aggregates are all emitted in one micro-batch, so ranking needs no state.
    """
    partials_df = sensors.compute_window_partials(sensor_readings(raw, lateness))
    return append_micro_batches(
        partials_df, sensors.hottest_sensors, HOTTEST_SENSORS_SCHEMA, path, options
    )


def start_dedup(
    raw: DataFrame,
    path: str,
    options: StreamOptions = CONTINUOUS,
    lateness: str = WATERMARK_DELAY,
) -> RunningStream:
    """Append deduplicated readings, keeping state for each only until the watermark passes it.

    ``dropDuplicates`` would shuffle every copy of a reading to the same task. An aggregation merges
    copies before the shuffle: a reading is new if all of them arrived in the current micro-batch.
    """
    flagged_df = (
        sensor_readings(raw, lateness)
        .where(F.col("reading_ts").isNotNull())
        .withColumn("arrival", F.current_timestamp())
        .groupBy("sensor_id", STREAM_CLOCK, "temperature")
        .agg((F.min("arrival") == F.max("arrival")).alias("is_new"))
        .withColumn("reading_ts", from_stream_clock(F.col(STREAM_CLOCK)))
    )
    return append_micro_batches(
        flagged_df,
        lambda df: df.where("is_new"),
        READING_SCHEMA,
        path,
        options,
        mode="update",
    )


def start_latest_reading(
    raw: DataFrame, path: str, options: StreamOptions = CONTINUOUS
) -> RunningStream:
    """Upsert each sensor's latest reading by event time, so late data never overwrites it.

    Ties go to the higher temperature and then to the earlier ``batch_no``, if the stream has one.
    """
    if "batch_no" not in raw.columns:
        raw = raw.withColumn("batch_no", F.lit(None).cast("int"))
    reading = F.struct("reading_ts", "temperature", "batch_no")
    ordering_key = F.struct("reading_ts", "temperature", F.bitwise_not("batch_no"))

    def upsert(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(batch_df.select(*existing_df.columns))
            .groupBy("sensor_id")
            .agg(F.max_by(reading, ordering_key).alias("latest"))
            .select("sensor_id", "latest.*")
        )

    readings_df = sensors.filter_complete_readings(sensor_readings(raw, lateness=None))
    return merge_micro_batches(
        readings_df, upsert, f"{READING_SCHEMA}, batch_no int", path, options
    )
