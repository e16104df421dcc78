"""Batch queries over ``sensor_readings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.sensors import ReadingArchive, backfill_windows
from tallymill.operators import sensor_history, sensors
from tallymill.plans.scratch import scratch_path
from tallymill.queries.common import WITH_READINGS, read_parsed_readings
from tallymill.sources.tables import list_batch_numbers, read_table

# Additional CTEs that compute running, tumbling and sliding statistics over ``readings``.
STATISTICS_CTES = """
running AS (
    SELECT sensor_id, avg(temperature) AS avg_temp, count(*) AS reading_count,
        min(temperature) AS min_temp, max(temperature) AS max_temp
    FROM readings GROUP BY sensor_id
), tumbling AS (
    SELECT slot AS window_start, slot + INTERVAL 5 MINUTE AS window_end,
        avg(temperature) AS avg_temp, count(*) AS reading_count
    FROM readings WHERE slot IS NOT NULL GROUP BY slot
), sliding AS (
    SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, sensor_id,
        max(temperature) AS max_temp, count(*) AS reading_count
    FROM (SELECT *, unnest([slot, slot - INTERVAL 5 MINUTE]) AS window_start FROM readings)
    WHERE slot IS NOT NULL GROUP BY window_start, sensor_id
)"""
WITH_STATISTICS = f"{WITH_READINGS}, {STATISTICS_CTES}"


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored readings with parsed timestamps."""
    return read_parsed_readings(spark, data_dir).select(
        "sensor_id", "temperature", "reading_ts"
    )


PARSED_READINGS_SQL = (
    f"{WITH_READINGS} SELECT sensor_id, temperature, reading_ts FROM readings"
)


def running_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, count, minimum and maximum per sensor over all stored readings."""
    readings_df = sensors.with_finite_temperature(
        read_table(spark, data_dir, "sensor_readings")
    )
    return sensors.compute_running_sensor_stats(readings_df)


RUNNING_STATS_SQL = f"{WITH_STATISTICS} SELECT * FROM running"


def tumbling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and count across all sensors per 5-minute window, finalized or not."""
    return sensors.compute_tumbling_stats(read_parsed_readings(spark, data_dir))


TUMBLING_STATS_SQL = f"{WITH_STATISTICS} SELECT * FROM tumbling"


def sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum and count per sensor and 10-minute sliding window, finalized or not."""
    return sensors.compute_sliding_stats(read_parsed_readings(spark, data_dir))


SLIDING_STATS_SQL = f"{WITH_STATISTICS} SELECT * FROM sliding"


def sensor_windows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill tumbling and sliding windows into a date-partitioned table and return it."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return backfill_windows(readings_df, scratch_path(spark, "windows")).drop(
        "window_date"
    )


ALL_WINDOWS_SQL = f"""{WITH_STATISTICS}
SELECT *, window_end <= (FROM watermark) AS finished
FROM (
    SELECT 'sliding' AS kind, window_start, window_end, sensor_id, max_temp AS temperature,
        reading_count
    FROM sliding
    UNION ALL SELECT 'tumbling', window_start, window_end, NULL, avg_temp, reading_count
    FROM tumbling
)"""


def sensor_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's readings to 5-minute means, interpolating gaps of up to an hour."""
    return sensor_history.resample(read_parsed_readings(spark, data_dir))


RESAMPLED_READINGS_SQL = f"""{WITH_READINGS},
means AS (
    SELECT sensor_id, slot, avg(temperature) AS mean, lead(mean) OVER series AS next_mean,
        date_diff('minute', slot, lead(slot) OVER series) AS gap
    FROM complete GROUP BY sensor_id, slot WINDOW series AS (PARTITION BY sensor_id ORDER BY slot)
)
SELECT sensor_id, slot AS window_start, mean AS avg_temp, false AS interpolated FROM means
UNION ALL
SELECT sensor_id, slot + to_minutes(passed), mean + (next_mean - mean) * passed / gap, true
FROM (SELECT *, unnest(range(5, gap, 5)) AS passed FROM means WHERE gap <= 60)"""


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings more than 5 degrees from their sensor's mean over the preceding hour."""
    return sensor_history.detect_spikes(read_parsed_readings(spark, data_dir))


SPIKES_SQL = f"""{WITH_READINGS}
SELECT sensor_id, reading_ts, temperature, count(*) OVER history AS history_count,
    avg(temperature) OVER history AS history_avg
FROM complete
WINDOW history AS (
    PARTITION BY sensor_id ORDER BY reading_ts
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY history_count >= 5 AND abs(temperature - history_avg) > 5.000000001"""


def sensor_calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression for each sensor against the mean across all sensors."""
    return sensor_history.fit_calibration(read_parsed_readings(spark, data_dir))


CALIBRATION_FIT_SQL = f"""{WITH_READINGS},
points AS (
    SELECT sensor_id, avg(temperature) AS y,
        sum(sum(temperature)) OVER fleet / sum(count(*)) OVER fleet AS x
    FROM complete GROUP BY sensor_id, slot WINDOW fleet AS (PARTITION BY slot)
), fits AS (
    SELECT sensor_id, count(*) AS window_count, regr_slope(y, x) AS slope,
        regr_intercept(y, x) AS intercept
    FROM points GROUP BY sensor_id HAVING window_count >= 12 AND max(x) - min(x) > 1e-10
)
SELECT fits.*, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM fits JOIN points USING (sensor_id) GROUP BY ALL"""


def sensor_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per batch that would be late under each of four watermark delays."""
    return sensor_history.build_lateness_report(read_parsed_readings(spark, data_dir))


LATENESS_REPORT_SQL = f"""{WITH_READINGS},
seen AS (
    SELECT batch_no, max(max(reading_ts)) OVER (
        ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest
    FROM readings GROUP BY batch_no
), cutoffs AS (
    SELECT batch_no, delay_minutes, latest - to_minutes(delay_minutes) AS cutoff
    FROM (SELECT *, unnest([2, 10, 60, 240]) AS delay_minutes FROM seen)
)
SELECT cutoffs.*, count(*) AS reading_count, count(*) - count(reading_ts) AS no_time,
    count(*) FILTER (reading_ts < cutoff) AS behind_cutoff,
    count(*) FILTER (slot + INTERVAL 5 MINUTE <= cutoff) AS in_finished_window
FROM cutoffs JOIN readings USING (batch_no) GROUP BY ALL"""


def sensor_table_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch to a date-partitioned table, compact it and return partition statistics."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    archive = ReadingArchive(spark, scratch_path(spark, "readings"))
    for batch_no in list_batch_numbers(readings_df):
        archive.add_delivery(batch_no, readings_df.where(F.col("batch_no") == batch_no))
    archive.compact()
    return archive.overview()


# The file count is only guaranteed for partitions with up to 500,000 readings.
COMPACTED_DATES_SQL = f"""{WITH_READINGS}
SELECT reading_ts::DATE AS reading_date, count(*) AS reading_count,
    count(DISTINCT sensor_id) AS sensor_count, count(DISTINCT batch_no) AS batch_count,
    avg(temperature) AS avg_temp, ceil(count(*) / 1000000)::BIGINT AS file_count
FROM readings GROUP BY ALL"""
