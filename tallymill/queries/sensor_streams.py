"""Streaming queries over ``sensor_readings`` and ``sensor_drops``, each run to completion."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.sensor_history import compute_baselines
from tallymill.operators.sensors import with_finite_temperature
from tallymill.plans.scratch import scratch_path
from tallymill.queries.common import (
    WITH_READINGS,
    as_files,
    iso_time_sql,
    json_number_sql,
    json_objects_sql,
    json_string_sql,
    single_run_options,
)
from tallymill.queries.sensors import STATISTICS_CTES, WITH_STATISTICS
from tallymill.sources.parsing import parse_sensor_lines
from tallymill.sources.readers import stream_sensor_files
from tallymill.sources.tables import read_repartitioned, read_table, stream_table
from tallymill.sources.versioned import LogTable
from tallymill.sources.writers import sensor_json_columns, write_sensor_json, write_text
from tallymill.streaming import alerts, sensors
from tallymill.streaming.heat import HeatAlertTables, start_heat_alerts
from tallymill.streaming.late_data import replay_tumbling_stats
from tallymill.streaming.loads import start_sensor_load
from tallymill.streaming.monitor import SensorMonitor, query_monitor
from tallymill.streaming.replay import NO_DELAY_OPTIONS, Replay
from tallymill.streaming.runner import UNTIL_DONE, RunningStream, StreamOptions

_StreamStarter = Callable[[DataFrame, str, StreamOptions], RunningStream]

_STATUS_SCHEMA = (
    "batch_no int, kind string, row_count bigint, reading_count bigint, top_temp double, "
    "last_window_start timestamp"
)

_ARRIVALS_CTE = f"""
arrivals AS (
    SELECT line_id, doc, {json_string_sql("doc", "sensor_id")} AS sensor_id,
        {json_number_sql("doc", "temperature")} AS temperature,
        {json_string_sql("doc", "timestamp")} AS reading_time,
        {iso_time_sql("reading_time")} AS reading_ts
    FROM ({json_objects_sql("sensor_drops")})
)"""


def _run_stream_from_json(
    spark: SparkSession, data_dir: str, start_stream: _StreamStarter, name: str
) -> DataFrame:
    options = single_run_options(spark, data_dir, "sensor_readings")
    with as_files(
        read_repartitioned(spark, data_dir, "sensor_readings"), write_sensor_json
    ) as input_path:
        raw_df = stream_sensor_files(spark, input_path)
        return (
            start_stream(raw_df, scratch_path(spark, "sensor-stream"), options)
            .publish_as(name)
            .result()
        )


def _run_stream_from_table(
    spark: SparkSession, data_dir: str, start_stream: _StreamStarter
) -> DataFrame:
    options = single_run_options(spark, data_dir, "sensor_readings")
    raw_df = stream_table(spark, data_dir, "sensor_readings")
    return start_stream(raw_df, scratch_path(spark, "sensor-stream"), options).result()


def sensor_running_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings as JSON files and return running statistics per sensor."""
    return _run_stream_from_json(
        spark, data_dir, sensors.start_running_stats, "sensor_running_stats"
    )


def sensor_tumbling_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings as JSON files and return finalized 5-minute windows across all sensors."""
    return _run_stream_from_json(
        spark, data_dir, sensors.start_tumbling_stats, "sensor_tumbling_stats"
    )


FINISHED_TUMBLING_SQL = f"""{WITH_STATISTICS}
SELECT window_start, window_end, avg_temp AS avg_temp_5min, reading_count AS count_5min
FROM tumbling WHERE window_end <= (FROM watermark)"""


def sensor_sliding_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings as JSON files and return finalized sliding windows per sensor."""
    return _run_stream_from_json(
        spark, data_dir, sensors.start_sliding_stats, "sensor_sliding_stats"
    )


FINISHED_SLIDING_SQL = f"""{WITH_STATISTICS}
SELECT window_start, window_end, sensor_id, max_temp AS max_temp_10min,
    reading_count AS count_10min
FROM sliding WHERE window_end <= (FROM watermark)"""


def sensor_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three statistics streams concurrently on the raw files and union their outputs."""
    options = single_run_options(spark, data_dir, "sensor_drops")
    with (
        as_files(
            read_repartitioned(spark, data_dir, "sensor_drops"), write_text
        ) as input_path,
        SensorMonitor(
            spark, input_path, scratch_path(spark, "monitor"), options, "monitor"
        ) as monitor,
    ):
        monitor.wait()

    column_aliases = [
        *sensors.TUMBLING_COLUMN_ALIASES.items(),
        *sensors.SLIDING_COLUMN_ALIASES.items(),
    ]
    alias_to_column = {alias: column for column, alias in column_aliases}
    running_df, tumbling_df, sliding_df = (
        monitor.report(kind)
        .withColumnsRenamed(alias_to_column)
        .withColumn("kind", F.lit(kind))
        for kind in monitor.streams
    )
    metric_columns = ["reading_count", "avg_temp", "min_temp", "max_temp"]
    return (
        running_df.unionByName(tumbling_df, allowMissingColumns=True)
        .unionByName(sliding_df, allowMissingColumns=True)
        .select("kind", "sensor_id", "window_start", *metric_columns)
    )


MONITOR_TABLES_SQL = f"""
WITH {_ARRIVALS_CTE},
readings AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, reading_ts) AS slot FROM arrivals),
{STATISTICS_CTES}
SELECT kind, sensor_id, window_start, reading_count, avg_temp, min_temp, max_temp
FROM (
    SELECT 'running' AS kind, * FROM running
    UNION ALL BY NAME SELECT 'tumbling' AS kind, * FROM tumbling
    UNION ALL BY NAME SELECT 'sliding' AS kind, * FROM sliding
)
WHERE kind = 'running'
    OR window_end <= (SELECT max(reading_ts) - INTERVAL 2 MINUTE FROM readings)"""


def sensor_monitor_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the running monitor's tables from a separate session after each batch."""
    path = scratch_path(spark, "monitor")
    reader_session = spark.newSession()
    status_table = LogTable(
        spark, scratch_path(spark, "monitor-status"), _STATUS_SCHEMA
    )
    num_partitions = single_run_options(
        spark, data_dir, "sensor_readings"
    ).state_partitions
    options = replace(NO_DELAY_OPTIONS, state_partitions=num_partitions)
    with (
        Replay(
            read_table(spark, data_dir, "sensor_readings"), sensor_json_columns()
        ) as replay,
        SensorMonitor(spark, replay.source, path, options, prefix=None) as monitor,
    ):
        for step, batch_no in enumerate(replay.steps(*monitor.streams.values())):
            status_df = query_monitor(reader_session, path).withColumn(
                "batch_no", F.lit(batch_no)
            )
            status_table.write(step, status_df)
    return status_table.read()


MONITOR_STATUS_SQL = f"""{WITH_READINGS},
marks AS (
    SELECT batch_no, mark, lag(mark) OVER (ORDER BY batch_no) AS closed FROM (
        SELECT batch_no, max(max(reading_ts)) OVER (ORDER BY batch_no) - INTERVAL 2 MINUTE AS mark
        FROM readings GROUP BY batch_no
    )
), shapes(kind, back, minutes) AS (
    VALUES ('running', NULL, NULL), ('tumbling', 0, 5), ('sliding', 0, 10), ('sliding', 5, 10)
), counted AS (
    SELECT kind, batch_no, temperature, if(kind = 'tumbling', NULL, sensor_id) AS sensor,
        slot - to_minutes(back) AS window_start, window_start + to_minutes(minutes) AS window_end
    FROM readings JOIN marks USING (batch_no), shapes
    WHERE kind = 'running' OR window_end > coalesce(closed, '-infinity')
), held AS (
    SELECT marks.batch_no, kind, window_start, count(*) AS n,
        if(kind = 'sliding', max(temperature), avg(temperature)) AS figure
    FROM counted JOIN marks ON counted.batch_no <= marks.batch_no
    WHERE kind = 'running' OR window_end <= mark GROUP BY marks.batch_no, kind, window_start, sensor
)
SELECT batch_no, kind, count(n) AS row_count, coalesce(sum(n), 0)::BIGINT AS reading_count,
    max(figure) AS top_temp, max(window_start) AS last_window_start
FROM (SELECT DISTINCT batch_no, kind FROM marks, shapes) LEFT JOIN held USING (batch_no, kind)
GROUP BY ALL"""


def sensor_late_data_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay batches in order, dropping late readings, and return finalized 5-minute windows."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return replay_tumbling_stats(readings_df, scratch_path(spark, "late-data")).windows


WINDOWS_WITHOUT_LATE_DATA_SQL = f"""{WITH_READINGS},
limits AS (
    SELECT batch_no, max(max(reading_ts)) OVER (
        ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
    ) - INTERVAL 2 MINUTE AS closed_until
    FROM readings GROUP BY batch_no
)
SELECT slot AS window_start, slot + INTERVAL 5 MINUTE AS window_end,
    avg(temperature) AS avg_temp_5min, count(*) AS count_5min
FROM readings JOIN limits USING (batch_no)
WHERE window_end <= (FROM watermark) AND coalesce(window_end > closed_until, true) GROUP BY slot"""


def sensor_json_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw sensor lines and return both loaded and quarantined records."""
    lines_df = stream_table(spark, data_dir, "sensor_drops")
    result_df = start_sensor_load(
        lines_df, scratch_path(spark, "sensor-load"), UNTIL_DONE
    ).result()
    return result_df.select(
        "line_id", "status", "sensor_id", "temperature", "reading_ts"
    )


LOADED_READINGS_SQL = f"""
WITH {_ARRIVALS_CTE}
SELECT line_id,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN sensor_id IS NULL THEN 'no_sensor'
        WHEN reading_ts IS NULL THEN 'no_time' ELSE 'loaded' END AS status,
    sensor_id, temperature, reading_ts
FROM arrivals"""


def sensor_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent readings in the stream."""
    return _run_stream_from_table(spark, data_dir, sensors.start_dedup)


DISTINCT_READINGS_SQL = f"""{WITH_READINGS}
SELECT DISTINCT sensor_id, reading_ts, temperature FROM readings WHERE reading_ts IS NOT NULL"""


def sensor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized session windows per sensor."""
    return _run_stream_from_table(spark, data_dir, sensors.start_sessions)


FINISHED_SESSIONS_SQL = f"""{WITH_READINGS},
gaps AS (
    SELECT *, reading_ts - lag(reading_ts) OVER (PARTITION BY sensor_id ORDER BY reading_ts) AS gap
    FROM readings WHERE reading_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 15 MINUTE)
        OVER (PARTITION BY sensor_id ORDER BY reading_ts) AS nth
    FROM gaps
)
SELECT sensor_id, min(reading_ts) AS session_start,
    max(reading_ts) + INTERVAL 15 MINUTE AS session_end, count(*) AS reading_count,
    avg(temperature) AS avg_temp
FROM numbered GROUP BY sensor_id, nth HAVING session_end <= (FROM watermark)"""


def sensor_latest_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay batches in order and return the latest reading for each sensor."""
    with Replay(read_table(spark, data_dir, "sensor_readings")) as replay:
        path = scratch_path(spark, "latest-reading")
        return replay.run(
            sensors.start_latest_reading(replay.stream, path, NO_DELAY_OPTIONS)
        )


LATEST_READINGS_SQL = f"""{WITH_READINGS}
SELECT DISTINCT ON (sensor_id) sensor_id, reading_ts, temperature, batch_no
FROM complete ORDER BY sensor_id, reading_ts DESC, temperature DESC, batch_no"""


def sensor_hourly_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each sensor's 5-minute windows into finalized hourly windows."""
    return _run_stream_from_table(spark, data_dir, sensors.start_hourly_rollup)


FINISHED_HOURS_SQL = f"""{WITH_READINGS}
SELECT sensor_id, date_trunc('hour', slot) AS hour_start, count(*) AS reading_count,
    count(DISTINCT slot) AS window_count, avg(temperature) AS avg_temp, max(mean) AS peak_5min_avg
FROM (SELECT *, avg(temperature) OVER (PARTITION BY sensor_id, slot) AS mean FROM readings)
WHERE hour_start + INTERVAL 1 HOUR <= (FROM watermark) GROUP BY ALL"""


def sensor_hottest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest sensors per finalized window, with the mean across all sensors."""
    return _run_stream_from_table(spark, data_dir, sensors.start_hottest)


HOTTEST_SENSORS_SQL = f"""{WITH_READINGS}
SELECT slot AS window_start,
    row_number() OVER (fleet ORDER BY max(temperature) DESC, sensor_id NULLS FIRST)::INT AS place,
    sensor_id, max(temperature) AS max_temp,
    sum(sum(temperature)) OVER fleet / sum(count(*)) OVER fleet AS fleet_avg_temp
FROM readings WHERE temperature IS NOT NULL AND slot + INTERVAL 5 MINUTE <= (FROM watermark)
GROUP BY slot, sensor_id WINDOW fleet AS (PARTITION BY slot) QUALIFY place <= 3"""


def sensor_heat_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return both open and cleared heat alerts."""
    raw_df = stream_table(spark, data_dir, "sensor_readings")
    return start_heat_alerts(
        raw_df, scratch_path(spark, "heat-alerts"), UNTIL_DONE
    ).result()


HEAT_ALERTS_SQL = f"""{WITH_READINGS},
points AS (SELECT sensor_id, reading_ts, max(temperature) AS heat FROM complete GROUP BY ALL),
spells AS (
    SELECT *, min(reading_ts) FILTER (heat < 28)
        OVER (PARTITION BY sensor_id ORDER BY reading_ts DESC) AS cleared_at
    FROM points
), opened AS (
    SELECT *, min(reading_ts) FILTER (heat > 30) OVER (PARTITION BY sensor_id, cleared_at)
        AS opened_at
    FROM spells WHERE heat >= 28
)
SELECT sensor_id, opened_at, cleared_at, max(heat) AS peak_temp, count(*) AS time_count
FROM opened WHERE reading_ts >= opened_at GROUP BY ALL"""


def sensor_heat_alerts_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, updated and withdrawn heat alerts per batch, accounting for late readings."""
    tables = HeatAlertTables(spark, scratch_path(spark, "heat-alerts"))
    with Replay(read_table(spark, data_dir, "sensor_readings")) as replay:
        replay.run(tables.start(replay.stream, NO_DELAY_OPTIONS))
    return tables.changes()


HEAT_ALERT_CHANGES_SQL = f"""{WITH_READINGS},
batches AS (
    SELECT batch_no, lead(batch_no) OVER (ORDER BY batch_no) AS next FROM readings GROUP BY batch_no
), points AS (
    SELECT batches.batch_no, next, sensor_id, reading_ts, max(temperature) AS heat
    FROM complete JOIN batches ON complete.batch_no <= batches.batch_no GROUP BY ALL
), spells AS (
    SELECT *, min(reading_ts) FILTER (heat < 28)
        OVER (PARTITION BY batch_no, sensor_id ORDER BY reading_ts DESC) AS cleared_at
    FROM points
), opened AS (
    SELECT *, min(reading_ts) FILTER (heat > 30)
        OVER (PARTITION BY batch_no, sensor_id, cleared_at) AS opened_at
    FROM spells WHERE heat >= 28
), alerts AS (
    SELECT batch_no, next, sensor_id, opened_at,
        {{cleared_at: cleared_at, peak_temp: max(heat), time_count: count(*)}} AS figures
    FROM opened WHERE reading_ts >= opened_at
    GROUP BY batch_no, next, sensor_id, opened_at, cleared_at
), earlier AS (
    SELECT next AS batch_no, sensor_id, opened_at, figures AS was FROM alerts WHERE next NOT NULL
)
SELECT batch_no, sensor_id, opened_at,
    CASE WHEN was IS NULL THEN 'new' WHEN figures IS NULL THEN 'withdrawn' ELSE 'updated' END
        AS alert_change,
    figures.cleared_at, figures.peak_temp, figures.time_count
FROM alerts FULL JOIN earlier USING (batch_no, sensor_id, opened_at)
WHERE was IS DISTINCT FROM figures"""


def sensor_baseline_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming readings that are outliers against their sensor's historical baseline."""
    history_df = with_finite_temperature(read_table(spark, data_dir, "sensor_readings"))
    incoming_df = parse_sensor_lines(stream_table(spark, data_dir, "sensor_drops"))
    return alerts.start_baseline_alerts(
        incoming_df.select("line_id", "sensor_id", "temperature"),
        compute_baselines(history_df),
        scratch_path(spark, "baseline-alerts"),
        UNTIL_DONE,
    ).result()


BASELINE_ALERTS_SQL = f"""
WITH {_ARRIVALS_CTE},
baselines AS (
    SELECT sensor_id, avg(temperature) AS baseline_avg,
        greatest(3 * stddev_pop(temperature), 1) AS allowed_gap
    FROM sensor_readings WHERE isfinite(temperature) GROUP BY sensor_id HAVING count(*) >= 30
)
SELECT line_id, sensor_id, temperature, baseline_avg, allowed_gap
FROM arrivals JOIN baselines USING (sensor_id)
WHERE abs(temperature - baseline_avg) > allowed_gap + 0.000000001"""
