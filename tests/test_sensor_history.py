"""Edge-case tests for batch analyses of historical sensor readings."""

import json
from datetime import date, datetime

from tallymill.cli import main
from tallymill.operators import sensor_history
from tallymill.operators.sensors import sensor_readings
from tallymill.queries.common import read_parsed_readings
from tallymill.queries.sensor_streams import HEAT_ALERTS_SQL
from tests.support import assert_matches_sql, assert_rows, rows, write_lines


def readings(spark, *points):
    raw_rows = [
        ("s", float(temperature), f"2024-01-01 {time_str}")
        for time_str, temperature in points
    ]
    schema = "sensor_id string, temperature double, reading_time string"
    return sensor_readings(spark.createDataFrame(raw_rows, schema))


def test_lookback_window_includes_start_and_excludes_end(spark, either_scale):
    points = [
        ("09:29:59", 90),
        *[("09:30:00", 20)] * 5,
        *[("10:30:00", 26)] * 2,
        ("10:30:00", 25),
    ]
    spikes_df = sensor_history.detect_spikes(readings(spark, *points))
    assert_rows(spikes_df, [("s", datetime(2024, 1, 1, 10, 30), 26.0, 5, 20.0)] * 2)


def test_expired_outlier_does_not_affect_rolling_average(spark, either_scale):
    points = [
        ("09:01", 3.4e38),
        *[(f"09:{m}", 20.5) for m in range(10, 15)],
        ("10:05", 30),
    ]
    spikes_df = sensor_history.detect_spikes(readings(spark, *points)).where(
        "temperature = 30"
    )
    assert rows(spikes_df, "history_count", "history_avg") == [(5, 20.5)]


def test_resample_interpolates_only_gaps_up_to_one_hour(spark):
    resampled_df = sensor_history.resample(
        readings(spark, ("10:04", 0), ("11:00", 12), ("12:05", 50))
    )
    interpolated_rows = [(float(step), True) for step in range(1, 12)]
    expected = [(0.0, False), *interpolated_rows, (12.0, False), (50.0, False)]
    assert_rows(resampled_df.select("avg_temp", "interpolated"), expected)


def test_calibration_returns_no_fit_for_constant_fleet_temperature(spark):
    points = [(f"{hour}:00", 0.1) for hour in range(10, 23) for _ in range(hour)]
    assert rows(sensor_history.fit_calibration(readings(spark, *points))) == []


def test_batch_heat_alerts_match_reference_sql(spark, odd_dir):
    alerts_df = sensor_history.heat_alerts(read_parsed_readings(spark, odd_dir))
    assert_matches_sql(alerts_df, HEAT_ALERTS_SQL, odd_dir)


def test_backfill_overwrites_only_recomputed_partitions(spark, tmp_path):
    def run_backfill(temperature, timestamps, *options):
        lines = [
            json.dumps({"temperature": temperature, "timestamp": f"2024-01-{t}"})
            for t in timestamps
        ]
        source = write_lines(tmp_path / f"{temperature}.json", lines)
        main(["sensor-backfill", source, f"{tmp_path}/table", *options])

    run_backfill(1, ["01 12:00:00", "02 12:00:00", "03 12:00:00"])
    run_backfill(2, ["02 00:01:00"], "--first-date", "2024-01-02")
    counts_df = (
        spark.read.parquet(f"{tmp_path}/table")
        .groupBy("window_date", "temperature")
        .count()
    )
    # Each reading falls in three windows. For the new reading, one starts before --first-date.
    expected = [(1, 1.0, 3), (2, 2.0, 2), (3, 1.0, 3)]
    assert rows(counts_df) == [
        (date(2024, 1, day), temperature, window_count)
        for day, temperature, window_count in expected
    ]
