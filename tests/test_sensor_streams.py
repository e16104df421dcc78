"""Tests for sensor streams with incremental file input and restarts between batches."""

import json
import time
from datetime import datetime, timedelta
from random import Random
from unittest.mock import Mock

import pytest

from tallymill.cli import main
from tallymill.operators.sensors import sensor_readings, compute_tumbling_stats
from tallymill.queries import common
from tallymill.session import overridden
from tallymill.sources.keyed import KeyedTable
from tallymill.sources.readers import (
    read_sensor_files,
    stream_json,
    stream_sensor_files,
)
from tallymill.sources.schemas import SENSOR_JSON_SCHEMA, TABLE_SCHEMAS
from tallymill.streaming import sensors
from tallymill.streaming.heat import HeatAlertTables, start_heat_alerts
from tallymill.streaming.monitor import SensorMonitor, query_monitor
from tallymill.streaming.runner import StreamOptions, start_stream, stop_all
from tests.support import assert_rows, delete_last_commit, rows, write_lines

RUN_ONCE_OPTIONS = StreamOptions(until_done=True, state_partitions=2)

# (sensor_id, temperature, time). The 99-degree reading arrives after its 5-minute window closes.
INPUT_BATCHES = [
    [("s1", 20.0, "10:00:00"), ("s2", 30.0, "10:04:59"), ("s1", 22.0, "10:05:00")],
    [("s1", 24.0, "10:08:00"), ("s2", 10.0, "10:01:00")],
    [("s2", None, "10:09:00")],
    [("s1", 99.0, "10:02:00"), ("s1", 26.0, "10:12:00")],
]


def at(time_str: str) -> datetime:
    return datetime.fromisoformat(f"2024-01-01 {time_str}")


def write_input_batch(input_dir, batch_no, readings) -> None:
    records = [
        {"sensor_id": s, "temperature": t, "timestamp": f"{at(ts)}"}
        for s, t, ts in readings
    ]
    write_lines(input_dir / f"{batch_no}.json", map(json.dumps, records))


@pytest.fixture
def run_with_restarts(spark, tmp_path):
    """Restart the stream for each input batch, simulating a crash in the previous micro-batch."""

    def run(start_fn, batches):
        for batch_no, readings in enumerate(batches):
            if batch_no:
                delete_last_commit(tmp_path / "out")
            write_input_batch(tmp_path / "in", batch_no, readings)
            raw_df = stream_sensor_files(spark, f"{tmp_path}/in")
            result_df = start_fn(raw_df, f"{tmp_path}/out", RUN_ONCE_OPTIONS).result()
        return result_df

    return run


EXPECTED_RUNNING_STATS = [("s1", 38.2, 5, 20.0, 99.0), ("s2", 20.0, 3, 10.0, 30.0)]
EXPECTED_TUMBLING_STATS = [
    (at("10:00"), at("10:05"), 20.0, 3),
    (at("10:05"), at("10:10"), 23.0, 3),
]
EXPECTED_SLIDING_STATS = [
    (at("09:55"), at("10:05"), "s1", 20.0, 1),
    (at("09:55"), at("10:05"), "s2", 30.0, 2),
    (at("10:00"), at("10:10"), "s1", 99.0, 4),
    (at("10:00"), at("10:10"), "s2", 30.0, 3),
]


def test_running_stats_include_late_readings(run_with_restarts):
    assert_rows(
        run_with_restarts(sensors.start_running_stats, INPUT_BATCHES),
        EXPECTED_RUNNING_STATS,
    )


def test_closed_window_is_appended_once_and_never_updated(run_with_restarts):
    assert_rows(
        run_with_restarts(sensors.start_tumbling_stats, INPUT_BATCHES),
        EXPECTED_TUMBLING_STATS,
    )


def test_open_sliding_window_includes_late_reading(run_with_restarts):
    assert_rows(
        run_with_restarts(sensors.start_sliding_stats, INPUT_BATCHES),
        EXPECTED_SLIDING_STATS,
    )


def test_monitor_tables_update_while_streams_run(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    options = StreamOptions(interval="100 milliseconds", state_partitions=1)
    with SensorMonitor(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", options, "live"
    ) as monitor:
        assert rows(spark.sql("SELECT * FROM live_tumbling_stats")) == []
        other_session = spark.newSession()
        assert (
            rows(query_monitor(other_session, f"{tmp_path}/out"), "row_count")
            == [(0,)] * 3
        )
        for batch_no, readings in enumerate(INPUT_BATCHES):
            write_input_batch(tmp_path / "in", batch_no, readings)
            for stream in monitor.streams.values():
                stream.query.processAllAvailable()
        deadline = time.monotonic() + 30
        while spark.table("live_sliding_stats").count() < len(EXPECTED_SLIDING_STATS):
            assert time.monotonic() < deadline
        assert rows(query_monitor(other_session, f"{tmp_path}/out")) == [
            ("running", 2, 8, 38.2, None),
            ("sliding", 4, 10, 99.0, at("10:00")),
            ("tumbling", 2, 6, 23.0, at("10:05")),
        ]
        main(
            [
                "sensor-status",
                f"{tmp_path}/out",
                "--sql",
                "SELECT * FROM sensor_running_stats",
            ]
        )
        assert "38.2" in capsys.readouterr().out and len(spark.streams.active) == 3
    assert not spark.streams.active
    assert_rows(monitor.report("running"), EXPECTED_RUNNING_STATS)
    assert [
        tuple(row) for row in monitor.report("tumbling").collect()
    ] == EXPECTED_TUMBLING_STATS
    assert [
        tuple(row) for row in monitor.report("sliding").collect()
    ] == EXPECTED_SLIDING_STATS


def test_monitor_resumes_all_three_streams(spark, tmp_path):
    for batch_no, readings in enumerate(INPUT_BATCHES):
        write_input_batch(tmp_path / "in", batch_no, readings)
        with SensorMonitor(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", RUN_ONCE_OPTIONS
        ) as monitor:
            monitor.wait()
    for kind, expected in {
        "running": EXPECTED_RUNNING_STATS,
        "tumbling": EXPECTED_TUMBLING_STATS,
        "sliding": EXPECTED_SLIDING_STATS,
    }.items():
        assert_rows(monitor.report(kind), expected)


def test_stop_all_stops_remaining_streams_after_failure():
    streams = [Mock(), Mock(), Mock()]
    streams[0].stop.side_effect = TimeoutError
    with pytest.raises(ExceptionGroup):
        stop_all(streams)
    assert all(stream.stop.called for stream in streams)


def test_replay_reports_batches_with_dropped_readings(spark, tmp_path, capsys):
    input_rows = [
        (s, t, f"{at(ts)}", n)
        for n, batch in enumerate(INPUT_BATCHES)
        for s, t, ts in batch
    ]
    input_rows.append(("s1", 1.0, "no fix", 9))
    spark.createDataFrame(input_rows, TABLE_SCHEMAS["sensor_readings"]).write.parquet(
        f"{tmp_path}/in"
    )
    command = ["sensor-replay", f"{tmp_path}/in", f"{tmp_path}/out"]
    main(command)
    assert capsys.readouterr().out == "Deliveries with dropped readings: [3]\n"
    assert_rows(spark.read.parquet(f"{tmp_path}/out/table"), EXPECTED_TUMBLING_STATS)
    report = rows(spark.read.parquet(f"{tmp_path}/out/deliveries"))
    assert report == [(0, False), (1, False), (2, False), (3, True), (9, False)]
    with pytest.raises(FileExistsError):
        main(command)


def test_dedup_removes_duplicates_and_evicts_expired_state(
    spark, tmp_path, run_with_restarts
):
    first = [("s1", 20.0, "10:00"), ("s1", 21.0, "10:00"), (None, None, "10:00")]
    later = [("s1", 20.0, "11:00")]
    result_df = run_with_restarts(
        sensors.start_dedup, [first * 2, first + later, first + later]
    )
    assert_rows(result_df, [(s, at(time_str), t) for s, t, time_str in first + later])
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/out/checkpoint").count() == 1
    )


def test_open_session_window_survives_restart(run_with_restarts):
    batches = [
        [("s1", 10.0, "10:00")],
        [("s1", 20.0, "10:15"), ("s1", 50.0, "10:30:01")],
        [("s2", 0.0, "10:47:01")],
    ]
    expected = [("s1", at("10:00"), at("10:30"), 2, 15.0)]
    expected += [("s1", at("10:30:01"), at("10:45:01"), 1, 50.0)]
    assert_rows(run_with_restarts(sensors.start_sessions, batches), expected)


def test_hourly_rollup_averages_readings_not_window_means(run_with_restarts):
    batches = [
        [("s1", 10.0, "10:00"), ("s1", 20.0, "10:01"), ("s1", None, "10:30")],
        [("s1", 60.0, "10:59:59"), ("s1", 0.0, "11:02")],
    ]
    result_df = run_with_restarts(sensors.start_hourly_rollup, batches)
    assert_rows(result_df, [("s1", at("10:00"), 4, 3, 30.0, 60.0)])


def test_window_ranking_spans_batches(run_with_restarts):
    batches = [
        [("b", 30.0, "10:00"), ("c", 10.0, "10:01")],
        [("a", 30.0, "10:02"), (None, 30.0, "10:03"), ("a", None, "10:07")],
        [("a", 99.0, "10:08")],
    ]
    expected = [
        (at("10:00"), rank, s, 30.0, 25.0) for rank, s in enumerate([None, "a", "b"], 1)
    ]
    assert_rows(run_with_restarts(sensors.start_hottest, batches), expected)


def test_late_reading_does_not_overwrite_newer_reading(run_with_restarts):
    result_df = run_with_restarts(sensors.start_latest_reading, INPUT_BATCHES[::-1])
    assert_rows(
        result_df.drop("batch_no"),
        [("s1", at("10:12"), 26.0), ("s2", at("10:04:59"), 30.0)],
    )


def compute_expected_alerts(readings) -> list[tuple]:
    alerts, open_alerts = [], {}
    max_temps = {
        (at(time_str), s): t for s, t, time_str in sorted(readings, key=lambda r: r[1])
    }
    for (event_time, sensor), temperature in sorted(max_temps.items()):
        if temperature > 30 and sensor not in open_alerts:
            open_alerts[sensor] = [sensor, event_time, None, temperature, 0]
            alerts.append(open_alerts[sensor])
        if temperature < 28 and sensor in open_alerts:
            open_alerts.pop(sensor)[2] = event_time
        elif alert := open_alerts.get(sensor):
            alert[3:] = max(alert[3], temperature), alert[4] + 1
    return alerts


def test_heat_alerts_span_batches_and_accept_arbitrarily_late_readings(
    run_with_restarts,
):
    rng = Random(4)
    batches = [[("stuck", 35.0, f"10:{batch_no}5")] for batch_no in range(4)]
    for _ in range(300):
        arrival_seconds = rng.randrange(0, 2400, 20)
        event_time = (
            at("10:00")
            + timedelta(seconds=arrival_seconds - rng.choice([0, 0, 60, 900]))
        ).time()
        temperature = rng.choice([27.0, 27.5, 28.0, 30.0, 30 + rng.random()])
        batches[arrival_seconds // 600].append(
            (rng.choice("abc"), temperature, str(event_time))
        )
    batches[-1].append(("stuck", 0.0, "10:16"))
    expected = compute_expected_alerts(
        [reading for readings in batches for reading in readings]
    )
    assert_rows(run_with_restarts(start_heat_alerts, batches), expected)


def test_heat_alerts_tolerate_clock_skew_between_sensors(run_with_restarts):
    first = [("a", 35.0, "10:00"), ("ahead", 20.0, "10:10")]
    second = [("a", 20.0, "10:05"), ("b", 40.0, "10:06")]
    expected = [
        ("a", at("10:00"), at("10:05"), 35.0, 1),
        ("b", at("10:06"), None, 40.0, 1),
    ]
    assert rows(run_with_restarts(start_heat_alerts, [first, second])) == expected


def test_alert_changes_are_emitted_exactly_once_after_mid_batch_failure(
    spark, tmp_path, monkeypatch
):
    def run_stream():
        raw_df = stream_sensor_files(spark, f"{tmp_path}/in")
        start_heat_alerts(raw_df, f"{tmp_path}/out", RUN_ONCE_OPTIONS).result()

    def fail_on_progress_write(table, *args, original_add=KeyedTable.add):
        assert not table.path.endswith("progress"), "stopped on purpose"
        original_add(table, *args)

    write_input_batch(
        tmp_path / "in",
        0,
        [("a", 35.0, "10:05"), ("b", 35.0, "10:05"), ("c", 35.0, "10:05")],
    )
    run_stream()
    write_input_batch(
        tmp_path / "in",
        1,
        [("a", 31.0, "10:00"), ("b", 27.9, "10:06"), ("c", 33.0, "10:05")],
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="on purpose"):
        patch.setattr(KeyedTable, "add", fail_on_progress_write)
        run_stream()
    run_stream()
    assert rows(
        HeatAlertTables(spark, f"{tmp_path}/out").changes().drop("batch_no")
    ) == [
        ("a", at("10:00"), "new", None, 35.0, 2),
        ("a", at("10:05"), "new", None, 35.0, 1),
        ("a", at("10:05"), "withdrawn", None, None, None),
        ("b", at("10:05"), "new", None, 35.0, 1),
        ("b", at("10:05"), "updated", at("10:06"), 35.0, 1),
        ("c", at("10:05"), "new", None, 35.0, 1),
    ]


def test_load_partitions_by_date_and_quarantines_with_reason(spark, tmp_path):
    command = ["sensor-load", f"{tmp_path}/in", f"{tmp_path}/out", "--until-done"]
    # Synthetic invalid lines, one per quarantine reason.
    invalid_lines = [
        '{"sensor_id": "s',
        '{"temperature": 1}',
        '{"sensor_id": "s", "timestamp": "never"}',
    ]
    write_lines(tmp_path / "in/faulty.json", invalid_lines)
    main(command)
    delete_last_commit(tmp_path / "out")
    write_input_batch(tmp_path / "in", 1, [("s1", 20.0, "00:30:00+02:00")])
    main(command)
    assert (tmp_path / "out/table/status=loaded/reading_date=2023-12-31").is_dir()
    output_rows = rows(spark.read.parquet(f"{tmp_path}/out/table"), "status", "line")
    assert output_rows == [
        ("loaded", None),
        *zip(["malformed", "no_sensor", "no_time"], invalid_lines),
    ]


def test_baseline_alerts_require_minimum_history(spark, tmp_path):
    write_input_batch(
        tmp_path / "old", 0, [("s1", 20.0, "09:00")] * 30 + [("s2", 20.0, "09:00")] * 29
    )
    command = ["baseline-alerts", f"{tmp_path}/in", f"{tmp_path}/out", "--until-done"]
    for batch_no, temperature in enumerate([21.5, 21.0]):
        write_input_batch(
            tmp_path / "in",
            batch_no,
            [("s1", temperature, "10:00"), ("s2", 90.0, "10:00")],
        )
        main([*command, "--baseline", f"{tmp_path}/old"])
    alerts_df = spark.read.parquet(f"{tmp_path}/out/table").drop("reading_time", "step")
    assert rows(alerts_df) == [("s1", 21.5, 20.0, 1.0)]


def test_custom_stream_populates_named_table(spark, tmp_path):
    write_input_batch(tmp_path / "in", 0, INPUT_BATCHES[0])
    raw_df = stream_json(spark, f"{tmp_path}/in", SENSOR_JSON_SCHEMA, files_per_step=1)
    readings_df = sensor_readings(
        raw_df.withColumnRenamed("timestamp", "reading_time"), "0 seconds"
    )
    minute_stats_df = compute_tumbling_stats(readings_df, size="1 minute")
    start_stream(
        minute_stats_df, "minutes", f"{tmp_path}/out", "append", RUN_ONCE_OPTIONS
    ).result()
    result_df = spark.sql("SELECT window_end, avg_temp FROM minutes")
    assert rows(result_df) == [(at("10:01"), 20.0), (at("10:05"), 30.0)]


def test_stream_window_alignment_matches_batch_for_nonstandard_duration(
    spark, tmp_path
):
    write_input_batch(tmp_path / "in", 0, [("s1", 1.0, "10:00"), ("s1", 2.0, "23:00")])
    stream_df, batch_df = (
        compute_tumbling_stats(
            sensor_readings(read(spark, f"{tmp_path}/in")), size="17 minutes 3 seconds"
        )
        for read in (stream_sensor_files, read_sensor_files)
    )
    result_df = start_stream(
        stream_df, "odd", f"{tmp_path}/out", "append", RUN_ONCE_OPTIONS
    ).result()
    assert rows(result_df) == rows(batch_df)[:1]


@pytest.mark.parametrize(
    "command",
    ["sensor-monitor", "sensor-stream latest", "sensor-stream sliding", "heat-alerts"],
)
def test_stream_commands_populate_output_table(spark, tmp_path, command):
    write_input_batch(tmp_path / "in", 0, INPUT_BATCHES[-1])
    options = ["--until-done", "--state-partitions", "1"]
    main([*command.split(), f"{tmp_path}/in", f"{tmp_path}/out", *options])
    files = [str(file) for file in (tmp_path / "out").glob("**/table/**/part-*")]
    assert spark.read.parquet(*files).count() > 0


def test_state_partitions_scale_with_square_root_of_input_size(spark, monkeypatch):
    def get_state_partitions(megabytes: int) -> int:
        monkeypatch.setattr(common, "size_in_bytes", lambda *_: megabytes * 2**20)
        with overridden(spark, {"spark.sql.shuffle.partitions": 100_000}):
            return common.single_run_options(
                spark, "tables", "sensor_readings"
            ).state_partitions

    assert get_state_partitions(0) == 1
    assert get_state_partitions(2) == spark.sparkContext.defaultParallelism
    assert get_state_partitions(20_000) == 10 * get_state_partitions(200)
