"""The running, tumbling and sliding sensor streams, started and stopped together."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.readers import stream_sensor_files
from tallymill.sources.versioned import SnapshotTable
from tallymill.streaming import sensors
from tallymill.streaming.runner import (
    CONTINUOUS,
    RunningStream,
    StreamOptions,
    appended_rows,
    stop_all,
    get_table_path,
)


class _StreamSpec(NamedTuple):
    start: Callable[[DataFrame, str, StreamOptions], RunningStream]
    schema: str
    order: str


_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp"
_STREAM_SPECS = {
    "running": _StreamSpec(
        sensors.start_running_stats,
        "sensor_id string, avg_temp double, reading_count bigint, min_temp double, max_temp double",
        order="sensor_id",
    ),
    "tumbling": _StreamSpec(
        sensors.start_tumbling_stats,
        f"{_WINDOW_SCHEMA}, avg_temp_5min double, count_5min bigint",
        order="window_start",
    ),
    "sliding": _StreamSpec(
        sensors.start_sliding_stats,
        f"{_WINDOW_SCHEMA}, sensor_id string, max_temp_10min double, count_10min bigint",
        order="window_start, sensor_id",
    ),
}

# Per-table summary: row count, reading count, highest temperature metric and latest window start.
STATUS_QUERY = """
SELECT 'running' AS kind, count(*) AS row_count, zeroifnull(sum(reading_count)) AS reading_count,
    max(avg_temp) AS top_temp, CAST(NULL AS TIMESTAMP) AS last_window_start
FROM sensor_running_stats
UNION ALL
SELECT 'tumbling', count(*), zeroifnull(sum(count_5min)), max(avg_temp_5min), max(window_start)
FROM sensor_tumbling_stats
UNION ALL
SELECT 'sliding', count(*), zeroifnull(sum(count_10min)), max(max_temp_10min), max(window_start)
FROM sensor_sliding_stats"""

_FAILURE_CHECK_SECONDS = 1


class SensorMonitor:
    """Runs three independent streams over one directory of sensor files.

    Each stream has its own checkpoint under ``path`` and is published as the temporary view
    ``PREFIX_KIND_stats``, which can be queried at any time. Without a prefix, no views are
    registered; use ``query_monitor`` instead. Exiting a ``with`` block stops all streams.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        path: str,
        options: StreamOptions = CONTINUOUS,
        prefix: str | None = "sensor",
    ):
        self._spark = spark
        self._prefix = prefix
        self.streams: dict[str, RunningStream] = {}
        raw_df = stream_sensor_files(spark, source, strict=True)
        try:
            for kind in _STREAM_SPECS:
                self.streams[kind] = _STREAM_SPECS[kind].start(
                    raw_df, f"{path}/{kind}", options
                )
                if prefix:
                    self.streams[kind].publish_as(self.table_name(kind))
        except Exception:
            self.stop()
            raise

    def table_name(self, kind: str) -> str:
        """Return the SQL view name for the given kind of statistics."""
        return f"{self._prefix}_{kind}_stats"

    def report(self, kind: str) -> DataFrame:
        """Return the current contents of one table, ordered by window and sensor."""
        query = f"SELECT * FROM IDENTIFIER(:name) ORDER BY {_STREAM_SPECS[kind].order}"
        return self._spark.sql(query, {"name": self.table_name(kind)})

    def wait(self) -> None:
        """Block until all streams have terminated, or raise as soon as one of them fails."""
        pending = [stream.query for stream in self.streams.values()]
        while pending:
            pending = [
                q for q in pending if not q.awaitTermination(_FAILURE_CHECK_SECONDS)
            ]

    def stop(self) -> None:
        """Stop every stream, even if stopping one fails."""
        stop_all(self.streams.values())

    def __enter__(self) -> "SensorMonitor":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()


def query_monitor(
    spark: SparkSession, path: str, query: str = STATUS_QUERY
) -> DataFrame:
    """Run SQL on the ``sensor_KIND_stats`` tables of the monitor at ``path``, from any application.

    Each table is read as of its last committed micro-batch. Running streams are not interrupted.
    """
    for kind, spec in _STREAM_SPECS.items():
        if kind == "running":
            stats_df = SnapshotTable(
                spark, get_table_path(f"{path}/{kind}"), spec.schema
            ).read()
        else:
            stats_df = appended_rows(spark, f"{path}/{kind}", spec.schema)
        stats_df.createOrReplaceTempView(f"sensor_{kind}_stats")
    return spark.sql(query)
