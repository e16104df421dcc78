"""Helpers to start and stop streaming queries and publish their results as views.

Results go to Parquet tables rather than to Spark's memory sink, so they outlive the application
and may be of any size. A stream restarted with the same ``path`` resumes from its checkpoint.
"""

import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallymill.plans.scratch import scratch_scope
from tallymill.session import overridden
from tallymill.sources.versioned import LogTable, SnapshotTable, VersionedTable


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, state store and session options for a streaming query.

    ``until_done`` processes the available input and then terminates; otherwise the query triggers
    every ``interval``. ``state_partitions`` defaults to the session's shuffle partitions. State is
    stored in RocksDB so that it can exceed memory, unless ``small_state`` is set or the session
    configures a state store provider. The partition count and provider cannot change after the
    first run. ``settings`` apply to this query only.
    """

    until_done: bool = False
    interval: str = "10 seconds"
    state_partitions: int | None = None
    small_state: bool = False
    settings: Mapping[str, object] = field(default_factory=dict)

    def with_setting(self, key: str, value: object) -> "StreamOptions":
        """Return a copy of these options with the given session setting."""
        return replace(self, settings={**self.settings, key: value})


CONTINUOUS = StreamOptions()
UNTIL_DONE = StreamOptions(until_done=True)

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_VIEW_CHECK_SECONDS = 0.5

_start_lock = threading.Lock()


class RunningStream:
    """A streaming query and its output table. Exiting a ``with`` block stops the query."""

    def __init__(self, query: StreamingQuery, read: Callable[[], DataFrame]):
        self.query = query
        self.read = read
        self._view: _TempViewRefresher | None = None

    def publish_as(self, view_name: str) -> "RunningStream":
        """Expose the current result as an automatically refreshed temporary view."""
        self._close_view()
        self._view = _TempViewRefresher(view_name, self)
        self._view.refresh()
        self._view.start()
        return self

    def catch_up(self) -> None:
        """Block until all available input is processed. The stream keeps running."""
        self.query.processAllAvailable()
        if self._view:
            self._view.refresh()

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        with self:
            self.query.awaitTermination()
        return self.read()

    def stop(self) -> None:
        """Stop the query. Its output table and any published view remain readable."""
        try:
            self.query.stop()
        finally:
            self._close_view()

    def _close_view(self) -> None:
        refresher, self._view = self._view, None
        if refresher:
            refresher.close()

    def __enter__(self) -> "RunningStream":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()


class _TempViewRefresher(threading.Thread):
    """Refreshes a temporary view of a stream's output whenever the query reports progress."""

    def __init__(self, view_name: str, stream: RunningStream):
        super().__init__(name=f"view {view_name}", daemon=True)
        self._view, self._stream = view_name, stream
        self._lock = threading.Lock()
        self._closed = threading.Event()

    def refresh(self) -> None:
        with self._lock:
            self._stream.read().createOrReplaceTempView(self._view)

    def run(self) -> None:
        last_progress_ts = None
        while not self._closed.wait(_VIEW_CHECK_SECONDS):
            is_active = self._stream.query.isActive
            progress = self._stream.query.lastProgress
            if progress and progress.timestamp != last_progress_ts:
                last_progress_ts = progress.timestamp
                self.refresh()
            if not is_active:
                return

    def close(self) -> None:
        self._closed.set()
        self.join()
        self.refresh()


def stop_all(streams: Iterable[RunningStream]) -> None:
    """Stop every stream, even if stopping one fails. Any errors are raised together afterwards."""
    errors = []
    for stream in streams:
        try:
            stream.stop()
        except Exception as error:
            errors.append(error)
    if errors:
        raise ExceptionGroup("some streams could not be stopped", errors)


def get_table_path(path: str) -> str:
    """Return the output table path of the stream at ``path``."""
    return f"{path}/table"


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, options: StreamOptions
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if options.until_done
        else {"processingTime": options.interval}
    )
    settings = dict(options.settings)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = options.state_partitions
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{path}/checkpoint"
    )
    with _start_lock:
        if not options.small_state:
            settings.setdefault(
                _STATE_STORE_PROVIDER_CONF,
                spark.conf.get(_STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER),
            )
            settings.setdefault(
                _CHANGELOG_CHECKPOINTING_CONF,
                spark.conf.get(_CHANGELOG_CHECKPOINTING_CONF, "true"),
            )
        # A query copies the session configuration when it starts.
        with overridden(spark, settings):
            return writer.start()


def append_rows(
    stream: DataFrame,
    path: str,
    options: StreamOptions,
    partition_by: Sequence[str] = (),
) -> RunningStream:
    """Append every row of a stream to a Parquet table, exactly once."""
    spark = stream.sparkSession
    table_path = get_table_path(path)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .partitionBy(*partition_by)
    )
    read_result = partial(appended_rows, spark, path, stream.schema.toDDL())
    return RunningStream(_start_query(spark, writer, path, options), read_result)


def appended_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the committed output of an ``append_rows`` stream, from any application."""
    struct_type = StructType.fromDDL(schema)
    return (
        spark.read.schema(struct_type)
        .parquet(get_table_path(path))
        .select(*struct_type.names)
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
    commit_table: VersionedTable,
    path: str,
    options: StreamOptions,
    mode: str = "append",
) -> RunningStream:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch not yet in ``commit_table``.

    On restart, Spark may replay the last micro-batch with the same batch ID. ``process_batch`` must
    write to ``commit_table`` last, so that a partially applied batch is retried.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if commit_table.has_step(batch_id):
            # Spark commits a micro-batch's state only if its rows are consumed.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch_once)
    spark = stream.sparkSession
    return RunningStream(_start_query(spark, writer, path, options), read_result)


def append_micro_batches(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    path: str,
    options: StreamOptions,
    mode: str = "append",
) -> RunningStream:
    """Append ``transform(batch_df)`` per micro-batch, for operations unsupported on streams."""
    table = LogTable(stream.sparkSession, get_table_path(path), schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_id, transform(batch_df))

    return start_foreach_batch(
        stream, process_batch, table.read, table, path, options, mode
    )


def merge_micro_batches(
    stream: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    schema: str,
    path: str,
    options: StreamOptions,
    mode: str = "append",
) -> RunningStream:
    """Replace the output table with ``merge(existing_df, batch_df)`` after every micro-batch."""
    table = SnapshotTable(stream.sparkSession, get_table_path(path), schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.update(batch_id, lambda existing_df: merge(existing_df, batch_df))

    return start_foreach_batch(
        stream, process_batch, table.read, table, path, options, mode
    )


def keep_complete_result(
    aggregate: DataFrame, path: str, options: StreamOptions
) -> RunningStream:
    """Write the complete result of a streaming aggregation after every micro-batch."""
    schema = aggregate.schema.toDDL()
    return merge_micro_batches(
        aggregate, lambda _, batch_df: batch_df, schema, path, options, mode="complete"
    )


def start_stream(
    stream: DataFrame,
    view_name: str,
    path: str,
    mode: str,
    options: StreamOptions = CONTINUOUS,
) -> RunningStream:
    """Start a stream in ``append`` or ``complete`` mode and publish its output as a view."""
    sinks = {"append": append_rows, "complete": keep_complete_result}
    if mode not in sinks:
        raise ValueError(f"mode must be one of {', '.join(sinks)}")
    return sinks[mode](stream, path, options).publish_as(view_name)
