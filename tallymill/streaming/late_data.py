"""Replay stored batches to find where a watermark delay causes late data to be dropped."""

import logging
from dataclasses import replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.operators.sensors import WATERMARK_DELAY
from tallymill.sources.filesystem import exists
from tallymill.sources.writers import write_table
from tallymill.streaming.replay import NO_DELAY_OPTIONS, Replay
from tallymill.streaming.runner import RunningStream, get_table_path
from tallymill.streaming.sensors import start_tumbling_stats

log = logging.getLogger(__name__)

_NO_DATA_MICRO_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"


class LateDataResult(NamedTuple):
    """The finalized windows and one ``batch_no, dropped_late_data`` row per batch."""

    windows: DataFrame
    deliveries: DataFrame


def dropped_late_data(stream: RunningStream) -> bool:
    """Return whether the watermark dropped any rows in the latest non-empty micro-batch."""
    non_empty_batches = [
        batch for batch in stream.query.recentProgress if batch.numInputRows
    ]
    operators = non_empty_batches[-1].stateOperators if non_empty_batches else []
    return any(operator.numRowsDroppedByWatermark for operator in operators)


def replay_tumbling_stats(
    readings: DataFrame, path: str, watermark_delay: str = WATERMARK_DELAY
) -> LateDataResult:
    """Replay raw readings through 5-minute tumbling windows, one ``batch_no`` per micro-batch.

    Spark filters late rows using the previous micro-batch's watermark, so a reading in batch N is
    dropped if batches up to N - 2 closed its window. No-data micro-batches are disabled because
    they would make this depend on timing.
    """
    if exists(readings.sparkSession, get_table_path(path)):
        raise FileExistsError(f"{path} holds an earlier replay")
    # The state has one row per open window, so it fits in one partition regardless of input size.
    options = replace(NO_DELAY_OPTIONS, state_partitions=1, small_state=True)
    options = options.with_setting(_NO_DATA_MICRO_BATCHES_CONF, False)
    dropped = {}
    with (
        Replay(readings) as replay,
        start_tumbling_stats(replay.stream, path, options, watermark_delay) as stream,
    ):
        for batch_no in replay.steps(stream):
            dropped[batch_no] = dropped_late_data(stream)
            log.info("delivery %d: late data dropped: %s", batch_no, dropped[batch_no])
        replay.empty_step(stream)

    entries = pa.table(
        {"batch_no": list(dropped), "dropped_late_data": list(dropped.values())}
    )
    report = readings.sparkSession.createDataFrame(
        entries, "batch_no int, dropped_late_data boolean"
    )
    return LateDataResult(stream.read(), write_table(report, f"{path}/deliveries"))
