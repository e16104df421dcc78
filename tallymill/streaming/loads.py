"""Streaming ingestion of raw sensor lines into a durable table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import parse_iso_time, utc_date
from tallymill.sources.parsing import LOADED, parse_sensor_lines
from tallymill.streaming.runner import (
    CONTINUOUS,
    RunningStream,
    StreamOptions,
    append_rows,
)


def start_sensor_load(
    lines: DataFrame, path: str, options: StreamOptions = CONTINUOUS
) -> RunningStream:
    """Validate lines and write them partitioned by ``status`` and UTC ``reading_date``.

    Valid readings go to ``status=loaded``. Invalid ones are quarantined, with their raw text,
    under the first reason that applies: ``malformed``, ``no_sensor`` or ``no_time``. A single sink
    writes both, so each line is parsed once and lands in exactly one partition.
    """
    status = (
        F.when(~F.col("well_formed"), "malformed")
        .when(F.col("sensor_id").isNull(), "no_sensor")
        .when(F.col("reading_ts").isNull(), "no_time")
        .otherwise(LOADED)
    )
    is_loaded = F.col("status") == LOADED
    readings_df = (
        parse_sensor_lines(lines)
        .withColumn("reading_ts", parse_iso_time(F.col("reading_time")))
        .withColumn("status", status)
        .withColumn("reading_date", F.when(is_loaded, utc_date(F.col("reading_ts"))))
        .withColumn("line", F.when(~is_loaded, F.col("line")))
        .drop("well_formed", "reading_time")
    )
    return append_rows(
        readings_df, path, options, partition_by=["status", "reading_date"]
    )
