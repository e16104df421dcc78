"""Anomaly alerts for readings that deviate from their sensor's baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import differs_by_more_than
from tallymill.plans.joins import lookup_join
from tallymill.plans.scratch import ScratchTable
from tallymill.streaming.runner import (
    CONTINUOUS,
    RunningStream,
    StreamOptions,
    append_micro_batches,
)


def start_baseline_alerts(
    readings: DataFrame,
    baselines: DataFrame,
    path: str,
    options: StreamOptions = CONTINUOUS,
) -> RunningStream:
    """Append readings that deviate from their sensor's baseline by more than ``allowed_gap``.

    ``baselines`` comes from ``sensor_history.compute_baselines`` and is materialized once at
    startup.
    """
    is_anomaly = differs_by_more_than(
        F.col("temperature"), F.col("baseline_avg"), F.col("allowed_gap")
    )
    baseline_table = ScratchTable(baselines)

    def find_alerts(batch_df: DataFrame) -> DataFrame:
        return lookup_join(
            batch_df, baseline_table, ["sensor_id"], costly_facts=True
        ).where(is_anomaly)

    schema = f"{readings.schema.toDDL()}, baseline_avg double, allowed_gap double"
    return append_micro_batches(readings, find_alerts, schema, path, options)
