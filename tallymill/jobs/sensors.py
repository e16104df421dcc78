"""Jobs that archive sensor readings in a date-partitioned table and backfill window aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import finite_or_null
from tallymill.functions.times import parse_iso_time, utc_date
from tallymill.operators.sensor_history import compute_all_windows
from tallymill.operators.sensors import sensor_readings
from tallymill.plans.scratch import scratch_scope
from tallymill.sources.dated import DatePartitionedTable
from tallymill.sources.schemas import TABLE_SCHEMAS
from tallymill.sources.writers import overwrite_partitions


@scratch_scope()
def backfill_windows(
    stored: DataFrame,
    table: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Recompute the sensor windows and overwrite their ``window_date`` partitions.

    By default this covers every date on which a window starts. A reading just after midnight also
    falls in a sliding window of the previous day, so pass a date range when ``stored`` holds only
    part of the history. Other partitions are left unchanged. Returns the whole table.
    """
    window_date = F.col("window_date")
    windows = compute_all_windows(sensor_readings(stored))
    windows = windows.withColumn("window_date", utc_date(F.col("window_start")))
    if first_date:
        windows = windows.where(window_date >= first_date)
    if last_date:
        windows = windows.where(window_date <= last_date)
    return overwrite_partitions(windows, table, "window_date")


class ReadingArchive(DatePartitionedTable):
    """Unmodified raw readings, partitioned by UTC ``reading_date``; null gets its own partition."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{TABLE_SCHEMAS['sensor_readings']}, reading_date date"
        super().__init__(spark, path, schema, "reading_date")

    def add_delivery(self, batch_no: int, raw_df: DataFrame) -> None:
        """Append a batch of readings, unless it has already been archived."""
        reading_date = utc_date(parse_iso_time(F.col("reading_time")))
        self.append(
            batch_no,
            raw_df.withColumns(
                {"batch_no": F.lit(batch_no), "reading_date": reading_date}
            ),
        )

    def overview(self) -> DataFrame:
        """Return the reading, sensor, batch and file counts and the mean temperature per date."""
        return (
            self.read()
            .withColumn("file", F.input_file_name())
            .groupBy("reading_date")
            .agg(
                F.count("*").alias("reading_count"),
                F.count_distinct("sensor_id").alias("sensor_count"),
                F.count_distinct("batch_no").alias("batch_count"),
                F.avg(finite_or_null(F.col("temperature"))).alias("avg_temp"),
                F.count_distinct("file").alias("file_count"),
            )
        )
