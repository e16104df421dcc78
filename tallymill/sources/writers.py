"""Output writers. Each overwrites its output, so rerunning a job is idempotent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.sources.filesystem import find
from tallymill.sources.readers import CSV_DIALECT
from tallymill.sources.schemas import INVOICE_HEADERS, INVOICE_NAMES
from tallymill.sources.tables import list_batch_numbers

# Limit file size because CSV files are not splittable when read in multiline mode.
_CSV_RECORDS_PER_FILE = 1_000_000

_BYTE_ORDER_MARK = "\ufeff"
_IDS_PER_PARTITION = 2**33


def write_text(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as UTF-8 text files."""
    # Readers strip a file's leading byte order mark, so double it when it is part of the data.
    line = F.col("line")
    is_first_line = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    bom_prefix = F.when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    lines.select(F.concat_ws("", bom_prefix, line)).write.mode("overwrite").text(path)


def write_counts(counts: DataFrame, path: str) -> None:
    """Write a key column and a count column as tab-separated lines, unquoted and untrimmed."""
    key, count = counts.columns
    write_text(counts.select(F.concat_ws("\t", key, count).alias("line")), path)


def write_csv(
    frame: DataFrame,
    path: str,
    single_file: bool = False,
    order_by: Sequence[Column | str] = (),
    compression: str | None = None,
) -> None:
    """Write CSV files with a header. With ``order_by``, rows are sorted across part files.

    ``single_file`` writes the final result in a single task, so use it only for small outputs.
    """
    if single_file:
        frame = frame.repartition(1)
    if order_by:
        frame = (
            frame.sortWithinPartitions(*order_by)
            if single_file
            else frame.orderBy(*order_by)
        )
    frame.write.mode("overwrite").options(
        **CSV_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=0 if single_file else _CSV_RECORDS_PER_FILE,
    ).csv(path, compression=compression)


def write_json(frame: DataFrame, path: str) -> None:
    """Write JSON Lines files, including null fields."""
    frame.write.mode("overwrite").json(path, ignoreNullFields=False)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def overwrite_partitions(
    frame: DataFrame, path: str, *partition_columns: str
) -> DataFrame:
    """Overwrite the Parquet partitions present in ``frame`` and return the full table."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def overwrite_batch_partitions(
    frame: DataFrame, path: str, lines: DataFrame, *parent_columns: str
) -> DataFrame:
    """Replace all data for the batches in ``lines`` with ``frame`` and return the full table.

    The table is partitioned by ``parent_columns`` and then by ``batch_no``. Existing partitions of
    these batches that receive no new rows are truncated.
    """
    spark = frame.sparkSession
    pattern = "/".join(f"{name}=*" for name in (*parent_columns, "batch_no"))
    old_files = {}
    if partitions := find(spark, path, pattern):
        input_batches = set(map(str, list_batch_numbers(lines)))
        affected = [
            partition
            for partition in partitions
            if partition.rpartition("=")[2] in input_batches
        ]
        old_files = {
            partition: find(spark, partition, "part-*") for partition in affected
        }
    table = overwrite_partitions(frame, path, *parent_columns, "batch_no")
    stale = [
        partition
        for partition in old_files
        if find(spark, partition, "part-*") == old_files[partition]
    ]
    for partition in stale:
        write_table(frame.drop(*parent_columns, "batch_no").limit(0), partition)
    return (
        spark.read.schema(frame.schema).parquet(path).select(*frame.columns)
        if stale
        else table
    )


def write_invoice_csv(
    lines: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write typed invoice lines in the retail export CSV format."""
    write_csv(
        lines.select(*INVOICE_NAMES).toDF(*INVOICE_HEADERS),
        path,
        compression=compression,
    )


def sensor_json_columns() -> list[Column]:
    """Return the stored reading columns aliased to their sensor JSON field names."""
    return [
        F.col("sensor_id"),
        F.col("temperature"),
        F.col("reading_time").alias("timestamp"),
    ]


def write_sensor_json(readings: DataFrame, path: str) -> None:
    """Write stored readings in the JSON format emitted by sensors."""
    write_json(readings.select(*sensor_json_columns()), path)
