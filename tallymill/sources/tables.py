"""Input tables in a data directory. Each is a Parquet file or directory named ``TABLE.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.filesystem import exists, size_in_bytes
from tallymill.sources.schemas import TABLE_SCHEMAS

_BYTES_PER_CORE = 2 * 1024 * 1024
_ROWS_PER_REPARTITION_BLOCK = 64


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it across all cores if it is small.

    Spark would otherwise process a small table in one or two tasks. Larger tables are not shuffled.
    """
    table = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if size_in_bytes(spark, table_path(data_dir, name)) >= num_cores * _BYTES_PER_CORE:
        return table
    # Partitioning by row index is as balanced as round-robin but avoids the sort Spark adds for it.
    partition_id = (
        F.col("_metadata.row_index") / _ROWS_PER_REPARTITION_BLOCK % num_cores
    ).cast("int")
    return (
        table.withColumn("_core", partition_id)
        .repartitionById(num_cores, "_core")
        .drop("_core")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a stream."""
    if not exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(table_path(data_dir, name))
    # The streaming file source rejects a single-file path but accepts a glob matching that file.
    pattern = table_path(data_dir, "{" + name + "}")
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(pattern)


def stream_deliveries(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream new table rows from Parquet subdirectories that are moved in once fully written."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(input_dir)


def list_batch_numbers(df: DataFrame) -> list[int]:
    """Return the distinct ``batch_no`` values in ascending order."""
    return sorted(row.batch_no for row in df.select("batch_no").distinct().collect())
