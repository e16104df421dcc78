"""Shared query helpers: input readers, output type casts and SQL fragments."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.sales import clean_sales
from tallymill.operators.sensors import sensor_readings
from tallymill.plans.limits import task_count
from tallymill.plans.scratch import temporary_path
from tallymill.sources.filesystem import size_in_bytes
from tallymill.sources.tables import read_table, table_path
from tallymill.streaming.runner import StreamOptions

# Each state partition writes a few files per micro-batch, so use few partitions for small inputs.
_INPUT_BYTES_PER_STATE_PARTITION = 512 * 1024


def read_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``invoice_lines`` and return the cleaned sales."""
    return clean_sales(read_table(spark, data_dir, "invoice_lines"))


def read_parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``sensor_readings`` and parse its timestamps."""
    return sensor_readings(read_table(spark, data_dir, "sensor_readings"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply only after all arithmetic is done."""
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


@contextmanager
def as_files(
    table: DataFrame, write: Callable[[DataFrame, str], None]
) -> Iterator[str]:
    """Export a table to a temporary folder in a job's input format and yield the path."""
    with temporary_path(table.sparkSession, "files") as path:
        write(table, path)
        yield path


def single_run_options(spark: SparkSession, data_dir: str, table: str) -> StreamOptions:
    """Build options for a stateful stream that reads one table and then stops.

    With RocksDB, every task reports a metric for each state partition, so micro-batch overhead is
    quadratic in the partition count. Beyond one partition per core, the count therefore grows only
    with the square root of the input size, in multiples of the core count.
    """
    size = size_in_bytes(spark, table_path(data_dir, table))
    cores = spark.sparkContext.defaultParallelism
    per_core = max(1, math.isqrt(size // _INPUT_BYTES_PER_STATE_PARTITION) // cores)
    partitions = min(
        task_count(spark, size, _INPUT_BYTES_PER_STATE_PARTITION), per_core * cores
    )
    return StreamOptions(until_done=True, state_partitions=partitions)


def words_sql(text: str, pattern: str = "[a-z0-9]+") -> str:
    """Return SQL that tokenizes text into a list of lowercase words, excluding stop words."""
    # DuckDB lowercases the dotted capital I without the combining dot that Unicode requires.
    lowercased = f"lower(replace({text}, chr(304), 'i' || chr(775)))"
    return (
        f"list_filter(regexp_extract_all({lowercased}, '{pattern}'), "
        "lambda w: w NOT IN ('the', 'a', 'an', 'is', 'are'))"
    )


def price_sql(price: str) -> str:
    """Return SQL that casts a price to a decimal with four decimal places."""
    return f"try_cast(({price})::VARCHAR AS DECIMAL(19, 4))"


def average_sql(total: str, count: str) -> str:
    """Return SQL for ``total / count`` rounded to cents.

    Uses integer cents because DuckDB divides decimals as doubles.
    """
    cents = f"({total} * 100)::HUGEINT"
    return f"sign({cents}) * ((2 * abs({cents}) + {count}) // (2 * {count})) / 100"


def iso_time_sql(text: str) -> str:
    """Return SQL that parses an ISO 8601 datetime string as a UTC timestamp."""
    prefix = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d"
    padded = f"regexp_replace(trim({text}), '^(.{{16}})([Z+-].*)?$', '\\1:00\\2')"
    return rf"""make_timestamp(epoch_us(try_cast(CASE
        WHEN {padded} SIMILAR TO '{prefix}:\d\d(\.\d+)?' THEN {padded} || 'Z'
        WHEN {padded} SIMILAR TO '{prefix}:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)' THEN {padded}
    END AS TIMESTAMPTZ)))"""


def json_objects_sql(table: str) -> str:
    """Return SQL that selects non-blank lines and adds ``doc``, the parsed JSON object or null."""
    return rf"""
    SELECT *, CASE WHEN json_valid(line) AND line SIMILAR TO '\s*\{{.*' THEN line::JSON END AS doc
    FROM {table} WHERE regexp_matches(line, '\S')"""


def json_string_sql(document: str, key: str) -> str:
    """Return SQL that extracts the JSON string at ``key``, or null for any other type."""
    value = f"({document} ->> '$.{key}')"
    return f"CASE WHEN json_type({document}, '$.{key}') = 'VARCHAR' THEN {value} END"


def json_number_sql(document: str, key: str) -> str:
    """Return SQL that extracts the JSON number at ``key``, or null for any other type."""
    is_number = f"json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return (
        f"CASE WHEN {is_number} THEN try_cast({document} ->> '$.{key}' AS DOUBLE) END"
    )


WITH_SALES = rf"""
WITH RECURSIVE priced AS (
    SELECT *,
        CASE WHEN trim(invoice_date) SIMILAR TO '\d+/\d+/\d{{4}} \d+:\d\d'
            THEN try_strptime(trim(invoice_date), '%m/%d/%Y %H:%M') END AS invoice_ts,
        quantity * {price_sql("unit_price")} AS line_amount,
        round(line_amount, 2) AS total_amount
    FROM invoice_lines
), sales AS (
    SELECT * FROM priced WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C')
)"""

WITH_READINGS = f"""
WITH readings AS (
    SELECT sensor_id, batch_no,
        CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
        {iso_time_sql("reading_time")} AS reading_ts,
        time_bucket(INTERVAL 5 MINUTE, reading_ts) AS slot
    FROM sensor_readings
), complete AS (
    SELECT * FROM readings
    WHERE sensor_id IS NOT NULL AND reading_ts IS NOT NULL AND temperature IS NOT NULL
), watermark AS (
    SELECT max(reading_ts) - INTERVAL 2 MINUTE FROM readings
)"""
