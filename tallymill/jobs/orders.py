"""Jobs that build the product summary and customer-by-product pivot from nested JSON orders."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallymill.jobs.options import DEFAULT_FILE_OPTIONS, FileOptions
from tallymill.operators.orders import (
    customer_product_pivot,
    flatten_orders,
    product_summary,
)
from tallymill.plans.scratch import scratch_scope
from tallymill.sources.readers import read_orders
from tallymill.sources.writers import write_csv


def write_product_summary(
    spark: SparkSession,
    source: str,
    output: str,
    files: FileOptions = DEFAULT_FILE_OPTIONS,
) -> None:
    """Write units, orders and revenue, grouped and sorted by product id, name and price."""
    summary = product_summary(
        flatten_orders(read_orders(spark, source, files.infer_schema))
    )
    write_csv(
        summary,
        output,
        files.single_file,
        ["product_id", "name", "price"],
        files.compression,
    )


@scratch_scope()
def write_customer_product_pivot(
    spark: SparkSession,
    source: str,
    output: str,
    product_ids: Sequence[str | None] | None = None,
    files: FileOptions = DEFAULT_FILE_OPTIONS,
) -> list[str]:
    """Write a pivot of units by customer and product with row totals; return its column names."""
    items = flatten_orders(read_orders(spark, source, files.infer_schema))
    pivot_table = customer_product_pivot(items, product_ids)
    write_csv(pivot_table, output, files.single_file, compression=files.compression)
    return pivot_table.columns
