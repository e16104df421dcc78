"""Queries over ``shop_orders``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import orders as jobs
from tallymill.operators import orders
from tallymill.plans.scratch import scratch_path
from tallymill.queries.common import as_files, price_sql, cast_decimals_to_double
from tallymill.sources.readers import read_csv
from tallymill.sources.tables import read_table
from tallymill.sources.writers import write_json

_PRODUCT_SUMMARY_SCHEMA = (
    "product_id string, name string, price double, total_quantity bigint, num_orders bigint, "
    "total_revenue double"
)


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten orders to one row per line item."""
    return orders.flatten_orders(read_table(spark, data_dir, "shop_orders"))


ORDER_ITEMS_SQL = """
SELECT order_id, customer_name, order_date, item.*, total_amount AS total_amount_per_order_id
FROM (SELECT *, unnest(products) AS item FROM shop_orders)"""


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, order count and revenue, grouped and sorted by product ID, name and price."""
    summary_df = orders.product_summary(flatten_orders(spark, data_dir))
    return cast_decimals_to_double(summary_df.orderBy("product_id", "name", "price"))


def product_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the product summary job on JSON input and read back its CSV output."""
    output_path = scratch_path(spark, "product-summary")
    with as_files(read_table(spark, data_dir, "shop_orders"), write_json) as input_path:
        jobs.write_product_summary(spark, input_path, output_path)
    return read_csv(spark, output_path, _PRODUCT_SUMMARY_SCHEMA, multiLine=True)


PRODUCT_SUMMARY_SQL = f"""
SELECT product_id, name, price, sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT order_id) AS num_orders,
    round(total_quantity * {price_sql("price")}, 2)::DOUBLE AS total_revenue
FROM ({ORDER_ITEMS_SQL}) GROUP BY product_id, name, price"""


def customer_product_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot units ordered to one row per customer name and one column per product."""
    return orders.customer_product_pivot(flatten_orders(spark, data_dir))


def customer_product_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pivot job on JSON input and return its output with product columns concatenated."""
    output_path = scratch_path(spark, "pivot")
    with as_files(read_table(spark, data_dir, "shop_orders"), write_json) as input_path:
        headers = jobs.write_customer_product_pivot(spark, input_path, output_path)
    product_cols = [f"cell_{index}" for index in range(len(headers) - 2)]
    schema = ", ".join(
        ["customer_name string", *(f"{c} string" for c in product_cols), "total bigint"]
    )
    # A header may contain a carriage return, which Spark would treat as the line separator.
    return read_csv(spark, output_path, schema, multiLine=True, lineSep="\n").select(
        "customer_name", F.concat_ws(",", *product_cols).alias("cells"), "total"
    )


PIVOT_CELLS_SQL = f"""
WITH items AS ({ORDER_ITEMS_SQL}),
cells AS (
    SELECT customer_name, dense_rank() OVER (ORDER BY product_id NULLS FIRST) AS slot,
        coalesce(sum(quantity), 0) AS units
    FROM items GROUP BY customer_name, product_id
), filled AS (
    SELECT customer_name, map(list(slot), list(units)) AS units_at, sum(units)::BIGINT AS total,
        max(max(slot)) OVER () AS width
    FROM cells GROUP BY customer_name
)
SELECT customer_name,
    array_to_string([coalesce(units_at[slot], 0) FOR slot IN range(1, width + 1)], ',') AS cells,
    total
FROM filled"""


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's reported total against the sum of its line items."""
    return cast_decimals_to_double(
        orders.reconcile_order_totals(read_table(spark, data_dir, "shop_orders"))
    )


ORDER_TOTAL_CHECK_SQL = f"""
WITH checked AS (
    SELECT *, CASE WHEN list_count(amounts) = len(amounts) THEN round(list_sum(amounts), 2) END
            AS summed,
        round({price_sql("total_amount")}, 2) - summed AS excess
    FROM (
        SELECT *, [p.quantity * {price_sql("p.price")} FOR p IN products] AS amounts
        FROM shop_orders
    )
)
SELECT order_id, total_amount, summed::DOUBLE AS items_total, excess::DOUBLE AS difference,
    CASE WHEN coalesce(len(products), 0) = 0 THEN 'no_items' WHEN excess IS NULL THEN 'incomplete'
        WHEN excess = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM checked"""


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity periods (SCD Type 2)."""
    return orders.product_price_periods(flatten_orders(spark, data_dir))


PRODUCT_PRICE_PERIODS_SQL = rf"""
WITH daily AS (
    SELECT product_id, try_cast(order_date AS DATE) AS sale_day, price
    FROM ({ORDER_ITEMS_SQL})
    WHERE product_id IS NOT NULL AND isfinite(price) AND order_date SIMILAR TO '\d{{4}}-\d\d-\d\d'
        AND sale_day IS NOT NULL
    GROUP BY product_id, sale_day, price
    QUALIFY row_number() OVER (
        PARTITION BY product_id, sale_day ORDER BY count(*) DESC, price DESC
    ) = 1
), changes AS (
    SELECT *, row_number() OVER by_day AS nth, count(*) OVER (PARTITION BY product_id) AS all_days
    FROM daily WINDOW by_day AS (PARTITION BY product_id ORDER BY sale_day)
    QUALIFY price IS DISTINCT FROM lag(price) OVER by_day
)
SELECT product_id, sale_day AS valid_from, lead(sale_day) OVER by_start AS valid_to, price,
    coalesce(lead(nth) OVER by_start, all_days + 1) - nth AS sale_days
FROM changes WINDOW by_start AS (PARTITION BY product_id ORDER BY sale_day)"""
