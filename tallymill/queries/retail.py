"""Queries over ``invoice_lines``: cleaning, customer metrics and purchase sequences."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import retail as jobs
from tallymill.jobs.options import FileOptions
from tallymill.jobs.refresh import CustomerSummary
from tallymill.operators import customers, sales, sequences
from tallymill.plans.scratch import scratch_path
from tallymill.queries.common import (
    WITH_SALES,
    as_files,
    average_sql,
    read_clean_sales,
    cast_decimals_to_double,
)
from tallymill.sources.readers import read_csv, read_json
from tallymill.sources.schemas import INVOICE_SCHEMA, ORDER_SCHEMA
from tallymill.sources.tables import read_repartitioned, read_table
from tallymill.sources.writers import write_invoice_csv

_PROFILE_SCHEMA = (
    "customer_id bigint, num_orders bigint, top_product string, most_purchased_item_count bigint, "
    "total_spent double, avg_order_value double"
)
_HISTORY_SCHEMA = (
    f"{INVOICE_SCHEMA}, invoice_ts timestamp, total_amount double, order_number int, "
    "last_order timestamp, days_since_last_order int, first_product string, last_product string"
)


def run_csv_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., None],
    output_param: str,
    schema: str,
    compression: str | None = None,
) -> DataFrame:
    """Export ``invoice_lines`` as CSV, run a retail job on the files and read its output back.

    ``compression`` is the codec used for both the export and the output.
    """
    output_path = scratch_path(spark, "retail-output")
    # Enable multiline mode only when needed, since those files cannot be split across tasks.
    multi_line = _has_line_breaks(read_table(spark, data_dir, "invoice_lines"))
    file_options = FileOptions(multi_line=multi_line, compression=compression)
    writer = partial(write_invoice_csv, compression=compression)
    with as_files(
        read_repartitioned(spark, data_dir, "invoice_lines"), writer
    ) as input_path:
        job(spark, input_path, **{output_param: output_path}, files=file_options)
    return read_csv(spark, output_path, schema, multiLine=file_options.multi_line)


def _has_line_breaks(df: DataFrame) -> bool:
    text = F.concat_ws("", *(name for name, dtype in df.dtypes if dtype == "string"))
    return df.where(text.contains("\n") | text.contains("\r")).count() > 0


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned sales as a table and return it."""
    cleaned_df = sales.clean_sales(read_repartitioned(spark, data_dir, "invoice_lines"))
    return cast_decimals_to_double(
        jobs.publish_sales(cleaned_df, scratch_path(spark, "sales"))
    )


CLEAN_SALES_SQL = f"""{WITH_SALES}
SELECT * REPLACE (line_amount::DOUBLE AS line_amount, total_amount::DOUBLE AS total_amount)
FROM sales"""


def invoice_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines dropped by cleaning and retained lines with data quality issues, per batch."""
    return sales.audit_invoice_lines(read_table(spark, data_dir, "invoice_lines"))


INVOICE_LINE_AUDIT_SQL = f"""{WITH_SALES},
flagged AS (
    SELECT *, customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C') AS sale FROM priced
)
SELECT batch_no, count(*) AS line_count,
    count(*) FILTER (customer_id IS NULL) AS anonymous,
    count(customer_id) FILTER (invoice_no IS NULL) AS no_invoice,
    count(customer_id) FILTER (starts_with(invoice_no, 'C')) AS cancelled,
    count(*) FILTER (sale) AS kept,
    count(*) FILTER (sale AND invoice_ts IS NULL) AS no_time,
    count(*) FILTER (sale AND (quantity IS NULL OR unit_price IS NULL)) AS no_amount,
    count(*) FILTER (sale AND (quantity <= 0 OR unit_price <= 0)) AS not_positive,
    kept - count(DISTINCT flagged) FILTER (sale) AS repeats
FROM flagged GROUP BY batch_no"""


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per customer."""
    return customers.customer_order_counts(read_clean_sales(spark, data_dir))


CUSTOMER_ORDER_COUNTS_SQL = f"""{WITH_SALES}
SELECT customer_id, count(DISTINCT invoice_no) AS num_orders FROM sales GROUP BY ALL"""


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, total spend and average order value."""
    return cast_decimals_to_double(
        customers.avg_order_value(read_clean_sales(spark, data_dir))
    )


_ORDER_METRICS = f"""count(DISTINCT invoice_no) AS num_orders,
    sum(total_amount)::DOUBLE AS total_spent,
    {average_sql("sum(total_amount)", "num_orders")} AS avg_order_value"""

AVG_ORDER_VALUE_SQL = f"""{WITH_SALES}
SELECT customer_id, {_ORDER_METRICS} FROM sales GROUP BY customer_id"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most purchased products, including ties."""
    return customers.top_products(read_clean_sales(spark, data_dir))


TOP_PRODUCTS_SQL = f"""{WITH_SALES}
SELECT customer_id, stock_code, sum(quantity)::BIGINT AS num_purchase
FROM sales GROUP BY customer_id, stock_code
QUALIFY num_purchase = max(num_purchase) OVER (PARTITION BY customer_id)"""


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, spend, average order value and top product."""
    return cast_decimals_to_double(
        customers.customer_profile(read_clean_sales(spark, data_dir))
    )


def customer_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer reports job on CSV input and read back the profile CSV output."""
    job = jobs.write_customer_reports
    return run_csv_job(spark, data_dir, job, "profile_output", _PROFILE_SCHEMA)


CUSTOMER_PROFILE_SQL = f"""
SELECT customer_id, num_orders, stock_code AS top_product,
    num_purchase AS most_purchased_item_count, total_spent, avg_order_value
FROM ({AVG_ORDER_VALUE_SQL}) LEFT JOIN ({TOP_PRODUCTS_SQL}) USING (customer_id)"""


def first_last_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last product purchased by each customer."""
    return sequences.get_first_last_product(read_clean_sales(spark, data_dir))


_LINE_ORDER = ", ".join(f"{name} NULLS FIRST" for name in sequences.LINE_ORDER)

FIRST_LAST_PRODUCT_SQL = f"""{WITH_SALES}
SELECT customer_id, first(stock_code ORDER BY {_LINE_ORDER}) AS first_product,
    last(stock_code ORDER BY {_LINE_ORDER}) AS last_product
FROM sales GROUP BY customer_id"""


def _format_history_output(df: DataFrame) -> DataFrame:
    return cast_decimals_to_double(
        df.select("customer_id", *df.drop("customer_id").columns)
    )


def _read_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = read_repartitioned(spark, data_dir, "invoice_lines")
    return sales.clean_sales(lines_df).drop("batch_no", "line_amount")


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its order number and the days since the customer's previous sale."""
    return _format_history_output(
        sequences.with_order_sequence(_read_history_lines(spark, data_dir))
    )


ORDER_SEQUENCE_SQL = f"""{WITH_SALES}
SELECT customer_id, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
    country, invoice_ts, total_amount::DOUBLE AS total_amount,
    dense_rank() OVER (PARTITION BY customer_id ORDER BY invoice_ts NULLS FIRST)::INT
        AS order_number,
    lag(invoice_ts) OVER (PARTITION BY customer_id ORDER BY {_LINE_ORDER}) AS last_order,
    coalesce(date_diff('day', last_order::DATE, invoice_ts::DATE), 0)::INT AS days_since_last_order
FROM sales"""


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``order_sequence`` with the customer's first and last product added to each row."""
    return _format_history_output(
        sequences.build_purchase_history(_read_history_lines(spark, data_dir))
    )


def purchase_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer reports job on CSV input and read back the purchase history CSV output.

    Input and output are compressed because both store every sale as text, which dominates the cost.
    """
    job = jobs.write_customer_reports
    history_df = run_csv_job(
        spark, data_dir, job, "history_output", _HISTORY_SCHEMA, "lz4"
    )
    return _format_history_output(history_df)


PURCHASE_HISTORY_SQL = f"""
SELECT * FROM ({ORDER_SEQUENCE_SQL}) JOIN ({FIRST_LAST_PRODUCT_SQL}) USING (customer_id)"""


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend, comparing per-line rounding with rounding after summing."""
    return cast_decimals_to_double(
        customers.spend_ranking(read_clean_sales(spark, data_dir))
    )


SPEND_RANKING_SQL = f"""{WITH_SALES}
SELECT customer_id, by_line::DOUBLE AS spent_rounded_lines, once::DOUBLE AS spent_rounded_once,
    (by_line - once)::DOUBLE AS difference,
    CASE WHEN once IS NOT NULL THEN rank() OVER (ORDER BY once DESC NULLS LAST) END AS spend_rank
FROM (
    SELECT customer_id, sum(total_amount) AS by_line, round(sum(line_amount), 2) AS once
    FROM sales GROUP BY ALL
)"""


def customer_product_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and order count per customer and product, ranked within each customer."""
    return customers.ranked_product_quantities(read_clean_sales(spark, data_dir))


CUSTOMER_PRODUCT_QUANTITIES_SQL = f"""{WITH_SALES}
SELECT customer_id, stock_code, sum(quantity)::BIGINT AS num_purchase,
    count(DISTINCT invoice_no) AS num_orders,
    CASE WHEN num_purchase IS NOT NULL
        THEN rank() OVER (PARTITION BY customer_id ORDER BY num_purchase DESC NULLS LAST)::INT
    END AS product_rank
FROM sales GROUP BY customer_id, stock_code"""


def customer_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches in order into the stored customer summary and return it."""
    summary = CustomerSummary(spark, scratch_path(spark, "customer-summary"))
    summary.refresh(read_table(spark, data_dir, "invoice_lines"))
    return cast_decimals_to_double(summary.read())


CUSTOMER_SUMMARY_SQL = f"""{WITH_SALES}
SELECT customer_id, {_ORDER_METRICS}, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
    max(batch_no) AS last_batch_no
FROM sales GROUP BY customer_id"""


def invoice_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each customer's invoices, with gaps in days, cumulative and rolling 90-day spend."""
    return cast_decimals_to_double(
        sequences.build_invoice_sequence(read_clean_sales(spark, data_dir))
    )


INVOICE_SEQUENCE_SQL = f"""{WITH_SALES},
invoices AS (
    SELECT customer_id, invoice_no, min(invoice_ts) AS order_ts, order_ts::DATE AS order_day,
        coalesce(round(sum(line_amount), 2), 0) AS amount
    FROM sales WHERE invoice_ts IS NOT NULL GROUP BY customer_id, invoice_no
)
SELECT customer_id, invoice_no, order_ts, amount::DOUBLE AS order_amount,
    row_number() OVER history::INT AS order_number,
    coalesce(order_day - lag(order_day) OVER history, 0)::INT AS days_since_last_order,
    sum(amount) OVER history::DOUBLE AS running_spend,
    sum(amount) OVER (
        PARTITION BY customer_id ORDER BY order_day RANGE INTERVAL 89 DAY PRECEDING
    )::DOUBLE AS spend_90_days
FROM invoices WINDOW history AS (PARTITION BY customer_id ORDER BY order_ts, invoice_no)"""


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each cancelled line to the customer's latest purchase of the same product."""
    return sequences.match_cancellations(read_table(spark, data_dir, "invoice_lines"))


CANCELLATION_MATCHING_SQL = f"""{WITH_SALES},
purchases AS (
    SELECT customer_id, stock_code, invoice_ts, max(invoice_no) AS invoice_no
    FROM sales WHERE quantity > 0 AND invoice_ts IS NOT NULL GROUP BY ALL
)
SELECT c.invoice_no, c.customer_id, c.stock_code, c.quantity, c.invoice_ts AS cancel_ts,
    p.invoice_no AS sale_invoice_no, p.invoice_ts AS sale_ts,
    (cancel_ts::DATE - sale_ts::DATE)::INT AS days_between
FROM (SELECT * FROM priced WHERE starts_with(invoice_no, 'C')) AS c
ASOF LEFT JOIN purchases AS p
    ON c.customer_id = p.customer_id AND c.stock_code = p.stock_code
    AND c.invoice_ts >= p.invoice_ts"""


def invoices_to_nested_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the invoices as nested JSON orders and read them back."""
    output_path = scratch_path(spark, "nested-orders")
    jobs.export_nested_orders(read_clean_sales(spark, data_dir), output_path)
    return read_json(spark, output_path, ORDER_SCHEMA)


NESTED_INVOICES_SQL = f"""{WITH_SALES}
SELECT invoice_no AS order_id, customer_id::VARCHAR AS customer_name,
    strftime(min(invoice_ts), '%Y-%m-%d') AS order_date,
    round(sum(line_amount), 2)::DOUBLE AS total_amount,
    list(
        {{product_id: stock_code, name: description, quantity: quantity::BIGINT, price: unit_price}}
        ORDER BY stock_code NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST,
            unit_price NULLS FIRST
    ) AS products
FROM sales GROUP BY invoice_no, customer_id"""
