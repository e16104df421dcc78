"""Queries over ``invoice_lines``: order sizes, loyalty tiers, RFM scores and cohorts."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import retail as jobs
from tallymill.operators import customers, segments
from tallymill.plans.scratch import scratch_path
from tallymill.queries.common import (
    WITH_SALES,
    as_files,
    price_sql,
    read_clean_sales,
    cast_decimals_to_double,
)
from tallymill.queries.loads import LOADED_INVOICE_LINES_SQL
from tallymill.queries.retail import run_csv_job
from tallymill.sources.readers import read_csv
from tallymill.sources.tables import read_repartitioned, read_table
from tallymill.sources.writers import write_text
from tallymill.streaming.loyalty import start_tier_changes
from tallymill.streaming.replay import NO_DELAY_OPTIONS, Replay

_SIZES_SCHEMA = (
    "invoice_no string, customer_id bigint, order_amount double, order_size string"
)
_LOYAL_SCHEMA = (
    "customer_id bigint, total_spent double, loyalty_tier string, threshold double"
)
_TIERED_SCHEMA = (
    "invoice_no string, customer_id bigint, order_amount double, total_spent double, "
    "loyalty_tier string, threshold double"
)

_WITH_INVOICES = f"""{WITH_SALES},
invoices AS (
    SELECT invoice_no, customer_id, round(sum(line_amount), 2) AS amount,
        date_trunc('month', min(invoice_ts))::DATE AS order_month,
        CASE WHEN amount IS NULL THEN 'Unknown' WHEN amount < 50 THEN 'Small'
            WHEN amount <= 200 THEN 'Medium' ELSE 'Large' END AS order_size
    FROM sales GROUP BY invoice_no, customer_id
)"""


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total amount of each invoice."""
    return cast_decimals_to_double(
        segments.compute_invoice_totals(read_clean_sales(spark, data_dir))
    )


INVOICE_TOTALS_SQL = f"""{_WITH_INVOICES}
SELECT invoice_no, customer_id, amount::DOUBLE AS order_amount FROM invoices"""


def order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each invoice as Small, Medium, Large or Unknown by its total."""
    invoices_df = segments.compute_invoice_totals(read_clean_sales(spark, data_dir))
    return cast_decimals_to_double(segments.order_sizes(invoices_df))


def order_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order size job on CSV input and read back its CSV output."""
    return run_csv_job(spark, data_dir, jobs.write_order_sizes, "output", _SIZES_SCHEMA)


ORDER_SIZES_SQL = f"""{_WITH_INVOICES}
SELECT invoice_no, customer_id, amount::DOUBLE AS order_amount, order_size FROM invoices"""


def order_sizes_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify invoices with a custom Python function and aggregate by order size."""
    small_threshold, medium_threshold = astuple(segments.DEFAULT_SIZE_THRESHOLDS)
    small, medium, large, unknown = segments.ORDER_SIZES

    def classify_size(total: float | None) -> str:
        if total is None:
            return unknown
        return (
            small
            if total < small_threshold
            else medium if total <= medium_threshold else large
        )

    invoices_df = segments.compute_invoice_totals(read_clean_sales(spark, data_dir))
    return cast_decimals_to_double(
        segments.summarize_order_sizes(
            segments.classify_order_sizes_by_rule(invoices_df, classify_size)
        )
    )


ORDER_SIZE_SUMMARY_SQL = f"""{_WITH_INVOICES}
SELECT order_size, count(*) AS invoices, count(DISTINCT customer_id) AS customers,
    sum(amount)::DOUBLE AS revenue, min(amount)::DOUBLE AS smallest, max(amount)::DOUBLE AS largest
FROM invoices GROUP BY order_size"""


def _compute_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_spend(
        read_clean_sales(spark, data_dir), round_lines=False
    )


def loyal_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold tier customers, sorted by total spend descending."""
    loyal_df = segments.loyal_customers(_compute_customer_spend(spark, data_dir))
    return cast_decimals_to_double(loyal_df.orderBy(*segments.spend_sort_order()))


def loyal_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Gold tier customers job on CSV input and read back its CSV output."""
    return run_csv_job(
        spark, data_dir, jobs.write_loyal_customers, "output", _LOYAL_SCHEMA
    )


LOYAL_CUSTOMERS_SQL = f"""{WITH_SALES}
SELECT customer_id, round(sum(line_amount), 2)::DOUBLE AS total_spent, 'Gold' AS loyalty_tier,
    2000::DOUBLE AS threshold
FROM sales GROUP BY customer_id HAVING total_spent > 2000"""


def loyalty_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold tier membership table."""
    return segments.assign_loyalty_tiers(_compute_customer_spend(spark, data_dir))


LOYALTY_TIERS_SQL = (
    f"SELECT customer_id, loyalty_tier, threshold FROM ({LOYAL_CUSTOMERS_SQL})"
)


def invoice_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold tier table from historical sales and use it to enrich new raw invoices."""
    tiers = jobs.write_tier_table(
        read_clean_sales(spark, data_dir), scratch_path(spark, "tiers")
    )
    output_path = scratch_path(spark, "tiered-invoices")
    with as_files(
        read_repartitioned(spark, data_dir, "invoice_drops"), write_text
    ) as input_path:
        jobs.write_tiered_invoices(spark, input_path, tiers, output_path)
    return read_csv(spark, output_path, _TIERED_SCHEMA)


TIERED_INVOICES_SQL = f"""
SELECT * FROM (
    SELECT invoice_no, customer_id,
        round(sum(quantity * {price_sql("unit_price")}), 2)::DOUBLE AS order_amount
    FROM ({LOADED_INVOICE_LINES_SQL})
    WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C') GROUP BY ALL
) LEFT JOIN ({LOYAL_CUSTOMERS_SQL}) USING (customer_id)"""


def loyalty_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream batches in order and return the customers who gained or lost Gold status in each."""
    with Replay(read_table(spark, data_dir, "invoice_lines")) as replay:
        stream = start_tier_changes(
            replay.stream, scratch_path(spark, "loyalty"), NO_DELAY_OPTIONS
        )
        return cast_decimals_to_double(replay.run(stream))


TIER_CHANGES_SQL = f"""{WITH_SALES},
running AS (
    SELECT customer_id, batch_no,
        round(sum(sum(line_amount)) OVER (PARTITION BY customer_id ORDER BY batch_no), 2) AS spent,
        coalesce(spent > 2000, false) AS gold
    FROM sales GROUP BY customer_id, batch_no
)
SELECT customer_id, batch_no, if(gold, 'gained', 'lost') AS tier_change,
    spent::DOUBLE AS total_spent
FROM running
QUALIFY gold <> lag(gold, 1, false) OVER (PARTITION BY customer_id ORDER BY batch_no)"""


def net_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer spend gross and net of cancellations, with Gold eligibility for each."""
    return cast_decimals_to_double(
        segments.compute_net_customer_spend(
            read_table(spark, data_dir, "invoice_lines")
        )
    )


NET_CUSTOMER_SPEND_SQL = f"""{WITH_SALES}
SELECT customer_id, gross::DOUBLE AS gross_spent, cancelled::DOUBLE AS cancelled_amount,
    (gross + cancelled)::DOUBLE AS net_spent, gross > 2000 AS gold_gross,
    gross + cancelled > 2000 AS gold_net
FROM (
    SELECT customer_id,
        coalesce(round(sum(line_amount) FILTER (NOT starts_with(invoice_no, 'C')), 2), 0) AS gross,
        coalesce(round(sum(line_amount) FILTER (starts_with(invoice_no, 'C')), 2), 0) AS cancelled
    FROM priced WHERE customer_id IS NOT NULL AND invoice_no IS NOT NULL GROUP BY customer_id
)"""


def order_size_mix_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders of each size by month and loyalty tier (Gold or Other)."""
    return segments.compute_order_size_mix_by_tier(read_clean_sales(spark, data_dir))


ORDER_SIZE_MIX_SQL = f"""{_WITH_INVOICES},
tiers AS (
    SELECT customer_id, if(round(sum(line_amount), 2) > 2000, 'Gold', 'Other') AS loyalty_tier
    FROM sales GROUP BY customer_id
)
SELECT order_month, loyalty_tier,
    count(*) FILTER (order_size = 'Small') AS small_orders,
    count(*) FILTER (order_size = 'Medium') AS medium_orders,
    count(*) FILTER (order_size = 'Large') AS large_orders,
    count(*) FILTER (order_size = 'Unknown') AS unknown_orders,
    count(*) AS total_orders
FROM invoices JOIN tiers USING (customer_id) GROUP BY ALL"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        customers.rfm_scores(read_clean_sales(spark, data_dir))
    )


RFM_SCORES_SQL = f"""{WITH_SALES},
customers AS (
    SELECT customer_id,
        (max(max(invoice_ts)) OVER ()::DATE - max(invoice_ts)::DATE)::INT AS recency_days,
        count(DISTINCT invoice_no) AS num_orders,
        coalesce(round(sum(line_amount), 2), 0)::DOUBLE AS total_spent, count(*) OVER () AS n
    FROM sales WHERE invoice_ts IS NOT NULL GROUP BY customer_id
)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY num_orders) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // n)::INT AS spend_score
FROM customers"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    return cast_decimals_to_double(
        customers.cohort_retention(read_clean_sales(spark, data_dir))
    )


COHORT_RETENTION_SQL = f"""{WITH_SALES},
cohorts AS (
    SELECT customer_id, date_trunc('month', min(invoice_ts))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM sales WHERE invoice_ts IS NOT NULL GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, invoice_ts::DATE)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention, round(sum(line_amount), 2)::DOUBLE AS revenue
FROM sales JOIN cohorts USING (customer_id)
WHERE invoice_ts IS NOT NULL GROUP BY cohort_month, months_since, cohort_size"""
