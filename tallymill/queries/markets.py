"""Queries over ``invoice_lines``: revenue by month, country and product."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import markets
from tallymill.queries.common import (
    WITH_SALES,
    average_sql,
    read_clean_sales,
    cast_decimals_to_double,
    words_sql,
)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers by month and country, with subtotals and totals."""
    return cast_decimals_to_double(
        markets.revenue_rollup(read_clean_sales(spark, data_dir))
    )


REVENUE_ROLLUP_SQL = f"""{WITH_SALES}
SELECT ['month_country', 'month', 'country', 'all'][grouping(sale_month, country) + 1] AS grain,
    sale_month, country, count(DISTINCT (invoice_no, customer_id)) AS num_orders,
    count(DISTINCT customer_id) AS customers, round(sum(line_amount), 2)::DOUBLE AS revenue,
    {average_sql("round(sum(line_amount), 2)", "num_orders")} AS avg_order_value
FROM (SELECT *, date_trunc('month', invoice_ts)::DATE AS sale_month FROM sales)
GROUP BY CUBE (sale_month, country) HAVING count(*) > 0"""


def top_products_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units per country and month, with their prior-month rank."""
    return markets.top_products_by_market(read_clean_sales(spark, data_dir))


TOP_PRODUCTS_BY_MARKET_SQL = f"""{WITH_SALES},
ranked AS (
    SELECT country, date_trunc('month', invoice_ts)::DATE AS sale_month, stock_code,
        sum(quantity)::BIGINT AS units,
        rank() OVER (PARTITION BY country, sale_month ORDER BY units DESC)::INT AS product_rank
    FROM sales WHERE invoice_ts IS NOT NULL AND stock_code IS NOT NULL AND quantity IS NOT NULL
    GROUP BY country, sale_month, stock_code
)
SELECT this.*, earlier.product_rank AS previous_rank
FROM ranked AS this LEFT JOIN ranked AS earlier
    ON this.country IS NOT DISTINCT FROM earlier.country AND this.stock_code = earlier.stock_code
    AND this.sale_month = earlier.sale_month + INTERVAL 1 MONTH
WHERE this.product_rank <= 10"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return cast_decimals_to_double(
        markets.product_abc_classes(read_clean_sales(spark, data_dir))
    )


PRODUCT_ABC_CLASSES_SQL = f"""{WITH_SALES},
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(amount) OVER best AS cumulative,
        sum(amount) OVER () AS total
    FROM (SELECT stock_code, round(sum(line_amount), 2) AS amount FROM sales GROUP BY ALL)
    WHERE stock_code IS NOT NULL AND amount > 0
    WINDOW best AS (ORDER BY amount DESC, stock_code)
)
SELECT stock_code, amount::DOUBLE AS revenue, place,
    cumulative::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN cumulative - amount < 0.80 * total THEN 'A'
        WHEN cumulative - amount < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""


def description_word_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count, product count and revenue for each word in product descriptions."""
    return cast_decimals_to_double(
        markets.description_word_revenue(read_clean_sales(spark, data_dir))
    )


DESCRIPTION_WORD_REVENUE_SQL = f"""{WITH_SALES}
SELECT word, count(*) AS sale_count, count(DISTINCT stock_code) AS product_count,
    round(sum(line_amount), 2)::DOUBLE AS revenue
FROM (SELECT *, unnest(list_distinct({words_sql("description")})) AS word FROM sales)
GROUP BY word"""
