"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import baskets
from tallymill.queries.common import WITH_SALES, read_clean_sales
from tallymill.queries.orders import ORDER_ITEMS_SQL, flatten_orders

_WITH_PAIRS = f"""{WITH_SALES},
members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY invoice_no, customer_id) AS basket, stock_code
    FROM sales WHERE stock_code IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM members
), pairs AS (
    SELECT a.stock_code AS a, b.stock_code AS b, a.baskets AS with_a, b.baskets AS with_b,
        count(*) AS with_both
    FROM counted AS a JOIN counted AS b USING (basket) WHERE a.stock_code <> b.stock_code
    GROUP BY ALL
)"""


def basket_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur on at least five invoices, with confidence and lift."""
    return baskets.mine_association_rules(read_clean_sales(spark, data_dir))


PAIR_RULES_SQL = f"""{_WITH_PAIRS}
SELECT a AS product_a, b AS product_b, with_both AS pair_baskets,
    with_both / with_a AS confidence_ab, with_both / with_b AS confidence_ba,
    confidence_ab / (with_b / (SELECT max(basket) FROM members)) AS lift
FROM pairs WHERE a < b AND with_both >= 5"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets with at least 0.2% support and at least 15 invoices."""
    return baskets.mine_frequent_itemsets(read_clean_sales(spark, data_dir))


FREQUENT_SETS_SQL = f"""{_WITH_PAIRS},
occurrences AS (
    SELECT basket, [stock_code] AS products FROM members
    UNION ALL
    SELECT basket, list_append(products, stock_code) FROM occurrences JOIN members USING (basket)
    WHERE stock_code > products[-1]
    QUALIFY 500 * count(*) OVER (PARTITION BY products, stock_code)
        >= (SELECT greatest(max(basket), 500 * 15) FROM members)
)
SELECT products, len(products)::INT AS set_size, count(*) AS baskets
FROM occurrences WHERE set_size > 1 GROUP BY products"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families by connected component of the co-purchase graph."""
    return baskets.product_families(read_clean_sales(spark, data_dir))


PRODUCT_FAMILIES_SQL = f"""{_WITH_PAIRS},
links AS MATERIALIZED (
    SELECT a, b FROM pairs WHERE with_both >= 5 AND 4 * with_both >= with_a + with_b - with_both
), reach AS (
    SELECT stock_code, stock_code AS reached FROM members
    UNION SELECT stock_code, b FROM reach JOIN links ON a = reached
)
SELECT stock_code, min(reached) AS family, count(*) AS family_size FROM reach GROUP BY ALL"""


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's degree and PageRank in the co-purchase graph."""
    return baskets.product_centrality(read_clean_sales(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches for each shop product by Jaccard similarity of their buyers."""
    return baskets.similar_products(flatten_orders(spark, data_dir))


SIMILAR_PRODUCTS_SQL = f"""
WITH bought AS (
    SELECT customer_name, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM ({ORDER_ITEMS_SQL})
    WHERE customer_name IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
    GROUP BY customer_name, product_id
), pairs AS (
    SELECT a.product_id, b.product_id AS similar_id, count(*) AS shared_buyers,
        count(*) / (max(a.buyers + b.buyers) - count(*)) AS similarity
    FROM bought AS a JOIN bought AS b USING (customer_name)
    WHERE a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_id)::INT AS place,
    similar_id, shared_buyers, similarity
FROM pairs QUALIFY place <= 5"""
