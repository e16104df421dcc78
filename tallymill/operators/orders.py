"""Transformations for nested shop orders. ``items`` is the output of ``flatten_orders``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.money import (
    AMOUNT_TYPE,
    amount,
    to_decimal_price,
    round_to_cents,
)
from tallymill.functions.numbers import finite_or_null
from tallymill.functions.times import utc_date
from tallymill.operators.customers import spend
from tallymill.plans.scratch import materialize

# Pivot table headers that are not derived from a product id.
NAME_HEADER = "customer_name"
NULL_PRODUCT_HEADER = "null"
TOTAL_HEADER = "Total"


def flatten_orders(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per line item, dropping orders without products.

    The order's stated total is repeated on each of its items and must not be summed.
    """
    return orders.select(
        "order_id",
        "customer_name",
        "order_date",
        F.inline("products"),
        F.col("total_amount").alias("total_amount_per_order_id"),
    )


def product_summary(items: DataFrame) -> DataFrame:
    """Aggregate quantity, distinct order count and revenue by product id, name and price."""
    return (
        items.groupBy("product_id", "name", "price")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            F.count_distinct("order_id").alias("num_orders"),
        )
        .withColumn(
            "total_revenue",
            round_to_cents(amount(F.col("total_quantity"), F.col("price"))),
        )
    )


def customer_product_pivot(
    items: DataFrame, product_ids: Sequence[str | None] | None = None
) -> DataFrame:
    """Pivot quantities by customer name and product, zero-filled and with a ``Total`` per row.

    The columns are ``product_ids``, defaulting to all ids in the data in ascending order. Finding
    more ids than ``spark.sql.pivotMaxValues`` raises an error, as such data belongs in long format.
    """
    total_quantity = F.sum("quantity").alias("quantity")
    # Ids may be null, contain dots or differ only in case, so hex-encode them for safe column names.
    key = F.coalesce(F.concat(F.lit("x"), F.hex("product_id")), F.lit(_pivot_key(None)))
    if product_ids is None:
        quantities = materialize(
            items.groupBy("customer_name", "product_id").agg(total_quantity)
        )
        product_ids = _collect_product_ids(quantities)
        quantities = quantities.withColumn("key", key)
    else:
        selected_key = F.when(
            key.isin([_pivot_key(product_id) for product_id in product_ids]), key
        )
        quantities = items.groupBy("customer_name", selected_key.alias("key")).agg(
            total_quantity
        )
    keys = [_pivot_key(product_id) for product_id in product_ids]
    if not keys:
        return quantities.groupBy(NAME_HEADER).agg(
            F.lit(0).cast("bigint").alias(TOTAL_HEADER)
        )

    # Both pivot aggregations share one shuffle, with only about one row per customer and column.
    return (
        quantities.repartition("customer_name")
        .groupBy("customer_name")
        .pivot("key", keys)
        .sum("quantity")
        .selectExpr("customer_name", *(f"coalesce({key}, 0) AS {key}" for key in keys))
        .selectExpr(
            "*", f"aggregate(array({', '.join(keys)}), 0L, (sum, cell) -> sum + cell)"
        )
        .toDF(NAME_HEADER, *pivot_headers(product_ids), TOTAL_HEADER)
    )


def _pivot_key(product_id: str | None) -> str:
    return "none" if product_id is None else "x" + product_id.encode().hex().upper()


def _collect_product_ids(df: DataFrame) -> list[str | None]:
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (
        df.select("product_id")
        .distinct()
        .orderBy("product_id")
        .limit(max_values + 1)
        .collect()
    )
    if len(rows) > max_values:
        raise ValueError(
            f"more than {max_values} products: name those wanted, or raise spark.sql.pivotMaxValues"
        )
    return [row.product_id for row in rows]


def pivot_headers(product_ids: Sequence[str | None]) -> list[str]:
    """Return a header per id. Empty names and case-insensitive duplicates get a suffix like ``_2``."""
    used_headers = {"", NAME_HEADER.lower(), TOTAL_HEADER.lower()}
    headers = []
    for product_id in product_ids:
        base_name = NULL_PRODUCT_HEADER if product_id is None else product_id
        header, suffix = base_name, 1
        while header.lower() in used_headers:
            suffix += 1
            header = f"{base_name}_{suffix}"
        used_headers.add(header.lower())
        headers.append(header)
    return headers


def reconcile_order_totals(orders: DataFrame) -> DataFrame:
    """Compare each order's stated total with the sum of its line items, without a shuffle."""

    def add_item_amount(acc: Column, item: Column) -> Column:
        return acc + amount(item["quantity"], item["price"])

    has_items = F.coalesce(F.array_size("products") > 0, F.lit(False))
    items_total = round_to_cents(
        F.aggregate("products", F.lit(0).cast(AMOUNT_TYPE), add_item_amount)
    )
    stated_total = round_to_cents(to_decimal_price(F.col("total_amount")))
    status = (
        F.when(~has_items, "no_items")
        .when(F.col("difference").isNull(), "incomplete")
        .when(F.col("difference") == 0, "match")
        .otherwise("mismatch")
    )
    return (
        orders.withColumn("items_total", F.when(has_items, items_total))
        .withColumn("difference", stated_total - F.col("items_total"))
        .select(
            "order_id",
            "total_amount",
            "items_total",
            "difference",
            status.alias("status"),
        )
    )


def product_price_periods(items: DataFrame) -> DataFrame:
    """Build each product's price history as validity periods (SCD Type 2) from order items.

    The daily price is the most frequent item price, with ties broken by the higher price. The
    window functions process at most one row per product and day.
    """
    date_str = F.col("order_date")
    day = F.when(date_str.rlike(r"^\d{4}-\d\d-\d\d\z"), date_str.try_cast("date"))
    day_window = Window.partitionBy("product_id").orderBy("day")
    period_window = Window.partitionBy("product_id").orderBy("valid_from")
    return (
        items.select(
            "product_id",
            day.alias("day"),
            finite_or_null(F.col("price")).alias("price"),
        )
        .dropna()
        .groupBy("product_id", "day", "price")
        .count()
        .groupBy("product_id", "day")
        .agg(F.max(F.struct("count", "price"))["price"].alias("price"))
        .withColumn(
            "changed", ~F.lag("price").over(day_window).eqNullSafe(F.col("price"))
        )
        .withColumn("period", F.count_if("changed").over(day_window))
        .groupBy("product_id", "period", "price")
        .agg(F.min("day").alias("valid_from"), F.count("*").alias("sale_days"))
        .withColumn("valid_to", F.lead("valid_from").over(period_window))
        .select("product_id", "valid_from", "valid_to", "price", "sale_days")
    )


def nest_invoices(sales: DataFrame) -> DataFrame:
    """Convert retail sales into nested orders, one per invoice and customer.

    All products of an order must fit in a single row. Duplicate lines are shuffled as one row with
    a count, and are expanded only when the order row is built.
    """
    product = F.struct(
        F.col("stock_code").alias("product_id"),
        F.col("description").alias("name"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("unit_price").alias("price"),
    )
    product_counts = F.sort_array(
        F.collect_list(F.struct(product.alias("product"), "copies"))
    )
    products = F.flatten(
        F.transform(product_counts, lambda x: F.array_repeat(x.product, x.copies))
    )
    return (
        sales.groupBy(
            F.col("invoice_no").alias("order_id"),
            F.col("customer_id").cast("string").alias("customer_name"),
            "stock_code",
            "description",
            "quantity",
            "unit_price",
        )
        .agg(
            F.count("*").cast("int").alias("copies"),
            F.min("invoice_ts").alias("invoice_ts"),
            F.sum("line_amount").alias("line_amount"),
        )
        .groupBy("order_id", "customer_name")
        .agg(
            utc_date(F.min("invoice_ts")).cast("string").alias("order_date"),
            spend(round_lines=False).cast("double").alias("total_amount"),
            products.alias("products"),
        )
    )
