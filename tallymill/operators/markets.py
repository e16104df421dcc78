"""Revenue by month, country and product. ``sales`` is the output of ``clean_sales``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.money import average_in_cents
from tallymill.functions.times import utc_month
from tallymill.functions.words import ASCII_WORD_TOKENIZER, WordRule
from tallymill.operators.customers import spend
from tallymill.operators.sales import filter_valid_timestamps
from tallymill.plans import ordered

# The grains of the revenue report, in the order of Spark's grouping ids.
GRAINS = ("month_country", "month", "country", "all")


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Roll up revenue, orders, customers and average order value by month and country.

    An invoice may span months or countries, so subtotals cannot be summed from finer grains. Lines
    are pre-aggregated by invoice, so only those aggregates are expanded into the four grains.
    """
    order_keys = ["customer_id", "invoice_no"]
    group_keys = ["grain", "sale_month", "country"]
    line_amount = F.sum("line_amount").alias("line_amount")
    grains = [["sale_month", "country"], ["sale_month"], ["country"], []]
    return (
        sales.groupBy(
            *order_keys, utc_month(F.col("invoice_ts")).alias("sale_month"), "country"
        )
        .agg(line_amount)
        .groupingSets(
            [order_keys + grain for grain in grains],
            *order_keys,
            "sale_month",
            "country"
        )
        .agg(
            F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain"),
            line_amount,
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("num_orders"),
            F.count_distinct("customer_id").alias("customers"),
            spend(round_lines=False).alias("revenue"),
        )
        .withColumn(
            "avg_order_value", average_in_cents(F.col("revenue"), F.col("num_orders"))
        )
    )


def top_products_by_market(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` best sellers per country and month, ties included, with prior-month rank."""
    units = (
        filter_valid_timestamps(sales.dropna(subset=["stock_code", "quantity"]))
        .groupBy(
            "country", utc_month(F.col("invoice_ts")).alias("sale_month"), "stock_code"
        )
        .agg(F.sum("quantity").alias("units"))
    )
    window = Window.partitionBy("country", "stock_code").orderBy("sale_month")
    sold_prev_month = F.lag("sale_month").over(window) == F.add_months("sale_month", -1)
    return (
        ordered.rank_descending(
            units, ["country", "sale_month"], "units", "product_rank"
        )
        .withColumn("product_rank", F.col("product_rank").cast("int"))
        .withColumn(
            "previous_rank", F.when(sold_prev_month, F.lag("product_rank").over(window))
        )
        .where(F.col("product_rank") <= k)
    )


def product_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to products with positive revenue, by cumulative revenue share.

    A product is class A if higher-ranked products account for less than ``a_percent`` of total
    revenue, B if they account for less than ``b_percent``, and C otherwise.
    """
    products = (
        sales.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(spend(round_lines=False).alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    ranked = ordered.ordered_scan(
        products,
        by=[],
        order=[-F.col("revenue"), "stock_code"],
        place=ordered.row_number(),
        cumulative=ordered.running_sum("revenue"),
        total=ordered.group_sum("revenue"),
    )
    cumulative = F.col("cumulative")
    total = F.col("total")
    preceding_x100 = (cumulative - F.col("revenue")) * 100
    abc_class = F.when(preceding_x100 < total * a_percent, "A").when(
        preceding_x100 < total * b_percent, "B"
    )
    return ranked.select(
        "stock_code",
        "revenue",
        "place",
        (cumulative.cast("double") / total.cast("double")).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def description_word_revenue(
    sales: DataFrame, tokenizer: WordRule = ASCII_WORD_TOKENIZER
) -> DataFrame:
    """Return the sale count, product count and revenue for each word in product descriptions.

    Sales are pre-aggregated by product and description, so each pair is tokenized only once.
    """
    return (
        sales.groupBy("stock_code", "description")
        .agg(F.count("*").alias("sales"), F.sum("line_amount").alias("line_amount"))
        .withColumn("word", F.explode(F.array_distinct(tokenizer.split("description"))))
        .groupBy("word")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.count_distinct("stock_code").alias("product_count"),
            spend(round_lines=False).alias("revenue"),
        )
    )
