"""Customer-level metrics. ``sales`` is the output of ``clean_sales``.

To mitigate skew, rows are pre-aggregated by customer and invoice, or by customer and product,
before aggregating by customer. Even a customer with a third of all lines is spread over all tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.money import average_in_cents, round_to_cents
from tallymill.functions.times import days_between, utc_month
from tallymill.operators.sales import filter_valid_timestamps
from tallymill.plans import ordered
from tallymill.plans.joins import lookup_join
from tallymill.plans.scratch import ScratchTable, materialize


def customer_order_counts(sales: DataFrame) -> DataFrame:
    """Count distinct invoices per customer."""
    return sales.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("num_orders")
    )


def spend(round_lines: bool) -> Column:
    """Sum spend, rounded to cents. Per-line and total rounding can differ for sub-cent prices."""
    return round_to_cents(F.sum("total_amount" if round_lines else "line_amount"))


def customer_spend(sales: DataFrame, round_lines: bool = True) -> DataFrame:
    """Return each customer's ``total_spent``, rounding either every line or only the sum."""
    return sales.groupBy("customer_id").agg(spend(round_lines).alias("total_spent"))


def avg_order_value(sales: DataFrame) -> DataFrame:
    """Return each customer's order count, total spend (rounded by line) and average order value."""
    return (
        sales.groupBy("customer_id", "invoice_no")
        .agg(F.sum("total_amount").alias("total_amount"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("num_orders"),
            spend(round_lines=True).alias("total_spent"),
        )
        .withColumn(
            "avg_order_value",
            average_in_cents(F.col("total_spent"), F.col("num_orders")),
        )
    )


def customer_product_quantities(sales: DataFrame) -> DataFrame:
    """Sum the units purchased per customer and product as ``num_purchase``."""
    return sales.groupBy("customer_id", "stock_code").agg(
        F.sum("quantity").alias("num_purchase")
    )


def top_products(sales: DataFrame) -> DataFrame:
    """Return each customer's most purchased products by units, including all ties."""
    quantities = materialize(customer_product_quantities(sales))
    max_quantities = quantities.groupBy("customer_id").agg(
        F.max("num_purchase").alias("most")
    )
    joined = lookup_join(quantities, max_quantities, ["customer_id"])
    return joined.where(F.col("num_purchase") == F.col("most")).drop("most")


def customer_profile(sales: DataFrame) -> DataFrame:
    """Return order count, spend, average order value and most purchased product per customer.

    A customer has one row per tied top product, or a single row with a null product if all their
    quantities are null. The totals repeat on tied rows and must not be summed.
    """
    # Aggregate by invoice and by product in one scan. Only invoice rows have a non-null invoice_no.
    is_invoice = F.col("invoice_no").isNotNull()
    grains = [["customer_id", "invoice_no"], ["customer_id", "stock_code"]]
    subtotals = materialize(
        sales.groupingSets(grains, "customer_id", "invoice_no", "stock_code").agg(
            F.when(is_invoice, F.sum("total_amount")).alias("total_amount"),
            F.when(~is_invoice, F.sum("quantity")).alias("units"),
        )
    )
    totals = ScratchTable(
        subtotals.groupBy("customer_id").agg(
            F.count("invoice_no").alias("num_orders"),
            spend(round_lines=True).alias("total_spent"),
            F.max("units").alias("most"),
        )
    )
    max_units = F.col("most")
    products = subtotals.where(~is_invoice).select("customer_id", "stock_code", "units")
    return (
        lookup_join(products, totals, ["customer_id"])
        .where(F.col("units") == max_units)
        .unionByName(totals.rows.where(max_units.isNull()), allowMissingColumns=True)
        .select(
            "customer_id",
            "num_orders",
            F.col("stock_code").alias("top_product"),
            max_units.alias("most_purchased_item_count"),
            "total_spent",
            average_in_cents(F.col("total_spent"), F.col("num_orders")).alias(
                "avg_order_value"
            ),
        )
    )


def spend_ranking(sales: DataFrame) -> DataFrame:
    """Rank all customers by spend, reporting both rounding methods and their difference."""
    rounded_total = F.col("spent_rounded_once")
    totals = (
        sales.groupBy("customer_id")
        .agg(
            spend(round_lines=True).alias("spent_rounded_lines"),
            spend(round_lines=False).alias("spent_rounded_once"),
        )
        .withColumn("difference", F.col("spent_rounded_lines") - rounded_total)
    )
    return ordered.rank_descending(totals, [], "spent_rounded_once", "spend_rank")


def ranked_product_quantities(sales: DataFrame) -> DataFrame:
    """Return units and orders per customer and product, ranked by units within each customer."""
    quantities = sales.groupBy("customer_id", "stock_code").agg(
        F.sum("quantity").alias("num_purchase"),
        F.count_distinct("invoice_no").alias("num_orders"),
    )
    ranked = ordered.rank_descending(
        quantities, ["customer_id"], "num_purchase", "product_rank"
    )
    return ranked.withColumn("product_rank", F.col("product_rank").cast("int"))


def recency_frequency_spend(sales: DataFrame) -> DataFrame:
    """Return each customer's recency, order count and spend (0 if null).

    Recency is the number of days from the customer's last sale to the latest sale in the dataset.
    """
    customers = materialize(
        filter_valid_timestamps(sales)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_ts").alias("last_ts"),
            F.count_distinct("invoice_no").alias("num_orders"),
            F.zeroifnull(spend(round_lines=False)).alias("total_spent"),
        )
    )
    latest_ts = customers.agg(F.max("last_ts")).scalar()
    recency = days_between(F.col("last_ts"), latest_ts).alias("recency_days")
    return customers.select("customer_id", recency, "num_orders", "total_spent")


def rfm_scores(sales: DataFrame, levels: int = 5) -> DataFrame:
    """Score customers from 1 to ``levels`` on recency, order count and spend.

    A score is ``1 + floor(levels * p)``, where ``p`` is the fraction of customers with a strictly
    worse value, so ties get the same score. The few exact score thresholds are collected first and
    then applied as literals, which avoids a join.
    """
    customers = recency_frequency_spend(sales)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("num_orders"),
        "spend_score": F.col("total_spent"),
    }
    histogram = (
        customers.withColumns(metrics)
        .unpivot([], list(metrics), "score_name", "merit")
        .groupBy("score_name", "merit")
        .agg(F.count("*").alias("customers"))
    )
    thresholds = (
        ordered.ordered_scan(
            histogram,
            by=["score_name"],
            order=["merit"],
            not_better=ordered.running_sum("customers"),
            everyone=ordered.group_sum("customers"),
        )
        .groupBy(
            "score_name", F.expr(f"{levels} * (not_better - customers) div everyone")
        )
        .agg(F.min("merit"))
        .collect()
    )

    def score_metric(name: str) -> Column:
        scores = [
            F.when(metrics[name] >= threshold, bucket + 1)
            for metric, bucket, threshold in thresholds
            if metric == name
        ]
        return F.array_max(F.array(F.lit(1), *scores))

    return customers.withColumns({name: score_metric(name) for name in metrics})


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts defined by first purchase month.

    Window partitions hold one row per month for a customer or cohort, regardless of sales volume.
    """
    cohort_size = F.min_by("active_customers", "months_since").over(
        Window.partitionBy("cohort_month")
    )
    return (
        filter_valid_timestamps(sales)
        .groupBy("customer_id", utc_month(F.col("invoice_ts")).alias("month"))
        .agg(F.sum("line_amount").alias("line_amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count("*").alias("active_customers"),
            spend(round_lines=False).alias("revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )
