"""Segmentation by order size and loyalty tier. ``sales`` is the output of ``clean_sales``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.money import money_literal, round_to_cents
from tallymill.functions.times import utc_month
from tallymill.operators.customers import spend
from tallymill.operators.sales import is_cancellation, with_timestamp_and_amounts
from tallymill.plans.joins import lookup_join

# Order size labels in ascending order of total; the last is for orders with a null total.
ORDER_SIZES = ("Small", "Medium", "Large", "Unknown")


@dataclass(frozen=True)
class SizeLimits:
    """Upper bounds for Small orders (exclusive) and Medium orders (inclusive)."""

    small_below: float = 50
    medium_up_to: float = 200

    def __post_init__(self) -> None:
        if self.small_below > self.medium_up_to:
            raise ValueError("the limit for Small must not exceed the limit for Medium")

    def label(self, total: Column) -> Column:
        """Return the size label for an order total. Negative totals are Small; null is Unknown."""
        small, medium, large, unknown = ORDER_SIZES
        return (
            F.when(total < money_literal(self.small_below), small)
            .when(total <= money_literal(self.medium_up_to), medium)
            .when(total.isNotNull(), large)
            .otherwise(unknown)
        )


@dataclass(frozen=True)
class Tier:
    """A loyalty tier for customers whose spend is strictly greater than its threshold."""

    name: str = "Gold"
    threshold: float = 2000.0

    def is_held(self, total: Column) -> Column:
        """Return whether a total spend, rounded to cents, qualifies for the tier; false for null."""
        return F.coalesce(total > money_literal(self.threshold), F.lit(False))

    def columns(self) -> dict[str, Column]:
        """Return the tier name and threshold as literal columns."""
        return {
            "loyalty_tier": F.lit(self.name),
            "threshold": F.lit(float(self.threshold)),
        }


DEFAULT_SIZE_THRESHOLDS = SizeLimits()
GOLD_TIER = Tier()


def compute_invoice_totals(sales: DataFrame) -> DataFrame:
    """Compute ``order_amount`` per invoice and customer, rounding only after summing the lines."""
    total = spend(round_lines=False).alias("order_amount")
    return sales.groupBy("invoice_no", "customer_id").agg(total)


def order_sizes(
    invoices: DataFrame, thresholds: SizeLimits = DEFAULT_SIZE_THRESHOLDS
) -> DataFrame:
    """Add ``order_size`` to invoice totals."""
    return invoices.withColumn("order_size", thresholds.label(F.col("order_amount")))


def classify_order_sizes_by_rule(
    invoices: DataFrame, rule: Callable[[float | None], str]
) -> DataFrame:
    """Add ``order_size`` by applying ``rule`` as a Python UDF, which must handle null totals.

    Totals are serialized to Python in Arrow batches. If two thresholds are enough, use
    ``order_sizes`` to avoid that overhead.
    """
    label_udf = F.udf(rule, "string", useArrow=True)
    return invoices.withColumn(
        "order_size", label_udf(F.col("order_amount").cast("double"))
    )


def summarize_order_sizes(labeled_invoices: DataFrame) -> DataFrame:
    """Aggregate invoice and customer counts, revenue and min/max totals by ``order_size``."""
    return labeled_invoices.groupBy("order_size").agg(
        F.count("*").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("order_amount").alias("revenue"),
        F.min("order_amount").alias("smallest"),
        F.max("order_amount").alias("largest"),
    )


def loyal_customers(spend_totals: DataFrame, tier: Tier = GOLD_TIER) -> DataFrame:
    """Filter ``customer_spend`` to rows that qualify for a tier, and add its name and threshold."""
    return spend_totals.where(tier.is_held(F.col("total_spent"))).withColumns(
        tier.columns()
    )


def spend_sort_order() -> list[Column]:
    """Return the sort order for loyal customers: highest spend first, then customer id."""
    return [F.desc("total_spent"), F.asc("customer_id")]


def assign_loyalty_tiers(spend_totals: DataFrame, tier: Tier = GOLD_TIER) -> DataFrame:
    """The membership table of a tier: ``customer_id, loyalty_tier, threshold``."""
    return loyal_customers(spend_totals, tier).select("customer_id", *tier.columns())


def join_loyalty_tiers(
    df: DataFrame, tiers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to a tier membership table on ``customer_id``.

    The table grows with the customer count, so it is broadcast only if its measured size is small.
    """
    return lookup_join(df, tiers, ["customer_id"], how)


def compute_net_customer_spend(lines: DataFrame, tier: Tier = GOLD_TIER) -> DataFrame:
    """Compute spend and tier eligibility before and after cancellations from raw invoice lines."""

    def sum_amount_where(condition: Column) -> Column:
        return F.zeroifnull(
            round_to_cents(F.sum(F.when(condition, F.col("line_amount"))))
        )

    prefix = tier.name.lower()
    return (
        with_timestamp_and_amounts(lines.dropna(subset=["customer_id", "invoice_no"]))
        .groupBy("customer_id")
        .agg(
            sum_amount_where(~is_cancellation()).alias("gross_spent"),
            sum_amount_where(is_cancellation()).alias("cancelled_amount"),
        )
        .withColumn("net_spent", F.col("gross_spent") + F.col("cancelled_amount"))
        .withColumn(f"{prefix}_gross", tier.is_held(F.col("gross_spent")))
        .withColumn(f"{prefix}_net", tier.is_held(F.col("net_spent")))
    )


def compute_order_size_mix_by_tier(
    sales: DataFrame,
    thresholds: SizeLimits = DEFAULT_SIZE_THRESHOLDS,
    tier: Tier = GOLD_TIER,
) -> DataFrame:
    """Count orders of each size per month, for tier members and for all other customers.

    Invoices are pre-aggregated by customer and month, and the tier is derived with a window over
    that smaller result. This avoids a skewed join to the invoices of a high-volume customer.
    """
    order_size = thresholds.label(round_to_cents(F.col("amount")))
    counts = {
        f"{label.lower()}_orders": F.count_if(order_size == label)
        for label in ORDER_SIZES
    }
    counts["total_orders"] = F.count("*")
    lifetime_spend = round_to_cents(
        F.sum("amount").over(Window.partitionBy("customer_id"))
    )
    return (
        sales.groupBy("customer_id", "invoice_no")
        .agg(
            F.sum("line_amount").alias("amount"), F.min("invoice_ts").alias("order_ts")
        )
        .groupBy("customer_id", utc_month(F.col("order_ts")).alias("order_month"))
        .agg(
            F.sum("amount").alias("amount"),
            *(expr.alias(name) for name, expr in counts.items()),
        )
        .withColumn(
            "loyalty_tier",
            F.when(tier.is_held(lifetime_spend), tier.name).otherwise("Other"),
        )
        .groupBy("order_month", "loyalty_tier")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
