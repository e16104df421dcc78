"""Chronological purchase sequences per customer. ``sales`` is the output of ``clean_sales``.

All sequences use ``ordered_scan``, so no single task has to sort all lines of a skewed customer key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.times import INVOICE_TIME_FORMAT, epoch_day, days_between
from tallymill.operators.customers import spend
from tallymill.operators.sales import (
    filter_valid_timestamps,
    is_cancellation,
    is_valid_sale,
    with_timestamp_and_amounts,
)
from tallymill.plans import ordered
from tallymill.plans.joins import lookup_join
from tallymill.plans.scratch import ScratchTable
from tallymill.sources.schemas import quoted

# Sort order for a customer's lines. Columns after the timestamp are deterministic tie-breakers.
LINE_ORDER = (
    "invoice_ts",
    "invoice_no",
    "stock_code",
    "quantity",
    "unit_price",
    "description",
    "country",
    "invoice_date",
)


def _days_since(start_col: str, end_col: str) -> Column:
    return F.zeroifnull(days_between(F.col(start_col), F.col(end_col)))


def _with_order_numbers(
    sales: DataFrame | ScratchTable, **extra_measures: ordered.WindowMeasure
) -> DataFrame:
    numbered = ordered.ordered_scan(
        sales,
        by=["customer_id"],
        order=LINE_ORDER,
        last_order=ordered.lag_value("invoice_ts"),
        **extra_measures,
        order_number=ordered.dense_rank(),
    )
    return numbered.select(
        *map(
            quoted, numbered.drop("last_order", *extra_measures, "order_number").columns
        ),
        F.col("order_number").cast("int"),
        "last_order",
        _days_since("last_order", "invoice_ts").alias("days_since_last_order"),
        *extra_measures,
    )


def with_order_sequence(sales: DataFrame | ScratchTable) -> DataFrame:
    """Add ``order_number``, ``last_order`` and ``days_since_last_order`` to every line.

    ``order_number`` is the dense rank of a customer's timestamps, so invoices in the same minute
    share it. ``last_order`` is the previous line's timestamp, so only an order's first line shows
    the days since the previous order. Its other lines, and a customer's first line, show 0.
    """
    return _with_order_numbers(sales)


def get_first_last_product(sales: DataFrame) -> DataFrame:
    """Return the products on each customer's first and last invoice lines."""
    sort_key = F.struct(*LINE_ORDER[: LINE_ORDER.index("stock_code") + 1])
    return sales.groupBy("customer_id").agg(
        F.min(sort_key)["stock_code"].alias("first_product"),
        F.max(sort_key)["stock_code"].alias("last_product"),
    )


def build_purchase_history(sales: DataFrame | ScratchTable) -> DataFrame:
    """Add the ``with_order_sequence`` columns and the customer's first and last product."""
    return _with_order_numbers(
        sales,
        first_product=ordered.first("stock_code"),
        last_product=ordered.last("stock_code"),
    )


def build_invoice_sequence(sales: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Return each invoice's sequence number, days since the last order, running and rolling spend.

    Rolling spend covers ``lookback_days`` calendar days, up to and including the invoice's entire
    day. It is computed over one row per customer and day.
    """
    invoices = ScratchTable(
        filter_valid_timestamps(sales)
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min("invoice_ts").alias("order_ts"),
            F.zeroifnull(spend(round_lines=False)).alias("order_amount"),
        )
        .withColumn("day", epoch_day(F.col("order_ts")))
    )
    rolling_window = (
        Window.partitionBy("customer_id")
        .orderBy("day")
        .rangeBetween(1 - lookback_days, 0)
    )
    rolling_spend = (
        invoices.rows.groupBy("customer_id", "day")
        .agg(F.sum("order_amount").alias("spent"))
        .select(
            "customer_id",
            "day",
            F.sum("spent").over(rolling_window).alias("recent_spend"),
        )
    )
    numbered = ordered.ordered_scan(
        invoices,
        by=["customer_id"],
        order=["order_ts", "invoice_no"],
        order_number=ordered.row_number(),
        last_order=ordered.lag_value("order_ts"),
        running_spend=ordered.running_sum("order_amount"),
    )
    return lookup_join(
        numbered, rolling_spend, ["customer_id", "day"], costly_facts=True
    ).select(
        "customer_id",
        "invoice_no",
        "order_ts",
        "order_amount",
        F.col("order_number").cast("int"),
        _days_since("last_order", "order_ts").alias("days_since_last_order"),
        "running_spend",
        F.col("recent_spend").alias(f"spend_{lookback_days}_days"),
    )


def match_cancellations(
    lines: DataFrame, time_format: str = INVOICE_TIME_FORMAT
) -> DataFrame:
    """Match each cancellation to the customer's latest purchase of the product at or before it.

    This as-of join unions purchases and cancellations into one sequence per customer and product,
    then takes the last preceding purchase for each cancellation. This avoids a many-to-many join.
    """
    join_keys = ["customer_id", "stock_code"]
    parsed_lines = with_timestamp_and_amounts(lines, time_format)
    cancellations = parsed_lines.where(is_cancellation()).select(
        *join_keys, "invoice_ts", "invoice_no", "quantity"
    )
    positive_sales = parsed_lines.where(is_valid_sale() & (F.col("quantity") > 0))
    purchases = filter_valid_timestamps(
        lookup_join(
            positive_sales,
            cancellations.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
    ).select(
        *join_keys, "invoice_ts", F.struct("invoice_ts", "invoice_no").alias("purchase")
    )

    is_cancellation_row = F.col("purchase").isNull()
    return (
        ordered.ordered_scan(
            cancellations.unionByName(purchases, allowMissingColumns=True),
            by=join_keys,
            order=["invoice_ts", is_cancellation_row],
            match=ordered.preceding_max("purchase"),
        )
        .where(is_cancellation_row)
        .select(
            "invoice_no",
            *join_keys,
            "quantity",
            F.col("invoice_ts").alias("cancel_ts"),
            F.col("match.invoice_no").alias("sale_invoice_no"),
            F.col("match.invoice_ts").alias("sale_ts"),
            days_between(F.col("match.invoice_ts"), F.col("invoice_ts")).alias(
                "days_between"
            ),
        )
    )
