"""Streaming detection of loyalty tier changes from retail exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.money import AMOUNT_TYPE, CENTS_TYPE, round_to_cents
from tallymill.operators.sales import clean_sales
from tallymill.operators.segments import GOLD_TIER, Tier
from tallymill.plans.scratch import ScratchTable
from tallymill.sources.keyed import KeyedTable
from tallymill.sources.versioned import LogTable
from tallymill.streaming.runner import (
    CONTINUOUS,
    RunningStream,
    StreamOptions,
    start_foreach_batch,
    get_table_path,
)

CHANGES_SCHEMA = (
    f"customer_id bigint, batch_no int, tier_change string, total_spent {CENTS_TYPE}"
)
_TOTALS_SCHEMA = f"customer_id bigint, amount {AMOUNT_TYPE}"


def start_tier_changes(
    lines: DataFrame,
    path: str,
    options: StreamOptions = CONTINUOUS,
    tier: Tier = GOLD_TIER,
) -> RunningStream:
    """Append a row whenever an export causes a customer to gain or lose a tier.

    Exports must arrive atomically and in ascending ``batch_no`` order. A micro-batch may contain
    several exports; the tier is still evaluated after each one.
    """
    total_amount = F.sum("amount").alias("amount")

    def sum_by_customer(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(total_amount)

    spark = lines.sparkSession
    changes = LogTable(spark, get_table_path(path), CHANGES_SCHEMA)
    totals = KeyedTable(
        spark, f"{path}/totals", _TOTALS_SCHEMA, ["customer_id"], sum_by_customer
    )
    # The stored total has a null batch_no, so it sorts first, followed by one row per new export.
    customer_window = Window.partitionBy("customer_id").orderBy("batch_no")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = ScratchTable(
            batch_df.groupBy("customer_id", "batch_no").agg(total_amount)
        )
        history_df = totals.lookup(incoming.rows).unionByName(
            incoming.rows, allowMissingColumns=True
        )
        changes_df = (
            history_df.withColumn(
                "total_spent", round_to_cents(F.sum("amount").over(customer_window))
            )
            .withColumn("holds", tier.is_held(F.col("total_spent")))
            .withColumn("held", F.lag("holds", default=False).over(customer_window))
            .where(F.col("batch_no").isNotNull() & (F.col("holds") != F.col("held")))
            .withColumn(
                "tier_change", F.when(F.col("holds"), "gained").otherwise("lost")
            )
        )
        changes.write(batch_id, changes_df)
        totals.add(batch_id, incoming)

    sales_df = clean_sales(lines).selectExpr(
        "customer_id", "batch_no", "line_amount AS amount"
    )
    return start_foreach_batch(
        sales_df, process_batch, changes.read, totals, path, options
    )
