"""An incrementally maintained product summary over orders and their later corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import AMOUNT_TYPE, amount, round_to_cents
from tallymill.operators.order_versions import (
    is_version,
    latest_versions,
    version_stamp,
)
from tallymill.plans.scratch import ScratchTable
from tallymill.sources.keyed import KeyedTable
from tallymill.sources.parsing import parse_order_lines
from tallymill.sources.schemas import PRODUCTS_TYPE
from tallymill.streaming.runner import (
    CONTINUOUS,
    RunningStream,
    StreamOptions,
    start_foreach_batch,
    get_table_path,
)

_VERSIONS_SCHEMA = (
    f"order_id string, batch_no int, line_id bigint, products {PRODUCTS_TYPE}"
)
# Each sum is stored with its count of non-null terms, so it reads as null once all are retracted.
_TOTALS_SCHEMA = (
    "product_id string, orders bigint, units bigint, unit_terms bigint, "
    f"revenue {AMOUNT_TYPE}, revenue_terms bigint"
)


def start_product_summary(
    lines: DataFrame, path: str, options: StreamOptions = CONTINUOUS
) -> RunningStream:
    """Maintain units, order count and revenue per product from raw order lines.

    ``lines`` must include ``batch_no`` and ``line_id``. Only an order's latest version counts. Each
    micro-batch looks up the stored versions of just the affected orders, retracts their
    contributions and adds those of the new versions.
    """
    spark = lines.sparkSession
    orders = KeyedTable(
        spark, f"{path}/versions", _VERSIONS_SCHEMA, ["order_id"], latest_versions
    )
    totals = KeyedTable(
        spark, get_table_path(path), _TOTALS_SCHEMA, ["product_id"], _add_up
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = ScratchTable(latest_versions(batch_df))
        existing_df = orders.lookup(incoming.rows, before=batch_id)
        orders.add(batch_id, incoming)
        totals.add(
            batch_id,
            _compute_product_deltas(_build_signed_versions(existing_df, incoming.rows)),
        )

    def read_summary() -> DataFrame:
        products_with_orders_df = totals.read().where(F.col("orders") > 0)
        return products_with_orders_df.select(
            "product_id",
            F.when(F.col("unit_terms") > 0, F.col("units")).alias("total_quantity"),
            F.col("orders").alias("num_orders"),
            F.when(F.col("revenue_terms") > 0, round_to_cents(F.col("revenue"))).alias(
                "total_revenue"
            ),
        )

    versions_df = (
        parse_order_lines(lines).where(is_version()).select(*orders.schema.names)
    )
    return start_foreach_batch(
        versions_df, process_batch, read_summary, totals, path, options
    )


def _build_signed_versions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return new order versions with ``sign`` 1 and the versions they supersede with -1."""

    def signed_struct(sign: int, products_col: str) -> Column:
        return F.struct(
            F.lit(sign).alias("sign"), F.col(products_col).alias("products")
        )

    previous_df = existing_df.select(
        "order_id", version_stamp().alias("held"), F.col("products").alias("old")
    )
    return (
        incoming_df.join(previous_df, "order_id", "left")
        .where(F.col("held").isNull() | (version_stamp() > F.col("held")))
        .select(
            "order_id",
            F.inline(F.array(signed_struct(1, "products"), signed_struct(-1, "old"))),
        )
    )


def _compute_product_deltas(signed_versions_df: DataFrame) -> DataFrame:
    """Compute each order version's signed contribution to the totals of its products."""
    sign = F.col("sign")
    revenue = amount(F.col("quantity"), F.col("price"))
    return (
        signed_versions_df.select("order_id", "sign", F.inline("products"))
        .where(F.col("product_id").isNotNull())
        .groupBy("order_id", "sign", "product_id")
        .agg(
            sign.cast("bigint").alias("orders"),
            (sign * F.sum("quantity")).alias("units"),
            (sign * F.count("quantity")).alias("unit_terms"),
            (sign * F.sum(revenue)).alias("revenue"),
            (sign * F.count(revenue)).alias("revenue_terms"),
        )
    )


def _add_up(figures: DataFrame) -> DataFrame:
    return figures.groupBy("product_id").sum().toDF(*figures.columns)
