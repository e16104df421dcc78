"""Deduplication and upserts for versioned orders. The latest version replaces the whole order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.money import amount
from tallymill.plans import ordered
from tallymill.plans.joins import lookup_join
from tallymill.plans.scratch import materialize

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def is_version() -> Column:
    """Return whether a parsed line is an order version, i.e. has a non-null ``order_id``."""
    return F.col("order_id").isNotNull()


def version_stamp() -> Column:
    """Return the arrival-order sort key. A stored order without one sorts before every version."""
    return F.struct("batch_no", "line_id")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order. Each task deduplicates before the shuffle."""
    row_num = F.row_number().over(
        Window.partitionBy("order_id").orderBy(version_stamp().desc())
    )
    return versions.withColumn("age", row_num).where(F.col("age") == 1).drop("age")


def get_newer_versions(existing: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each order's latest version and ``origin``, if newer than all its ``existing`` rows.

    Each row of ``existing`` has an ``origin`` and a version stamp, so replayed versions are
    skipped. Only those columns and ``order_id`` are read from it.
    """
    incoming = materialize(latest_versions(versions))
    stamps = existing.select("order_id", "origin", version_stamp().alias("stamp"))
    current_stamps = (
        lookup_join(stamps, incoming.select("order_id"), ["order_id"], "left_semi")
        .groupBy("order_id")
        .agg(
            F.max("stamp").alias("stamp"),
            F.bool_or(F.col("origin") != INSERTED).alias("was_original"),
        )
    )
    return (
        incoming.join(current_stamps, "order_id", "left")
        .where(F.col("stamp").isNull() | (version_stamp() > F.col("stamp")))
        .withColumn(
            "origin", F.when(F.col("was_original"), UPDATED).otherwise(INSERTED)
        )
        .select(*existing.columns)
    )


def upsert_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``orders`` by ``order_id``. Rows with a null id are always kept.

    ``orders`` is not shuffled as long as the ids in ``updates`` fit in a broadcast.
    """
    unchanged = lookup_join(
        orders, updates.select("order_id"), ["order_id"], "left_anti"
    )
    return unchanged.unionByName(updates)


def compute_adjustments(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Return ``units_change`` and unrounded ``revenue_change`` per version and changed product.

    Each version replaces the previous one. An order's first version replaces all of its rows in
    ``orders``.
    """
    version_keys = ["line_id", "batch_no", "order_id"]
    history = materialize(
        ordered.ordered_scan(
            versions.select(*version_keys, "products"),
            by=["order_id"],
            order=["batch_no", "line_id"],
            replaced=ordered.lag_value("products"),
            nth=ordered.row_number(),
        )
    )
    first_versions = history.where(F.col("nth") == 1).select(*version_keys)
    originals = lookup_join(
        orders.select("order_id", "products"), first_versions, ["order_id"]
    )

    def explode_items(df: DataFrame, products_col: str, sign: int) -> DataFrame:
        return df.select(
            *version_keys, F.lit(sign).alias("sign"), F.inline(products_col)
        )

    def signed_sum(value: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("sign") > 0, value).otherwise(-value)))

    return (
        explode_items(history, "products", 1)
        .unionByName(explode_items(history, "replaced", -1))
        .unionByName(explode_items(originals, "products", -1))
        .where(F.col("product_id").isNotNull())
        .groupBy(*version_keys, "product_id")
        .agg(
            signed_sum(F.col("quantity")).alias("units_change"),
            signed_sum(amount(F.col("quantity"), F.col("price"))).alias(
                "revenue_change"
            ),
        )
        .where((F.col("units_change") != 0) | (F.col("revenue_change") != 0))
    )
