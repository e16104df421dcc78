"""Product recommendations from a matrix factorisation of who bought what."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.models.factorisation import factorise
from tallymill.plans import ordered
from tallymill.plans.joins import lookup_join
from tallymill.plans.kernels import score_top_k_items
from tallymill.plans.scratch import ScratchTable, materialize

ITEMS_PER_BLOCK = 8192
_USERS_PER_TILE = 4096

log = logging.getLogger(__name__)


def recommend_products(
    sales: DataFrame, k: int = 10, rank: int = 16, passes: int = 6, seed: int = 0
) -> DataFrame:
    """For each customer, the ``k`` best-scoring products of ``sales`` that they have not bought."""
    with_product = sales.where(F.col("stock_code").isNotNull())
    bought = materialize(with_product.groupBy("customer_id", "stock_code").count())
    if bought.isEmpty():
        return bought.selectExpr(
            "customer_id", "0 AS place", "stock_code", "0D AS score"
        )

    users, items, seen = factorise(
        bought, rank=rank, regParam=0.3, maxIter=passes, seed=seed
    )
    best = top_k_unseen_items(users.rows, items.rows, seen, k)
    best = lookup_join(
        best, items.select(F.col("id").alias("item"), "stock_code"), ["item"]
    )
    best = lookup_join(
        best, users.select(F.col("id").alias("user"), "customer_id"), ["user"]
    )
    return best.select("customer_id", "place", "stock_code", "score")


def _feature_norm() -> Column:
    return F.sqrt(
        F.aggregate("features", F.lit(0.0), lambda total, part: total + F.pow(part, 2))
    )


def top_k_unseen_items(
    user_factors: DataFrame,
    item_factors: DataFrame,
    seen: DataFrame,
    k: int,
    block_size: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """``user, item, score, place``: each user's exact ``k`` best items that are not in ``seen``.

    Items are cut into blocks by falling length of their factors. Everybody scores the first block.
    A score cannot exceed the product of the two lengths, so each user then meets only the further
    blocks that could beat their list. The long tail of rare items is seldom scored at all.
    """
    by_length = [-F.col("length"), "id"]
    items = item_factors.select("id", "features", _feature_norm().alias("length"))
    items = ordered.ordered_scan(items, [], by_length, nth=ordered.row_number())
    items = ScratchTable(
        items.withColumn("block", ((F.col("nth") - 1) / block_size).cast("int"))
    )
    excluded = (
        lookup_join(seen, items.select(F.col("id").alias("item"), "block"), ["item"])
        .groupBy(F.col("user").alias("id"), "block")
        .agg(F.collect_list("item").alias("excluded"))
    )

    def ranked(scored: DataFrame) -> DataFrame:
        place = F.row_number().over(
            Window.partitionBy("user").orderBy(F.desc("score"), "item")
        )
        return materialize(scored.withColumn("place", place).where(F.col("place") <= k))

    users = user_factors.select("id", "features")
    best = ranked(
        _score_item_blocks(users.withColumn("block", F.lit(0)), items.rows, excluded, k)
    )
    # One number for each further block.
    tail = items.rows.where(F.col("block") > 0).groupBy("block").agg(F.max("length"))
    if not (longest := [length for _, length in sorted(tail.collect())]):
        return best

    def can_improve(length: Column) -> Column:
        return F.coalesce(F.col("length") * length >= F.col("score"), F.lit(True))

    to_beat = best.where(F.col("place") == k).select(F.col("user").alias("id"), "score")
    visits = ScratchTable(
        users.join(to_beat, "id", "left")
        .withColumn("length", _feature_norm())
        .select("id", "features", F.posexplode(F.filter(F.lit(longest), can_improve)))
        .select("id", "features", (F.col("pos") + 1).alias("block"))
    )
    log.info(
        "%d visits of users to the %d further blocks",
        visits.extent().rows,
        len(longest),
    )
    return ranked(
        _score_item_blocks(visits.rows, items.rows, excluded, k).unionByName(
            best.drop("place")
        )
    )


def _score_item_blocks(
    visits: DataFrame, items: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Each visit's best items of its ``block``. A block is copied to as many tiles as it needs."""
    needed = F.ceil(F.count("*") / _USERS_PER_TILE).alias("tiles")
    tiles = ScratchTable(visits.groupBy("block").agg(needed))
    users = lookup_join(visits, tiles, ["block"]).join(
        excluded, ["id", "block"], "left"
    )
    users = users.withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
    copies = lookup_join(items, tiles, ["block"])
    copies = copies.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    left, right = (
        side.drop("tiles").groupBy("block", "tile") for side in (users, copies)
    )
    return left.cogroup(right).applyInArrow(
        lambda some, block: score_top_k_items(k, some, block),
        "user int, item int, score double",
    )
