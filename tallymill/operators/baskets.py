"""Market basket analysis.

A basket is the set of products on one invoice of one customer. Baskets of all sizes are included.
"""

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.plans.cooccurrence import (
    MEMBER_BYTES_PER_TASK,
    ItemGraph,
    find_most_similar,
    find_cooccurring_pairs,
)
from tallymill.plans.evaluation import with_column_once
from tallymill.plans.graphs import connected_components, page_rank
from tallymill.plans.joins import lookup_join
from tallymill.plans.scratch import ScratchTable, materialize


def build_basket_items(sales: DataFrame) -> ScratchTable:
    """Materialize the distinct pairs of ``group`` (basket) and ``item`` (product)."""
    basket_id = F.concat_ws(" ", "customer_id", "invoice_no").alias("group")
    basket_items = sales.select(basket_id, F.col("stock_code").alias("item"))
    return ScratchTable(basket_items.where(F.col("item").isNotNull()).distinct())


def _count_baskets(basket_items: ScratchTable) -> int:
    return basket_items.rows.select("group").distinct().count()


def mine_association_rules(sales: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with confidence and lift."""
    basket_items = build_basket_items(sales)
    confidence = F.col("shared") / F.col("a_groups")
    pairs = find_cooccurring_pairs(basket_items, min_baskets)
    return pairs.select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("shared").alias("pair_baskets"),
        confidence.alias("confidence_ab"),
        (F.col("shared") / F.col("b_groups")).alias("confidence_ba"),
        (confidence / (F.col("b_groups") / _count_baskets(basket_items))).alias("lift"),
    )


def mine_frequent_itemsets(
    sales: DataFrame, min_share: float = 0.002, min_baskets: int = 15
) -> DataFrame:
    """Return all itemsets of size 2 or more whose support meets ``min_share`` and ``min_baskets``.

    Each iteration extends the itemsets by one product. A row holds an itemset and, in ``rest``, its
    candidate extensions: the products in its baskets that sort after it. Identical rows are merged
    and infrequent itemsets are pruned immediately. Arrays hold only frequent products, so their
    length is bounded by the mean basket size divided by ``min_share``.
    """
    basket_items = build_basket_items(sales)
    min_support = max(
        min_baskets, math.ceil(Decimal(str(min_share)) * _count_baskets(basket_items))
    )
    pairs = materialize(find_cooccurring_pairs(basket_items, min_support))
    results = [
        pairs.select(
            F.array("a", "b").alias("products"), F.col("shared").alias("baskets")
        )
    ]
    support = F.sum("baskets").alias("baskets")
    frontier = _pairs_with_extensions(basket_items, pairs)
    while True:
        extendable = frontier.where(F.size("rest") > 0)
        merged = materialize(extendable.groupBy("products", "rest").agg(support))
        if merged.isEmpty():
            break
        candidates = merged.select(
            "*", F.posexplode("rest").alias("index", "item")
        ).select(
            F.array_append("products", F.col("item")).alias("products"),
            F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
            "baskets",
        )
        support_counts = candidates.groupBy("products").agg(support)
        frequent = ScratchTable(support_counts.where(F.col("baskets") >= min_support))
        results.append(frequent.rows)
        frontier = lookup_join(candidates, frequent, ["products"], "left_semi")
    itemsets = reduce(DataFrame.unionByName, results)
    return itemsets.select("products", F.size("products").alias("set_size"), "baskets")


def _pairs_with_extensions(basket_items: ScratchTable, pairs: DataFrame) -> DataFrame:
    """Return each basket's frequent pairs with their candidate extensions.

    An extension is a product in the basket that sorts after both items and is frequent with each.
    """
    successors = ScratchTable(
        pairs.select(F.explode(F.array("a", "b")).alias("item"), "b")
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(F.nullif("b", "item"))).alias("later"))
    )
    itemsets = (
        lookup_join(basket_items.rows, successors, ["item"], "left_semi")
        .repartition(basket_items.task_count(MEMBER_BYTES_PER_TASK), "group")
        .groupBy("group")
        .agg(F.collect_list("item").alias("rest"))
        .select(F.slice("rest", 1, 0).alias("products"), "rest")
    )
    for _ in range(2):
        exploded = itemsets.where(F.size("rest") > 1).withColumn(
            "item", F.explode("rest")
        )
        itemsets = lookup_join(exploded, successors, ["item"], costly_facts=True)
        itemsets = with_column_once(
            itemsets, "rest", F.array_intersect("later", "rest")
        )
        itemsets = itemsets.select(
            F.array_append("products", F.col("item")).alias("products"), "rest"
        )
    return itemsets.withColumn("baskets", F.lit(1))


def product_families(
    sales: DataFrame, min_baskets: int = 5, min_similarity: float = 0.25
) -> DataFrame:
    """Group products into connected components, each labelled with its lowest stock code.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets and their
    Jaccard similarity is at least ``min_similarity``. An isolated product forms its own family.
    """
    basket_items = build_basket_items(sales)
    edges = find_cooccurring_pairs(basket_items, min_baskets, min_similarity)
    products = basket_items.rows.select(F.col("item").alias("node")).distinct()
    return products.join(connected_components(edges), "node", "left").select(
        F.col("node").alias("stock_code"),
        F.coalesce("component", "node").alias("family"),
        F.coalesce("size", F.lit(1)).alias("family_size"),
    )


def product_centrality(sales: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each product's neighbour count and PageRank, weighting edges by shared baskets."""
    graph = ItemGraph(build_basket_items(sales))
    products = graph.neighbour_counts()
    ranked = products.join(page_rank(graph.items.rows, graph.spread, damping), "id")
    return ranked.select(F.col("item").alias("stock_code"), "neighbours", "score")


def similar_products(items: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most similar products for each shop product, by buyer overlap.

    ``items`` is the output of ``flatten_orders``. Buyers are identified by customer name, and only
    rows with a positive quantity count as purchases.
    """
    purchases = items.where(F.col("quantity") > 0).select("customer_name", "product_id")
    buyer_items = ScratchTable(purchases.dropna().distinct().toDF("group", "item"))
    similar = find_most_similar(buyer_items, k)
    return similar.toDF(
        "product_id", "place", "similar_id", "shared_buyers", "similarity"
    )
