"""Exact item co-occurrence counts from a materialized table of distinct ``group, item`` rows.

A self-join would emit a row for every pair in every group. Instead, the counts are computed as the
Gram matrix of the sparse group-by-item matrix, multiplied within tasks from bounded item lists.
Each operation prunes most pairs, either before generating them or before the shuffle, without
affecting the result. No group is truncated or dropped.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.plans import kernels
from tallymill.plans.joins import lookup_join
from tallymill.plans.limits import BLOCK_PAIRS, BROADCAST_ROWS, CHUNK_ITEMS
from tallymill.plans.ordered import ordered_scan, row_number
from tallymill.plans.scratch import ScratchTable, materialize

MEMBER_BYTES_PER_TASK = 128 * 1024

# Prefix filtering only pays off for groups larger than this fraction of a chunk. The number of
# groups skipped per item is capped.
_LARGE_GROUP_FRACTION = 1 / 16
_MAX_SKIPPED_GROUPS = 256


def jaccard() -> Column:
    """Return a pair's Jaccard similarity: groups with both items divided by groups with either."""
    return F.col("shared") / (F.col("a_groups") + F.col("b_groups") - F.col("shared"))


def find_cooccurring_pairs(
    table: ScratchTable, min_shared: int, min_similarity: float = 0.0
) -> DataFrame:
    """Return ``a, b, shared, a_groups, b_groups`` for pairs ``a < b`` that meet both thresholds.

    Uses prefix filtering: if an item must share n groups with another, at least one is outside its
    n - 1 largest. Each item's largest groups are therefore skipped in the matrix product and looked
    up only for candidate pairs that could still reach the thresholds. Items with very different
    frequencies cannot be similar, so those pairs are pruned before the shuffle.
    """
    items = ScratchTable(_item_counts(table.rows).where(F.col("weight") >= min_shared))
    is_large = F.col("size") > _LARGE_GROUP_FRACTION * CHUNK_ITEMS.of(
        table.rows.sparkSession
    )
    large_groups = ScratchTable(_group_sizes(table.rows).where(is_large))
    members = lookup_join(
        lookup_join(table.rows, items, ["item"]), large_groups, ["group"], "left"
    )

    required_overlap = F.greatest(
        F.lit(min_shared), F.floor(min_similarity * F.col("weight"))
    )
    size_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "group")
    )
    skipped_groups = ScratchTable(
        members.where(is_large)
        .withColumn("place", size_rank)
        .where(
            (F.col("place") <= _MAX_SKIPPED_GROUPS)
            & (F.col("place") < required_overlap)
        )
        .groupBy("item")
        .agg(F.collect_list("group").alias("left_out"))
    )
    prefix_members = lookup_join(members, skipped_groups, ["item"], "left")
    is_skipped = F.when(is_large, F.array_contains("left_out", F.col("group")))
    prefix_members = prefix_members.where(~F.coalesce(is_skipped, F.lit(False)))
    num_tasks = table.task_count(MEMBER_BYTES_PER_TASK)
    tiles = _build_self_join_tiles(
        _build_group_chunks(
            prefix_members, F.struct("item", "weight"), F.col("item"), num_tasks
        ),
        num_tasks,
    )
    gram = partial(kernels.sparse_gram, ordered=True, min_ratio=min_similarity)
    pairs = _sum_pair_counts(tiles.mapInArrow(gram, _pair_schema(prefix_members)))

    def meets_thresholds(overlap: Column) -> Column:
        union_size = F.col("a_groups") + F.col("b_groups") - overlap
        return (overlap >= min_shared) & (overlap / union_size >= min_similarity)

    if skipped_groups.extent().rows:
        pairs = _add_skipped_group_counts(
            pairs, skipped_groups, members.where(is_large), meets_thresholds
        )
    return pairs.where(meets_thresholds(F.col("shared"))).select(
        "a", "b", "shared", "a_groups", "b_groups"
    )


def _add_skipped_group_counts(
    pairs: DataFrame,
    skipped_groups: ScratchTable,
    large_group_members: DataFrame,
    meets_thresholds: Callable[[Column], Column],
) -> DataFrame:
    """Add to each pair's count the shared groups that were skipped for either item.

    Pairs that cannot meet the thresholds even if every skipped group is shared are pruned first.
    """
    skipped_counts = ScratchTable(
        skipped_groups.rows.select("item", F.size("left_out").alias("out"))
    )
    for side in "ab":
        side_lookup = skipped_counts.select(
            F.col("item").alias(side), F.col("out").alias(f"{side}_out")
        )
        pairs = lookup_join(pairs, side_lookup, [side], "left", costly_facts=True)
    upper_bound = F.col("shared") + F.zeroifnull("a_out") + F.zeroifnull("b_out")
    pairs = pairs.where(
        meets_thresholds(F.least(upper_bound, "a_groups", "b_groups"))
    ).drop("a_out", "b_out")

    for side in "ab":
        side_lookup = skipped_groups.select(
            F.col("item").alias(side), F.col("left_out").alias(f"{side}_out")
        )
        pairs = lookup_join(pairs, side_lookup, [side], "left", costly_facts=True)
    skipped_union = F.array_union(
        *(F.coalesce(f"{side}_out", F.array()) for side in "ab")
    )
    pairs = pairs.withColumn("missed", skipped_union).drop("a_out", "b_out")
    upper_bound = F.col("shared") + F.size("missed")
    pairs = materialize(
        pairs.where(meets_thresholds(F.least(upper_bound, "a_groups", "b_groups")))
    )

    memberships = ScratchTable(large_group_members.select("group", "item"))
    matches = pairs.withColumns({"group": F.explode("missed"), "shared": F.lit(1)})
    for side in "ab":
        side_members = memberships.select("group", F.col("item").alias(side))
        matches = lookup_join(matches, side_members, ["group", side], "left_semi")
    return _sum_pair_counts(pairs.unionByName(matches.drop("group")))


def find_most_similar(table: ScratchTable, k: int) -> DataFrame:
    """Return each item's top ``k`` neighbours by Jaccard as ``a, place, b, shared, similarity``.

    Among items with identical group sets, only the first ``k + 1`` can appear in any top ``k``.
    The rest are excluded from the matrix product and assigned the first ``k`` as neighbours.
    """
    signatures = materialize(_group_set_signatures(table.rows))
    signature_rank = F.row_number().over(Window.partitionBy("twins").orderBy("item"))
    candidates = ScratchTable(
        signatures.withColumn("nth", signature_rank).where(F.col("nth") <= k + 1)
    )
    members = lookup_join(table.rows, candidates.select("item", "weight"), ["item"])
    similarity_window = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    ranked = (
        _reduce_item_overlaps(table, members, partial(kernels.best_partners, k))
        .withColumn("similarity", jaccard())
        .withColumn("place", F.row_number().over(similarity_window))
        .where(F.col("place") <= k)
        .select("a", "place", "b", "shared", "similarity")
    )

    candidate_lists = candidates.rows.groupBy("twins").agg(
        F.sort_array(F.collect_list("item")).alias("best")
    )
    duplicate_matches = (
        lookup_join(signatures, candidate_lists.where(F.size("best") > k), ["twins"])
        .where(F.col("item") > F.array_max("best"))
        .select("item", "weight", F.posexplode(F.slice("best", 1, k)))
    )
    return ranked.union(
        duplicate_matches.select("item", F.col("pos") + 1, "col", "weight", F.lit(1.0))
    )


class ItemGraph:
    """Item co-occurrence graph, with edges weighted by the number of shared groups.

    Edges are never materialized. ``items`` maps each ``item`` to a zero-based ``id``, and groups
    are shuffled once into materialized ID lists. Items with identical group sets share one
    representative, the ``leader``. Representatives get the lowest IDs, by descending frequency.
    """

    def __init__(self, table: ScratchTable):
        signatures = materialize(_group_set_signatures(table.rows))
        representatives = ScratchTable(
            signatures.groupBy("twins").agg(F.min("item").alias("leader"))
        )
        is_duplicate = F.col("item") != F.col("leader")
        negated_weight = -F.col("weight")
        items = lookup_join(signatures, representatives, ["twins"])
        items = items.select(
            "item",
            "leader",
            is_duplicate.alias("follows"),
            negated_weight.alias("rarity"),
        )
        items = ordered_scan(
            items, [], ["follows", "rarity", "leader"], id=row_number()
        )
        item_id = (F.col("id") - 1).cast("int").alias("id")
        self.items = ScratchTable(items.select("item", "leader", item_id))
        self._leader_count = representatives.extent().rows
        self._tasks = table.task_count(MEMBER_BYTES_PER_TASK)

        spark = table.rows.sparkSession
        multi_chunk_groups = _group_sizes(table.rows).where(
            F.col("size") > CHUNK_ITEMS.of(spark)
        )
        members = lookup_join(table.rows, multi_chunk_groups, ["group"], "left")
        members = lookup_join(members, self.items.select("item", "id"), ["item"])
        word_index = F.shiftright("id", kernels.WORD_SHIFT)
        self._lists = _build_group_chunks(members, F.col("id"), word_index, self._tasks)

        self._sent_ids = min(self.items.extent().rows, BROADCAST_ROWS.of(spark))
        is_local = (F.col("chunks") == 1) & (F.array_max("items") < self._sent_ids)
        self._local_lists = self._lists.where(is_local).select("items")
        non_local_members = self._lists.where(~is_local).select(
            "group", F.explode("items").alias("id")
        )
        self._other_members = ScratchTable(non_local_members)

    def neighbour_counts(self) -> DataFrame:
        """Return ``item, id, neighbours``, counting the other items that share a group with each.

        Each task records the representatives' neighbours in sparse bitmaps for its own groups.
        """
        build_bitmaps = partial(kernels.mark_partners, below=self._leader_count)
        tiles = _build_self_join_tiles(self._lists, self._tasks)
        degrees = (
            tiles.mapInArrow(build_bitmaps, "id int, word int, bits bigint")
            .groupBy("id", "word")
            .agg(F.bit_count(F.bit_or("bits")).alias("reached"))
            .groupBy("id")
            .agg((F.sum("reached") - 1).alias("neighbours"))
        )
        counts = degrees.join(self.items.rows, "id").select("leader", "neighbours")
        return lookup_join(self.items.rows, counts, ["leader"]).drop("leader")

    def spread(self, vector: ScratchTable, value: Column) -> DataFrame:
        """Propagate values like ``propagate_through_groups``, but sum most groups map-side.

        Values for the lowest item IDs are sent to every task, up to the broadcast row limit. Only
        groups that contain a higher ID or span multiple chunks need a join.
        """
        broadcast_values = vector.rows.where(F.col("id") < self._sent_ids).select(
            "id", value.alias("value")
        )
        propagate = partial(kernels.spread_in_lists, vector=broadcast_values.toArrow())
        contributions = self._local_lists.mapInArrow(
            propagate, "id int, received double"
        )
        if self._other_members.extent().rows:
            return contributions.union(
                propagate_through_groups(self._other_members.rows, vector, value)
            )
        return contributions


def propagate_through_groups(
    members: DataFrame, vector: ScratchTable, value: Column
) -> DataFrame:
    """Propagate each item's ``value`` to every other item, once per shared group.

    An item receives each group's total minus its own value, so the cost is linear in ``members``
    (``group, id``). Returns ``id, received`` rows, which the caller must sum by ``id``.
    """
    member_values = lookup_join(
        members, vector.select("id", value.alias("value")), ["id"]
    )
    totals = member_values.groupBy("group").agg(F.sum("value").alias("total"))
    neighbour_sum = (F.col("total") - F.col("value")).alias("received")
    return lookup_join(member_values, totals, ["group"], costly_facts=True).select(
        "id", neighbour_sum
    )


def _item_counts(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    return members.groupBy("item").agg(F.count("*").alias("weight"), *extra_aggs)


def _group_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("group").agg(F.count("*").alias("size"))


def _group_set_signatures(members: DataFrame) -> DataFrame:
    """Return each item's group count (``weight``) and 128-bit group set hash (``twins``)."""
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "group")).alias(half)
        for half in ("high", "low")
    ]
    return _item_counts(members, F.struct(*hash_halves).alias("twins"))


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b", "a_groups", "b_groups").agg(
        F.sum("shared").alias("shared")
    )


def _pair_schema(members: DataFrame) -> str:
    item_type = members.schema["item"].dataType.simpleString()
    return (
        f"a {item_type}, b {item_type}, a_groups bigint, b_groups bigint, shared bigint"
    )


def _chunk_count(members: DataFrame) -> Column:
    return F.coalesce(
        F.ceil(F.col("size") / CHUNK_ITEMS.of(members.sparkSession)), F.lit(1)
    )


def _build_group_chunks(
    members: DataFrame, item_expr: Column, chunk_key: Column, num_tasks: int
) -> DataFrame:
    """Split groups into chunks by hash and materialize them as ``group, chunks, chunk, items``.

    The input ``size`` column may be null for small groups.
    """
    num_chunks = _chunk_count(members)
    return materialize(
        members.withColumns(
            {"chunks": num_chunks, "chunk": F.pmod(F.xxhash64(chunk_key), num_chunks)}
        )
        .repartition(num_tasks, "group", "chunk")
        .groupBy("group", "chunks", "chunk")
        .agg(F.collect_list(item_expr).alias("items"))
    )


def _build_self_join_tiles(group_chunks: DataFrame, num_tasks: int) -> DataFrame:
    """Cross join each group's chunks as ``left, right``. Single-chunk groups are not shuffled."""
    left = F.col("items").alias("left")
    right = F.col("items").alias("right")
    multi_chunk_groups = group_chunks.where(F.col("chunks") > 1)
    chunk_ids = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
    multi_chunk_tiles = (
        multi_chunk_groups.select(
            "group", F.col("chunk").alias("block"), left, chunk_ids
        )
        .join(multi_chunk_groups.select("group", "chunk", right), ["group", "chunk"])
        .repartition(num_tasks, "group", "block", "chunk")
    )
    single_chunk_tiles = group_chunks.where(F.col("chunks") == 1).select(left, right)
    return single_chunk_tiles.union(multi_chunk_tiles.select("left", "right"))


def _build_tiles(
    left_members: DataFrame, members: DataFrame, block: Column | None = None
) -> DataFrame:
    """Pair each ``block`` of ``left_members`` with every chunk of ``members`` in the same group.

    The item lists are returned as ``left`` and ``right``. Both inputs have ``group, item, weight``
    and the group's ``size``, which may be null for small groups.
    """
    num_chunks = _chunk_count(members)
    chunk = F.pmod(F.xxhash64("item"), num_chunks)
    item_list = F.collect_list(F.struct("item", "weight"))
    left = (
        left_members.withColumn("block", chunk if block is None else block)
        .groupBy("group", num_chunks.alias("chunks"), "block")
        .agg(item_list.alias("left"))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    )
    right = members.groupBy("group", chunk.alias("chunk")).agg(item_list.alias("right"))
    return left.join(right, ["group", "chunk"])


def _compute_partial_products(
    table: ScratchTable, left_members: DataFrame, members: DataFrame, gram: Callable
) -> DataFrame:
    """Compute per-task partial co-occurrence counts for the items in ``left_members``."""
    num_tasks = table.task_count(MEMBER_BYTES_PER_TASK)
    tiles = _build_tiles(left_members, members).repartition(
        num_tasks, "group", "block", "chunk"
    )
    return tiles.select("left", "right").mapInArrow(gram, _pair_schema(members))


def _reduce_item_overlaps(
    table: ScratchTable, members: DataFrame, reducer: Callable
) -> DataFrame:
    """Count each item's overlaps with other items and apply ``reducer`` in the same task.

    Each task processes a block of items with all their groups. An item that exceeds the block
    limit on its own is counted across all tasks instead, and its overlaps are returned unreduced.
    """
    members = materialize(members)
    members = lookup_join(members, _group_sizes(members), ["group"])
    item_loads = ScratchTable(members.groupBy("item").agg(F.sum("size").alias("load")))
    max_block_pairs = BLOCK_PAIRS.of(members.sparkSession)
    fits_in_block = F.col("load") <= max_block_pairs
    total_load, all_fit = item_loads.rows.agg(
        F.sum(F.when(fits_in_block, F.col("load"))), F.every(fits_in_block)
    ).first()

    num_blocks = max(
        table.task_count(MEMBER_BYTES_PER_TASK),
        math.ceil((total_load or 0) / max_block_pairs),
    )
    left_members = lookup_join(members, item_loads, ["item"])
    tiles = _build_tiles(
        left_members.where(fits_in_block),
        members,
        F.pmod(F.xxhash64("item"), F.lit(num_blocks)),
    )
    overlaps = tiles.select("block", "left", "right").groupBy("block")
    overlaps = overlaps.applyInArrow(
        lambda block: kernels.reduce_block_overlaps(block, reducer),
        _pair_schema(members),
    )
    if all_fit is not False:
        return overlaps
    partial_counts = _compute_partial_products(
        table, left_members.where(~fits_in_block), members, kernels.sparse_gram
    )
    return overlaps.union(_sum_pair_counts(partial_counts))
