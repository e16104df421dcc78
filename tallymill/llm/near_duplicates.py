"""Near-duplicate clustering by weighted Jaccard similarity of word shingles.

1. Exact duplicates are collapsed into one node. Each node's BagMinHash signature is split into LSH
   bands, and nodes with a matching band share a bucket.
2. Buckets with the same minimum node id are merged into a pool, so duplicates are not compared once
   per band. A pool that fits in one tile (a group of nodes compared in one task) is compared
   exactly. A larger pool is randomly partitioned into tiles twice, and its hub (most central node)
   is replicated to every tile. This connects a large cluster in linear time, even if its members
   are similar only to the original.
3. Nodes that share a bucket but are still disconnected are also compared exactly, in tiles of two
   blocks, so bucket size is never capped. Texts that overlap too little with other components to
   reach the threshold (e.g. a single shared passage) are pruned first, as are pairs with too much
   unique content between them (e.g. pages generated from one template).

Each tile emits only the edges of a spanning forest, never all matching pairs.
"""

import functools
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
    find_similar_pairs,
)
from tallymill.llm.fingerprints import fingerprint, unique_column_name
from tallymill.llm.tasks import to_list_array, map_texts, lengths_to_offsets
from tallymill.plans.graphs import find_component_roots
from tallymill.plans.joins import lookup_join, selective_join
from tallymill.plans.kernels import lowest_connected
from tallymill.plans.scratch import ScratchTable, materialize, stores_result

_SHINGLES_PER_BLOCK = 1_000_000

# Node roles within a pool, each mapped to the inclusive range of roles it is compared with. Hosts
# are already connected, and every edge has a covered endpoint (see _filter_linkable_nodes).
_VISITOR, _COVERED_VISITOR, _COVERED_HOST, _HOST = range(4)
_COMPARABLE_ROLES = {
    _VISITOR: (_COVERED_VISITOR, _COVERED_HOST),
    _COVERED_VISITOR: (_VISITOR, _HOST),
    _COVERED_HOST: (_VISITOR, _COVERED_VISITOR),
    _HOST: (_COVERED_VISITOR, _COVERED_VISITOR),
}


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s**band_rows) ** bands``: by
    default 6e-5 at the threshold and 3e-11 at 0.9. Pairs below the threshold never match directly.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    texts_per_block: int = 256


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, class_id, class_size`` for each row.

    A class is a connected component of the similarity graph, identified by its smallest ``doc_id``.
    A text shorter than a shingle is treated as one shingle, a text without words matches only
    identical texts, and a null text matches nothing. Long texts are not truncated. Duplicate rows
    and null ids each produce an output row and count towards the class size. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    sketches = _compute_sketches(docs, similarity)
    classes = _find_duplicate_classes(docs, sketches.rows, similarity)
    doc_fingerprints = sketches.rows.select("fingerprint", "doc_id")
    return lookup_join(doc_fingerprints, classes, ["fingerprint"], "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate to the row with the smallest id in each class, leaving all columns unchanged.

    Classes are defined by ``near_duplicate_classes``, so all null texts are kept. Null ids sort
    last. If rows are duplicated or tie for the smallest id, only one is kept.
    """
    sketches = _compute_sketches(docs, similarity)
    classes = _find_duplicate_classes(docs, sketches.rows, similarity)
    sketches.discard()

    join_key = unique_column_name(docs, "fingerprint")
    class_col = unique_column_name(docs, "class")
    class_info = F.struct("class_id", "leads", "repeats").alias(class_col)
    classes = classes.select(F.col("fingerprint").alias(join_key), class_info)
    joined_df = selective_join(
        docs.withColumn(join_key, fingerprint("text")), classes, [join_key], "left"
    )
    is_canonical = F.col(class_col)["leads"] & F.col("doc_id").eqNullSafe(
        F.col(class_col)["class_id"]
    )
    has_ties = F.col(class_col)["leads"] & F.col(class_col)["repeats"]
    deduped_df = joined_df.where(F.col(class_col).isNull() | (is_canonical & ~has_ties))
    if not classes.rows.where(has_ties).isEmpty():
        deduped_df = deduped_df.unionByName(
            joined_df.where(is_canonical & has_ties).dropDuplicates([join_key])
        )
    return deduped_df.drop(join_key, class_col)


def _fingerprint_texts(docs: DataFrame) -> DataFrame:
    key = fingerprint("text").alias("fingerprint")
    return docs.select(F.col("doc_id").cast("long"), key, "text")


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> ScratchTable:
    """Compute LSH buckets and return ``doc_id, fingerprint, size, buckets`` for each row."""

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = build_shingle_bags(batch["text"], similarity.shingle_words)
        signatures = compute_signatures(bags, similarity.bands * similarity.band_rows)
        band_keys = compute_band_keys(signatures[bags.sizes > 0], similarity.bands)
        buckets = to_list_array(
            band_keys.ravel(), lengths_to_offsets((bags.sizes > 0) * similarity.bands)
        )
        batch_with_size = batch.drop_columns("text").append_column(
            "size", pa.array(bags.sizes)
        )
        return batch_with_size.append_column("buckets", buckets)

    schema = "doc_id long, fingerprint binary, size long, buckets array<long>"
    return ScratchTable(map_texts(_fingerprint_texts(docs), sketch_batch, schema))


@stores_result
def _find_duplicate_classes(
    docs: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``fingerprint, class_id, class_size, leads, repeats`` for classes with at least two rows.

    ``leads`` marks the canonical text of each class. ``repeats`` marks texts whose smallest id
    appears on more than one of their rows.
    """
    nodes = materialize(_distinct_texts(sketches))
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pool"), F.count("*").alias("n")
    )
    shared_buckets = buckets.where(F.col("n") > 1)
    members = materialize(lookup_join(members, shared_buckets, ["bucket"]))
    bags = materialize(
        _build_shingle_sets(docs, nodes.join(members, "node", "left_semi"), similarity)
    )

    node_aggs = F.collect_set("pool").alias("pool"), F.sum("n").alias("mates")
    pool_members = members.groupBy("node", "size").agg(*node_aggs)
    pool_members = materialize(pool_members.withColumn("pool", F.explode("pool")))
    hub = F.max_by("node", "mates").alias("hub")
    pools = ScratchTable(
        pool_members.groupBy("pool").agg(
            _required_block_count(similarity).alias("blocks"), hub
        )
    )
    roots = find_component_roots(
        _find_edges(
            _assign_blocks(lookup_join(pool_members, pools, ["pool"])), bags, similarity
        )
    )
    split_pools = pools.rows.where(F.col("blocks") > 1)
    if not split_pools.isEmpty():
        unresolved_members = lookup_join(
            members, split_pools, ["pool"], "left_semi"
        ).drop("pool")
        tiles = _remaining_tiles(
            _with_roots(unresolved_members, roots), bags, similarity
        )
        known_edges = roots.rows.select(
            F.col("node").alias("a"), F.col("root").alias("b")
        )
        roots = find_component_roots(
            _find_edges(tiles, bags, similarity).unionByName(known_edges)
        )

    texts = materialize(_with_roots(nodes.drop("buckets", "size"), roots))
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "fingerprint")
    classes = texts.groupBy("root").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("node", sort_key).alias("leader"),
    )
    is_canonical = (F.col("node") == F.col("leader")).alias("leads")
    class_members = lookup_join(texts, classes.where(F.col("class_size") > 1), ["root"])
    return class_members.select(
        "fingerprint", "class_id", "class_size", is_canonical, "repeats"
    )


def _distinct_texts(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct text, with its sketch, smallest id and row count."""
    texts = sketches.where(F.col("fingerprint").isNotNull())
    counts_per_id = texts.groupBy("fingerprint", "doc_id").count()
    counts = counts_per_id.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        F.sum("count").alias("copies"),
        (F.coalesce(F.min_by("count", "doc_id"), F.sum("count")) > 1).alias("repeats"),
    )
    distinct_df = (
        texts.drop("doc_id").dropDuplicates(["fingerprint"]).join(counts, "fingerprint")
    )
    return distinct_df.withColumn("node", F.monotonically_increasing_id())


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``node, elements``, encoding each node's shingle multiset as an overlap-preserving set."""

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = build_shingle_bags(batch["text"], similarity.shingle_words)
        elements = to_list_array(bags.as_sets(), lengths_to_offsets(bags.sizes))
        return pa.record_batch({"node": batch["node"], "elements": elements})

    node_keys = nodes.select("fingerprint", "node", F.col("doc_id").alias("first_id"))
    node_texts = selective_join(_fingerprint_texts(docs), node_keys, ["fingerprint"])
    node_texts = node_texts.where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select(
        "node", "text"
    )
    return map_texts(
        node_texts.dropDuplicates(["node"]),
        shingle_batch,
        "node long, elements array<long>",
    )


def _with_roots(rows: DataFrame, roots: ScratchTable) -> DataFrame:
    return rows.join(roots.rows, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _required_block_count(
    similarity: Similarity, condition: Column | None = None
) -> Column:
    """Build an aggregate for the number of blocks needed to meet the per-block text and shingle limits."""
    size = F.col("size") if condition is None else F.when(condition, F.col("size"))
    block_counts = (
        F.count(size) / similarity.texts_per_block,
        F.sum(size) / _SHINGLES_PER_BLOCK,
    )
    return F.ceil(F.greatest(*block_counts))


def _random_block(num_blocks: Column | str, salt: Column) -> Column:
    return F.pmod(F.xxhash64("node", "pool", salt), num_blocks)


def _assign_blocks(pool_members: DataFrame) -> DataFrame:
    """Assign each node a random block ``y`` in each round ``x``, returning ``node, pool, x, y``.

    The pool's hub is replicated to every block.
    """
    rounds = pool_members.withColumn(
        "x", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    )
    hub_blocks = F.when(
        F.col("node") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    assigned_blocks = hub_blocks.otherwise(F.array(_random_block("blocks", F.col("x"))))
    return rounds.select("node", "pool", "x", F.explode(assigned_blocks).alias("y"))


def _remaining_tiles(
    members: DataFrame, bags: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``node, pool, x, y`` tiles containing every pair that could still merge two components.

    Each bucket is reassigned to the pool of its largest component. That component's members are
    hosts and all other nodes are visitors. Each role is partitioned into separate blocks, and each
    tile pairs blocks ``x <= y`` whose roles must be compared.
    """
    members = materialize(members)
    bucket_pools = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("pool"),
            F.count("*").alias("roots"),
        )
    )
    pool_members = lookup_join(
        members, bucket_pools.where(F.col("roots") > 1), ["bucket"]
    )
    pool_members = materialize(
        pool_members.select("pool", "node", "root", "size").distinct()
    )
    linkable_nodes = _filter_linkable_nodes(
        pool_members.select("node", "root").distinct(), bags, similarity
    )
    visitor_role = F.when(F.col("covered"), _COVERED_VISITOR).otherwise(_VISITOR)
    host_role = F.when(F.col("covered"), _COVERED_HOST).otherwise(_HOST)
    role_expr = F.when(F.col("root") == F.col("pool"), host_role).otherwise(
        visitor_role
    )
    pool_members = materialize(
        pool_members.join(linkable_nodes, "node").withColumn("kind", role_expr)
    )

    # Each role's blocks span the range [offsets[role], offsets[role + 1]).
    role, offsets = F.col("kind"), F.col("edges")
    prefix_sums = accumulate(
        (_required_block_count(similarity, role == r) for r in _COMPARABLE_ROLES),
        initial=F.lit(0),
    )
    block_layout = pool_members.groupBy("pool").agg(
        F.array(*prefix_sums).alias("edges")
    )
    block = offsets[role] + _random_block(offsets[role + 1] - offsets[role], F.lit(0))
    min_role, max_role = (
        F.lit(list(bounds))[role] for bounds in zip(*_COMPARABLE_ROLES.values())
    )
    first_block = offsets[min_role]
    last_block = offsets[max_role + 1] - 1
    paired_blocks = F.when(
        first_block <= last_block, F.sequence(first_block, last_block)
    )
    assignments = lookup_join(pool_members, block_layout, ["pool"])
    assignments = assignments.select(
        "node", "pool", block.alias("own"), F.explode(paired_blocks).alias("other")
    )
    x = F.least("own", "other").alias("x")
    y = F.greatest("own", "other").alias("y")
    return assignments.select("node", "pool", x, y)


def _filter_linkable_nodes(
    nodes: DataFrame, bags: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``node, covered`` for nodes that overlap other components enough to reach the threshold.

    At a threshold t, two near-duplicates each share at least a fraction t of their elements, and the
    smaller one shares at least 2t / (1 + t). A node that meets this stricter bound is ``covered``.
    """
    elements = bags.join(nodes, "node").select(
        "node",
        "root",
        F.size("elements").alias("size"),
        F.explode("elements").alias("element"),
    )
    element_flags = elements.groupBy("element").agg(
        (F.min("root") != F.max("root")).alias("crosses")
    )
    shared_elements = lookup_join(
        elements, element_flags.where("crosses"), ["element"], "left_semi"
    )
    counts = shared_elements.groupBy("node", "size").count()

    def has_min_overlap(fraction: float) -> Column:
        return F.col("count") >= F.floor(fraction * F.col("size"))

    is_covered = has_min_overlap(2 * similarity.threshold / (1 + similarity.threshold))
    return counts.where(has_min_overlap(similarity.threshold)).select(
        "node", is_covered.alias("covered")
    )


def _find_edges(tiles: DataFrame, bags: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges ``a, b`` that span the near-duplicate components within each tile."""
    find_tile_edges = functools.partial(_find_spanning_edges, similarity.threshold)
    grouped_tiles = tiles.join(bags, "node").groupBy("pool", "x", "y")
    return grouped_tiles.applyInArrow(
        lambda tile: find_tile_edges(tile), "a long, b long"
    )


def _find_spanning_edges(threshold: float, tile: pa.Table) -> pa.Table:
    nodes = tile["node"].to_numpy()
    pairs = find_similar_pairs(tile["elements"].combine_chunks(), threshold)
    roots = nodes[lowest_connected(len(nodes), *pairs)]
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
