"""Joins between a large, possibly skewed fact table and a lookup table with one row per key."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.plans.limits import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    MIN_SLICE_ROWS,
    SAMPLES_PER_SLICE,
)
from tallymill.plans.scratch import ScratchTable, materialize, ensure_materialized
from tallymill.session import get_shuffle_partitions

# In memory, a broadcast table's strings and arrays may use this multiple of the Parquet size limit.
_DECOMPRESSION_FACTOR = 4
# 64-bit words and target keys per Bloom filter block. A key sets one bit in each word of its block.
_WORDS_PER_BLOCK, _KEYS_PER_BLOCK = 4, 16


def fits_broadcast(table: ScratchTable) -> bool:
    """Return whether a materialized table is small enough to broadcast, on disk and in memory."""
    spark = table.rows.sparkSession
    return (
        table.size_in_bytes() <= BROADCAST_BYTES.of(spark)
        and table.extent().rows <= BROADCAST_ROWS.of(spark)
        and table.extent().variable_bytes
        <= _DECOMPRESSION_FACTOR * BROADCAST_BYTES.of(spark)
    )


def find_hot_key_hashes(facts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the keys estimated by sampling to fill at least half a shuffle partition.

    The number of hashes is at most twice the number of shuffle partitions.
    """
    spark = facts.sparkSession
    sample = facts.sample(
        min(1.0, SAMPLES_PER_SLICE / MIN_SLICE_ROWS.of(spark)), seed=0
    )
    counts = ScratchTable(sample.groupBy(F.xxhash64(*keys).alias("key")).count())
    threshold = counts.rows.agg(F.sum("count")).scalar() / (
        2 * get_shuffle_partitions(spark)
    )
    hot_hashes = [
        row.key for row in counts.rows.where(F.col("count") >= threshold).collect()
    ]
    counts.discard()
    return hot_hashes


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | ScratchTable,
    keys: Sequence[str],
    how: str = "inner",
    costly_facts: bool = False,
) -> DataFrame:
    """Join ``facts`` to a lookup with one or a few rows per key, avoiding stragglers from skew.

    The lookup is materialized and broadcast if it is small enough. Otherwise only its hot-key rows
    are broadcast, and the remaining facts use a regular shuffle join. That path reads ``facts``
    three times, so set ``costly_facts`` to materialize them if they cost more than a plain scan.

    ``how`` must be inner, left, left_semi or left_anti.
    """
    keys = list(keys)
    lookup = ensure_materialized(lookup)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup.rows), keys, how)

    facts = materialize(facts) if costly_facts else facts
    hot_hashes = find_hot_key_hashes(facts, keys)
    if not hot_hashes:
        return facts.join(lookup.rows, keys, how)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    hot_joined = facts.where(is_hot).join(
        F.broadcast(lookup.rows.where(is_hot)), keys, how
    )
    return facts.where(~is_hot).join(lookup.rows, keys, how).unionByName(hot_joined)


def selective_join(
    facts: DataFrame,
    lookup: DataFrame | ScratchTable,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a ``lookup_join`` optimized for wide fact rows (e.g. full texts) with a low match rate.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the facts that pass it are shuffled. The filter is capped at the broadcast row limit.
    Exceeding its capacity raises the false positive rate but does not affect the result.

    The join keys must have the same types on both sides.
    """
    lookup = ensure_materialized(lookup)
    if fits_broadcast(lookup):
        return lookup_join(facts, lookup, keys, how)
    candidates, unmatched = _prefilter_facts(facts, lookup, keys)
    joined = lookup_join(candidates, lookup, keys, how, costly_facts=True)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _prefilter_facts(
    facts: DataFrame, lookup: ScratchTable, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into possible matches and definite non-matches using a Bloom filter."""
    required_blocks = lookup.extent().rows // _KEYS_PER_BLOCK
    num_blocks = max(1, min(required_blocks, BROADCAST_ROWS.of(facts.sparkSession)))
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    block_index = F.pmod(
        F.shiftright(key_hash, 6 * _WORDS_PER_BLOCK), F.lit(num_blocks)
    )
    bit_positions = {
        f"_word{i}": F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    }
    word_aggs = [
        F.bit_or(F.call_function("shiftleft", one, bit_positions[word])).alias(word)
        for word in bit_positions
    ]
    bloom_filter = materialize(
        lookup.rows.groupBy(block_index.alias("_block")).agg(*word_aggs)
    )

    # A semi join would be pushed below the facts' projection and recompute the key for each bit.
    probed = facts.join(
        F.broadcast(bloom_filter), block_index == bloom_filter["_block"], "left"
    )
    bit_checks = (
        F.getbit(bloom_filter[word], bit).eqNullSafe(1)
        for word, bit in bit_positions.items()
    )
    might_match = functools.reduce(operator.and_, bit_checks)
    bloom_cols = [bloom_filter[name] for name in bloom_filter.columns]
    return probed.where(might_match).drop(*bloom_cols), probed.where(~might_match).drop(
        *bloom_cols
    )
