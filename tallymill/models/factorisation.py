"""Matrix factorisation of sparse count data, such as purchases per customer and product."""

from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.plans import ordered
from tallymill.plans.joins import lookup_join
from tallymill.plans.limits import task_count
from tallymill.plans.scratch import ScratchTable, materialize

_CONFIDENCE = 2.0
_ENTRIES_PER_BLOCK = 40_000


class Factorisation(NamedTuple):
    """Materialized ALS results. ``users`` and ``items`` hold their key, ``id`` and ``features``.

    Ids are assigned from 0 by descending entry count. ``entries`` refers to them in its ``user``
    and ``item`` columns.
    """

    users: ScratchTable
    items: ScratchTable
    entries: DataFrame


def factorise(counts: DataFrame, **als_params: object) -> Factorisation:
    """Factorise a materialized, non-empty DataFrame of user key, item key and count.

    Uses implicit-feedback alternating least squares, which distributes both factor matrices across
    the cluster. Confidence grows logarithmically with count. ``als_params`` are passed to ``ALS``.
    """
    user_key, item_key, count_col = counts.columns
    users = _index_keys(counts, user_key)
    items = _index_keys(counts, item_key)
    indexed = lookup_join(
        counts, users.select(user_key, F.col("id").alias("user")), [user_key]
    )
    indexed = lookup_join(
        indexed, items.select(item_key, F.col("id").alias("item")), [item_key]
    )
    entries = materialize(
        indexed.select("user", "item", F.log1p(count_col).alias("rating"))
    )

    als = ALS(implicitPrefs=True, alpha=_CONFIDENCE, **als_params)
    n_blocks = task_count(counts.sparkSession, entries.count(), _ENTRIES_PER_BLOCK)
    model = als.setNumBlocks(n_blocks).fit(entries)
    return Factorisation(
        ScratchTable(users.rows.join(model.userFactors, "id")),
        ScratchTable(items.rows.join(model.itemFactors, "id")),
        entries,
    )


def _index_keys(counts: DataFrame, key: str) -> ScratchTable:
    key_counts = counts.groupBy(key).agg(F.count("*").alias("size"))
    ranked = ordered.ordered_scan(
        key_counts, [], [-F.col("size"), key], place=ordered.row_number()
    )
    return ScratchTable(
        ranked.select(key, (F.col("place") - 1).cast("int").alias("id"))
    )
