"""Tests for lookup join correctness, broadcast size checks and skew handling."""

import pytest
from pyspark.sql import functions as F

from tallymill.plans.joins import fits_broadcast, lookup_join, selective_join
from tallymill.plans.limits import BROADCAST_BYTES, BROADCAST_ROWS
from tallymill.plans.scratch import ScratchTable, scratch_scope
from tallymill.session import overridden
from tests.support import assert_rows, physical_plan


def make_fact_and_lookup_dfs(spark, num_rows=3000):
    id_col = F.col("id")
    join_key = F.when(id_col % 3 == 0, 7).when(id_col % 3 == 1, id_col)
    fact_df = spark.range(num_rows, numPartitions=8).withColumn("key", join_key)
    lookup_df = spark.range(1, num_rows, 2).select(
        id_col.alias("key"), (id_col * 10).alias("value")
    )
    return fact_df, lookup_df


@pytest.mark.parametrize("join", [lookup_join, selective_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_result_matches_builtin_join(spark, either_scale, join, how):
    fact_df, lookup_df = make_fact_and_lookup_dfs(spark)
    actual_df = join(fact_df, lookup_df, ["key"], how)
    expected_df = fact_df.join(lookup_df, ["key"], how)
    assert actual_df.columns == expected_df.columns
    assert_rows(actual_df, expected_df)


def test_small_lookup_is_broadcast(spark):
    plan = physical_plan(lookup_join(*make_fact_and_lookup_dfs(spark), ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "count, column",
    [(3_000_000, "id % 1000"), (20_000, "repeat('x', 5000)")],
    ids=["long", "wide"],
)
def test_large_compressible_table_is_not_broadcast(spark, count, column):
    table = ScratchTable(
        spark.range(count).selectExpr("id div 1000 AS key", f"{column} AS value")
    )
    assert table.size_in_bytes() < BROADCAST_BYTES.default
    assert not fits_broadcast(table)


def test_large_lookup_join_avoids_skew_from_hot_and_null_keys(spark, large_scale_plans):
    fact_df, lookup_df = make_fact_and_lookup_dfs(spark, 60_000)
    with overridden(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = lookup_join(fact_df, lookup_df, ["key"], "left")
        assert "SortMergeJoin" in physical_plan(joined_df)
        partition_assignments = joined_df.select(
            "value", F.spark_partition_id().alias("task")
        ).toPandas()
    assert partition_assignments["task"].value_counts().max() < 60_000 * 0.15


def test_unmatched_fact_rows_are_not_materialized_or_shuffled(spark, large_scale_plans):
    join_key = F.sha2(F.col("id").cast("string"), 256).alias("key")
    fact_df = spark.range(50_000).select("id", join_key)
    lookup_df = spark.range(1000).select(join_key)
    with scratch_scope() as tables:
        unmatched_df = selective_join(fact_df, lookup_df, ["key"], "left_anti")
        assert unmatched_df.agg(F.count("*"), F.min("id")).first() == (49_000, 1000)
        assert max(table.extent().rows for table in tables[:3]) < 1500
        candidate_plan, _, unmatched_plan = physical_plan(unmatched_df).rpartition(
            "BroadcastHashJoin"
        )
        assert (
            "Range" not in candidate_plan and "hashpartitioning" not in unmatched_plan
        )
        assert (candidate_plan + unmatched_plan).count("sha2(") == 1


def test_selective_join_handles_saturated_filter_and_column_name_collisions(
    spark, large_scale_plans
):
    fact_df, lookup_df = make_fact_and_lookup_dfs(spark)
    fact_df = fact_df.withColumns(
        {name: F.lit("extra") for name in ("_block", "_word0", "a.b")}
    )
    with overridden(spark, {BROADCAST_ROWS.key: 2}):
        actual_df = selective_join(fact_df, lookup_df, ["key"], "left")
    assert_rows(actual_df, fact_df.join(lookup_df, ["key"], "left"))
