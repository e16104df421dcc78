"""Test that sliced scans match window functions and distribute skewed groups across tasks."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.plans import ordered
from tallymill.plans.limits import MIN_SLICE_ROWS
from tallymill.session import overridden
from tests.support import assert_rows, physical_plan, rows

START = Window.unboundedPreceding
END = Window.unboundedFollowing


def make_skewed_df(spark, seed):
    rng = Random(seed)
    data = [
        (
            rng.choice([None, None, "hot", "hot", "hot", f"g{rng.randrange(30)}"]),
            rng.choice([None, 5, 5, 5, rng.randrange(12)]),
            row_id,
            rng.choice([None, -3, 0, 1, 8]),
        )
        for row_id in range(700)
    ]
    return spark.createDataFrame(data, "g string, t int, n int, v int")


@pytest.mark.parametrize("by, seed", [(["g"], 1), (["g"], 2), ([], 3)])
def test_measures_match_window_functions(spark, either_scale, by, seed):
    df = make_skewed_df(spark, seed)
    window = Window.partitionBy(*by).orderBy("t", "n")
    unbounded = window.rowsBetween(START, END)
    preceding = window.rowsBetween(START, -1)
    cases = [
        (ordered.row_number(), F.row_number().over(window)),
        (ordered.rank(), F.rank().over(window.orderBy("t"))),
        (ordered.dense_rank(), F.dense_rank().over(window.orderBy("t"))),
        (ordered.running_sum("v"), F.sum("v").over(window)),
        (ordered.preceding_sum("v"), F.sum("v").over(preceding)),
        (ordered.following_sum("v"), F.sum("v").over(window.rowsBetween(1, END))),
        (ordered.group_sum("v"), F.sum("v").over(unbounded)),
        (ordered.preceding_max("v"), F.max("v").over(preceding)),
        (ordered.lag_value("v"), F.lag("v").over(window)),
        (ordered.first("v"), F.first("v").over(unbounded)),
        (ordered.last("v"), F.last("v").over(unbounded)),
    ]
    measures = {f"m{index}": measure for index, (measure, _) in enumerate(cases)}
    result = ordered.ordered_scan(df, by, ["t", "n"], **measures)
    assert_rows(result, df.select("*", *(expected for _, expected in cases)))


def test_rank_descending_leaves_nulls_unranked(spark, either_scale):
    df = spark.createDataFrame([(v,) for v in [None, 9, 9, 4, None, 1] * 2], "v int")
    ranked = ordered.rank_descending(df, [], "v", "place")
    assert rows(ranked.distinct()) == [(None, None), (1, 7), (4, 5), (9, 1)]


@pytest.mark.parametrize(
    "order", ["id", "constant"], ids=["distinct rows", "identical rows"]
)
def test_hot_key_is_distributed_across_partitions(spark, order):
    df = spark.range(80_000).withColumns({"g": F.lit("hot"), "constant": F.lit(1)})
    conf = {MIN_SLICE_ROWS.key: 100, "spark.sql.adaptive.enabled": False}
    with overridden(spark, conf):
        result = ordered.ordered_scan(df, ["g"], [order], place=ordered.row_number())
        result_pdf = result.select(
            "place", F.spark_partition_id().alias("task")
        ).toPandas()
    assert sorted(result_pdf["place"]) == list(range(1, 80_001))
    assert result_pdf["task"].value_counts().max() < 80_000 * 0.3


def test_small_input_uses_native_window(spark):
    result = ordered.ordered_scan(
        make_skewed_df(spark, 1), ["g"], ["n"], place=ordered.row_number()
    )
    assert "Join" not in physical_plan(result)


def test_empty_input(spark, either_scale):
    assert (
        rows(ordered.ordered_scan(spark.range(0), [], ["id"], place=ordered.rank()))
        == []
    )
