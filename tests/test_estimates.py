"""Test that approximate results stay within their error bounds of the exact results."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tallymill.operators import sketches
from tallymill.plans.limits import CHUNK_ITEMS
from tallymill.queries import estimates, text
from tallymill.queries.common import WITH_READINGS, WITH_SALES
from tests.support import rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_percentile(values: np.ndarray, estimate: float, percentile: int, slack: int):
    assert values.min() <= estimate <= values.max()
    assert 100 * (values < estimate).mean() <= percentile + slack
    assert 100 * (values <= estimate).mean() >= percentile - slack


def assert_lookalikes(result_df, purchases: pd.DataFrame):
    user_items = purchases.value_counts().unstack(fill_value=0).clip(upper=1)
    user_items = user_items[user_items.sum(axis=1) >= 5]
    matrix = user_items.to_numpy(dtype=float)
    intersection = matrix @ matrix.T
    sizes = matrix.sum(axis=1)
    jaccard = intersection / (sizes[:, None] + sizes - intersection) - np.eye(
        len(user_items)
    )
    exact = pd.DataFrame(jaccard, user_items.index, user_items.index)

    actual = rows(result_df)
    assert len({customer for customer, _, _ in actual}) == len(actual)
    assert all(
        0.4 <= score == exact.at[customer, neighbor]
        for customer, neighbor, score in actual
    )
    expected_count = (jaccard >= 0.4).any(axis=1).sum()
    assert expected_count > 2
    assert expected_count - len(actual) <= max(2, 0.1 * expected_count)


def test_approx_unique_words(spark, data_dir):
    file_stats = run_sql(text.FILE_WORD_STATS_SQL, data_dir).to_pylist()
    corpus_stats = run_sql(text.CORPUS_STATS_SQL, data_dir).to_pylist()
    expected = {
        row.get("file_name"): [row["total_words"], about(row["unique_words"])]
        for row in file_stats + corpus_stats
    }
    actual = rows(estimates.approx_unique_words(spark, data_dir))
    assert {file_name: counts for file_name, *counts in actual} == expected


def test_frequent_words(spark, data_dir):
    counts = (
        run_sql(text.WORD_COUNTS_SQL, data_dir)
        .to_pandas()
        .set_index("word")["word_count"]
    )
    total = counts.sum()
    actual = rows(estimates.approx_frequent_words(spark, data_dir))
    assert {word for word, _, _ in actual} >= set(counts[counts >= 0.001 * total].index)
    for word, estimate, total_words in actual:
        assert total_words == total
        assert abs(estimate - counts[word]) <= 0.0005 * total <= counts[word]


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    line = F.when(row_id % 1000 == 0, "enough").when(row_id % 2002 == 1, "scarce")
    lines_df = spark.range(1_000_000).select(
        line.otherwise(row_id.cast("string")).alias("line")
    )
    expected = [("enough", pytest.approx(1000, abs=250), 1_000_000)]
    assert rows(sketches.find_frequent_words(lines_df)) == expected


def test_frequent_words_is_empty_for_stop_word_only_text(spark):
    assert (
        rows(
            sketches.find_frequent_words(
                spark.range(3).select(F.lit("the").alias("line"))
            )
        )
        == []
    )


def test_active_customers(spark, data_dir):
    sql = f"{WITH_SALES} SELECT invoice_ts::DATE AS day, customer_id FROM sales WHERE day NOT NULL"
    daily_sales = run_sql(sql, data_dir).to_pandas().groupby("day")["customer_id"]
    customers_by_day = daily_sales.agg(set).to_dict()

    def count_active(day, days):
        return len(
            set().union(
                *(customers_by_day.get(day - timedelta(i), ()) for i in range(days))
            )
        )

    assert rows(estimates.approx_active_customers(spark, data_dir)) == [
        (day, count, *(about(count_active(day, days)) for days in (1, 7, 30)))
        for day, count in daily_sales.size().items()
    ]


def test_order_amount_quantiles(spark, data_dir):
    sql = f"""{WITH_SALES}
        SELECT date_trunc('month', min(invoice_ts))::DATE AS month,
            round(sum(line_amount), 2)::DOUBLE AS total
        FROM sales WHERE invoice_ts NOT NULL
        GROUP BY invoice_no, customer_id HAVING total NOT NULL"""
    invoices = run_sql(sql, data_dir).to_pandas()
    groups = {None: invoices, **dict(list(invoices.groupby("month")))}
    actual = rows(estimates.approx_order_amount_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (m, p) for m in groups for p in (25, 50, 75, 90, 99)
    ]
    for month, percentile, count, estimate in actual:
        assert count == len(groups[month])
        assert_percentile(
            groups[month]["total"].to_numpy(), estimate, percentile, slack=1
        )


def test_temperature_quantiles(spark, data_dir):
    sql = f"""{WITH_READINGS} SELECT sensor_id, list(temperature) AS heat FROM readings
        WHERE temperature NOT NULL GROUP BY ALL"""
    readings = {
        r["sensor_id"]: np.array(r["heat"]) for r in run_sql(sql, data_dir).to_pylist()
    }
    actual = rows(estimates.approx_sensor_quantiles(spark, data_dir))
    assert len(actual) == len(readings)
    for sensor_id, count, *quantiles in actual:
        assert count == len(readings[sensor_id])
        for percentile, estimate in zip((5, 50, 95), quantiles, strict=True):
            assert_percentile(readings[sensor_id], estimate, percentile, slack=2)


def test_lookalikes(spark, data_dir):
    purchases = run_sql(
        f"{WITH_SALES} SELECT customer_id, stock_code FROM sales", data_dir
    )
    assert_lookalikes(
        estimates.approx_similar_customers(spark, data_dir), purchases.to_pandas()
    )


def test_lookalikes_with_large_scale_plans(spark, odd_dir, large_scale_plans):
    test_lookalikes(spark, odd_dir)
