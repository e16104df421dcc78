"""Test that the models beat simple baselines on holdout data, without data leakage."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallymill.models.demand import demand_forecast
from tallymill.models.recommendations import top_k_unseen_items
from tallymill.models.repeat_purchase import repeat_purchase_chances
from tallymill.models.temperature import forecast_temperature
from tallymill.models.topics import fit_topics
from tallymill.queries import models
from tallymill.queries.common import (
    WITH_READINGS,
    WITH_SALES,
    read_parsed_readings,
    read_clean_sales,
)
from tallymill.queries.models import CUSTOMER_CUTOFF, DEMAND_CUTOFF, TEMPERATURE_CUTOFF
from tallymill.queries.segments import RFM_SCORES_SQL
from tests.odd_tables import write_table
from tests.support import assert_matches_sql, assert_rows, rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Run correctness checks on both datasets. Accuracy checks skip the random edge-case data."""
    return request.getfixturevalue(request.param)


def test_customer_clusters(spark, data_dir, sample_dir):
    result = models.customer_clusters(spark, data_dir)
    sql = f"""SELECT customer_id, recency_days, num_orders, total_spent
        FROM ({RFM_SCORES_SQL}) WHERE total_spent > 0"""
    assert_matches_sql(result.drop("segment"), sql, data_dir)
    if data_dir != sample_dir:
        return

    customers = result.toPandas()
    log_features = np.log1p(customers[["recency_days", "num_orders", "total_spent"]])
    scaled = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled.groupby(customers["segment"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids["total_spent"].is_monotonic_increasing
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers["segment"]).mean() >= 0.98

    def compute_inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    spend_quintiles = pd.qcut(
        customers["total_spent"].rank(method="first"), 5, labels=False
    )
    assert compute_inertia(customers["segment"]) <= 0.85 * compute_inertia(
        spend_quintiles
    )


def test_product_recommendations(spark, data_dir, sample_dir):
    sql = f"""{WITH_SALES}
        SELECT DISTINCT customer_id, stock_code, invoice_ts < '{CUSTOMER_CUTOFF}' AS past
        FROM sales WHERE invoice_ts NOT NULL AND stock_code NOT NULL"""
    sales = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    history = {
        (customer, code) for customer, code, before_cutoff in sales if before_cutoff
    }
    holdout = {
        (customer, code) for customer, code, before_cutoff in sales if not before_cutoff
    }
    popular = [
        code for code, _ in Counter(code for _, code in sorted(history)).most_common()
    ]

    recommendations = rows(models.product_recommendations(spark, data_dir))
    baseline = set()
    for customer in {customer for customer, _ in history}:
        unseen = [code for code in popular if (customer, code) not in history]
        baseline |= {(customer, code) for code in unseen[:10]}
        customer_recs = [row for row in recommendations if row[0] == customer]
        scores = [score for *_, score in customer_recs]
        assert [rank for _, rank, _, _ in customer_recs] == list(
            range(1, len(unseen[:10]) + 1)
        )
        assert len({code for _, _, code, _ in customer_recs} & set(unseen)) == len(
            customer_recs
        )
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
    assert len(recommendations) == len(baseline)
    if data_dir == sample_dir:
        hits = sum(
            (customer, code) in holdout for customer, _, code, _ in recommendations
        )
        assert hits >= 1.2 * len(baseline & holdout)


def test_holdout_sales_do_not_leak_into_recommendations(spark, tmp_path):
    rng = Random(6)

    def make_lines(date):
        purchases = [(rng.randrange(20), f"p{rng.randrange(30)}") for _ in range(150)]
        return [
            ("1", code, None, 1, date, 1.0, customer, None, 1)
            for customer, code in purchases
        ]

    history = make_lines("3/31/2024 23:59")
    results = []
    for holdout in ([], make_lines("4/1/2024 0:00") + make_lines("undated")):
        write_table(tmp_path, "invoice_lines", history + holdout)
        results.append(rows(models.product_recommendations(spark, str(tmp_path))))
    assert len(results[0]) == 200
    assert_rows(*results)


def test_blockwise_scoring_returns_exact_top_k(spark):
    rng = np.random.default_rng(1)
    users = rng.normal(size=(30, 3))
    items = rng.normal(size=(45, 3)) * np.linspace(3, 0.1, 45)[:, None] ** 2
    seen = rng.random((30, 45)) < np.linspace(0, 1, 30)[:, None]
    expected = []
    for user, scores in enumerate(users @ items.T):
        top_items = [int(item) for item in np.argsort(-scores) if not seen[user, item]][
            :4
        ]
        expected += [
            (user, item, scores[item], rank) for rank, item in enumerate(top_items, 1)
        ]

    def to_factors_df(matrix):
        indexed_rows = list(enumerate(matrix.tolist()))
        return spark.createDataFrame(indexed_rows, "id int, features array<double>")

    seen_df = spark.createDataFrame(np.argwhere(seen).tolist(), "user int, item int")
    assert_rows(
        top_k_unseen_items(
            to_factors_df(users), to_factors_df(items), seen_df, k=4, block_size=3
        ),
        expected,
    )


def test_repeat_purchase_model(spark, data_dir, sample_dir):
    result = models.repeat_purchase_model(spark, data_dir)
    sql = f"""{WITH_SALES}
        SELECT customer_id, (DATE '2024-04-01' - max(day) FILTER (day < '2024-04-01'))::INT
            AS recency_days, bool_or(day BETWEEN '2024-04-01' AND '2024-06-30') AS bought_again
        FROM (SELECT *, invoice_ts::DATE AS day FROM sales)
        GROUP BY customer_id HAVING recency_days NOT NULL"""
    assert_matches_sql(result.drop("probability"), sql, data_dir)
    customers = result.toPandas()
    assert customers["probability"].between(0, 1).all()
    if data_dir != sample_dir:
        return

    labels = customers["bought_again"].to_numpy()

    def compute_auc(score):
        differences = score.to_numpy()[labels][:, None] - score.to_numpy()[~labels]
        return (np.sign(differences).mean() + 1) / 2

    assert ((customers["probability"] - labels) ** 2).mean() <= 0.8 * labels.var()
    recency_auc = compute_auc(-customers["recency_days"])
    assert compute_auc(customers["probability"]) >= recency_auc - 0.03


def test_demand_forecast(spark, data_dir, sample_dir):
    result = models.product_demand_forecast(spark, data_dir)
    weekly_cte = f"""{WITH_SALES}, weekly AS (
        SELECT stock_code, date_trunc('week', invoice_ts)::DATE AS week_start,
            sum(quantity)::BIGINT AS units
        FROM sales WHERE quantity > 0 AND stock_code NOT NULL GROUP BY ALL)"""
    sql = f"""{weekly_cte}
        SELECT stock_code, week_start, coalesce(units, 0) AS actual_units
        FROM (
            SELECT DISTINCT stock_code, DATE '2024-06-03' + unnest([0, 7, 14, 21]) AS week_start
            FROM weekly WHERE weekly.week_start < '2024-06-03'
        ) LEFT JOIN weekly USING (stock_code, week_start)"""
    assert_matches_sql(result.drop("forecast_units"), sql, data_dir)
    weeks = result.toPandas()
    assert (np.isfinite(weeks["forecast_units"]) & (weeks["forecast_units"] >= 0)).all()
    if data_dir != sample_dir:
        return

    last_week = run_sql(
        f"{weekly_cte} FROM weekly WHERE week_start = '2024-05-27'", data_dir
    ).to_pandas()
    naive_forecast = (
        weeks["stock_code"].map(last_week.set_index("stock_code")["units"]).fillna(0)
    )
    forecasts = (weeks["forecast_units"], naive_forecast, 0)
    model_error, *baseline_errors = (
        (weeks["actual_units"] - forecast).abs().sum() for forecast in forecasts
    )
    assert model_error < min(baseline_errors)


def test_temperature_forecast(spark, data_dir, sample_dir):
    result = models.sensor_temperature_forecast(spark, data_dir)
    sql = f"""{WITH_READINGS}
        SELECT sensor_id, slot AS window_start, avg(temperature) AS actual_temp,
            lag(actual_temp) OVER (PARTITION BY sensor_id ORDER BY slot) AS previous_temp
        FROM complete GROUP BY sensor_id, slot
        QUALIFY slot >= '2024-03-10 06:00' AND previous_temp NOT NULL"""
    assert_matches_sql(result.drop("forecast_temp"), sql, data_dir)
    windows = result.toPandas()
    assert np.isfinite(windows["forecast_temp"]).all()
    if data_dir == sample_dir:
        errors = windows[["forecast_temp", "previous_temp"]].sub(
            windows["actual_temp"], axis=0
        )
        assert (
            errors["forecast_temp"].abs().mean() < errors["previous_temp"].abs().mean()
        )


@pytest.mark.parametrize(
    "predict, cutoff, outcome",
    [
        (repeat_purchase_chances, CUSTOMER_CUTOFF, "bought_again"),
        (demand_forecast, DEMAND_CUTOFF, "actual_units"),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, sample_dir, predict, cutoff, outcome
):
    sales = read_clean_sales(spark, sample_dir)
    history = sales.where(F.col("invoice_ts") < cutoff)
    assert_rows(
        predict(sales, cutoff).drop(outcome), predict(history, cutoff).drop(outcome)
    )


def test_target_window_does_not_leak_into_forecast(spark, sample_dir):
    readings = read_parsed_readings(spark, sample_dir)
    is_holdout = (F.col("reading_ts") >= TEMPERATURE_CUTOFF).cast("int")
    perturbed = readings.withColumn(
        "temperature", F.col("temperature") + 50 * is_holdout
    )
    forecasts = [
        forecast_temperature(df, TEMPERATURE_CUTOFF)
        .where(F.col("window_start") == TEMPERATURE_CUTOFF)
        .drop("actual_temp")
        for df in (readings, perturbed)
    ]
    assert not forecasts[0].isEmpty()
    assert_rows(*forecasts)


def test_recovers_synthetic_topics(spark):
    rng = Random(3)
    topics = ["sea", "sky", "soil"]
    lines = [
        (
            f"{topic}-{file_no}",
            " ".join(f"and {topic}{rng.randrange(20)}" for _ in range(40)),
        )
        for topic in topics
        for file_no in range(12)
    ]
    corpus = spark.createDataFrame(
        [*lines, ("silent", "the")], "file_name string, line string"
    )
    result = fit_topics(corpus, topics=3).toPandas()
    assert result[result["file_name"] == "silent"]["share"].tolist() == pytest.approx(
        [1 / 3] * 3
    )
    dominant_topics = result[result["share"] > 0.9]
    assert len(dominant_topics) == len(lines)
    for name, words in zip(
        dominant_topics["file_name"], dominant_topics["leading_words"]
    ):
        assert [word.rstrip("0123456789") for word in words.split()] == [
            name.split("-")[0]
        ] * 10


@pytest.mark.parametrize("files", [1, 2, 3])
def test_small_corpus_has_distinct_topic_per_file(spark, files):
    topics = ["sea", "sky", "soil"][:files]
    lines = [
        (topic, f"and {topic}{n} " * (n + 1)) for topic in topics for n in range(12)
    ]
    corpus = spark.createDataFrame(lines, "file_name string, line string")
    dominant_topics = fit_topics(corpus, leading_words=3).where("share > 0.5")
    top_words = dict(rows(dominant_topics, "file_name", "leading_words"))
    assert [topic for topic in topics if top_words[topic].count(topic) >= 2] == topics


def test_topic_shares_sum_to_one_per_file(spark, data_dir):
    share_totals = (
        models.corpus_topics(spark, data_dir).groupBy("file_name").agg(F.sum("share"))
    )
    expected = run_sql(
        "SELECT DISTINCT file_name, 1::DOUBLE FROM corpus_lines", data_dir
    )
    assert_rows(share_totals, expected.to_pylist())
