"""Repeat purchase probabilities, used to identify customers at risk of churn."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import utc_date
from tallymill.operators.sales import filter_valid_timestamps
from tallymill.plans.scratch import materialize

QUARTER_DAYS = 91

# Bounded lookback windows keep features consistent between training and prediction.
_LOOKBACK_DAYS = (30, 90, 180)


def repeat_purchase_chances(
    sales: DataFrame, cutoff: date, horizon_days: int = QUARTER_DAYS
) -> DataFrame:
    """Predict the purchase probability within the horizon for each customer seen before ``cutoff``.

    A logistic regression is trained with the cutoff shifted back by one horizon, so no data from
    ``cutoff`` onwards leaks into ``probability``. ``bought_again`` is the observed outcome.
    """
    purchase_days = materialize(
        filter_valid_timestamps(sales)
        .select("customer_id", utc_date(F.col("invoice_ts")).alias("day"))
        .distinct()
    )
    training_cutoff = cutoff - timedelta(days=horizon_days)
    training = materialize(
        _build_examples(
            purchase_days.where(F.col("day") < cutoff), training_cutoff, horizon_days
        )
    )
    customers = _build_examples(purchase_days, cutoff, horizon_days)

    num_examples, num_positives = training.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < num_positives < num_examples:
        labelled = training.withColumn("label", F.col("bought_again").cast("double"))
        model = LogisticRegression(regParam=0.02, tol=1e-5).fit(labelled)
        customers = model.transform(customers)
        probability = vector_to_array("probability")[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    return customers.select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )


def _build_examples(
    purchase_days: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build each customer's features from before ``cutoff`` and label from the horizon after it."""
    days_ago = F.datediff(F.lit(cutoff), "day")
    past_days_ago = F.when(days_ago > 0, days_ago)
    max_lookback = max(_LOOKBACK_DAYS)
    recency = F.least(F.min(past_days_ago), F.lit(max_lookback))
    tenure = F.least(F.max(past_days_ago), F.lit(max_lookback))
    active_days = [F.count_if(past_days_ago <= lookback) for lookback in _LOOKBACK_DAYS]
    missed_purchases = recency * active_days[-1] / tenure
    features = [
        *map(F.log1p, [recency, tenure, missed_purchases, *active_days]),
        recency / max_lookback,
    ]
    return (
        purchase_days.groupBy("customer_id")
        .agg(
            F.min(past_days_ago).alias("recency_days"),
            F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("bought_again"),
            F.array(*features).alias("features"),
        )
        .where(F.col("recency_days").isNotNull())
        .withColumn("features", array_to_vector("features"))
    )
