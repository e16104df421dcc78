"""Machine learning queries. Predictive models use the most recent data as a holdout set."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.times import utc_date
from tallymill.models import clusters, topics
from tallymill.models.demand import demand_forecast
from tallymill.models.recommendations import recommend_products
from tallymill.models.repeat_purchase import repeat_purchase_chances
from tallymill.models.temperature import forecast_temperature
from tallymill.queries.common import (
    read_parsed_readings,
    read_clean_sales,
    cast_decimals_to_double,
)
from tallymill.sources.tables import read_repartitioned

# Cutoffs between the training and holdout periods.
CUSTOMER_CUTOFF = date(2024, 4, 1)
DEMAND_CUTOFF = date(2024, 6, 3)
TEMPERATURE_CUTOFF = datetime(2024, 3, 10, 6, tzinfo=UTC)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend."""
    return cast_decimals_to_double(
        clusters.cluster_customers(read_clean_sales(spark, data_dir))
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, training on sales before the last quarter."""
    in_training_period = utc_date(F.col("invoice_ts")) < CUSTOMER_CUTOFF
    return recommend_products(
        read_clean_sales(spark, data_dir).where(in_training_period)
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each existing customer's last-quarter purchase probability and actual outcome."""
    return repeat_purchase_chances(read_clean_sales(spark, data_dir), CUSTOMER_CUTOFF)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units sold per product for the last four weeks."""
    return demand_forecast(read_clean_sales(spark, data_dir), DEMAND_CUTOFF)


def sensor_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual 5-minute mean temperatures per sensor for the last six hours."""
    return forecast_temperature(
        read_parsed_readings(spark, data_dir), TEMPERATURE_CUTOFF
    )


def corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's topic distribution, with the top terms for each topic."""
    return topics.fit_topics(read_repartitioned(spark, data_dir, "corpus_lines"))
