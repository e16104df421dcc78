"""Approximate queries that trade a bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.models.lookalikes import similar_customers
from tallymill.operators import sketches
from tallymill.operators.sensors import with_finite_temperature
from tallymill.plans.scratch import scratch_path
from tallymill.queries.common import read_clean_sales
from tallymill.sources.tables import read_repartitioned, read_table
from tallymill.sources.writers import write_table


def approx_unique_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per file, then estimate the vocabulary size of each file and the corpus."""
    sketch_df = sketches.build_vocabulary_sketches(
        read_repartitioned(spark, data_dir, "corpus_lines")
    )
    return sketches.estimate_vocabulary_sizes(
        write_table(sketch_df, scratch_path(spark, "sketches"))
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that make up at least 0.1% of the corpus, with estimated counts."""
    return sketches.find_frequent_words(read_table(spark, data_dir, "corpus_lines"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per date, then estimate active customers over 1-, 7- and 30-day windows."""
    sketch_df = sketches.build_customer_sketches(read_clean_sales(spark, data_dir))
    return sketches.estimate_active_customers(
        write_table(sketch_df, scratch_path(spark, "sketches"))
    )


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of invoice totals, per month and overall."""
    return sketches.estimate_order_amount_quantiles(read_clean_sales(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles for each sensor."""
    readings_df = with_finite_temperature(
        read_table(spark, data_dir, "sensor_readings")
    )
    return sketches.estimate_temperature_quantiles(readings_df)


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a lookalike with a similarity of at least 0.4 for each customer who has one.

    The search is approximate and may miss a few matches.
    """
    return similar_customers(read_clean_sales(spark, data_dir))
