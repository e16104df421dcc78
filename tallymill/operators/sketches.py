"""Approximate aggregations using bounded-size sketches to avoid shuffling every value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import utc_date, utc_month
from tallymill.functions.words import ASCII_WORD_TOKENIZER, WordRule
from tallymill.operators.customers import spend
from tallymill.operators.sales import filter_valid_timestamps
from tallymill.operators.text import tokenize

# 2^14 HyperLogLog registers take at most 16 KiB and have a standard error of 0.8%.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

ACTIVITY_SPANS_DAYS = (1, 7, 30)
ORDER_AMOUNT_PERCENTILES = (25, 50, 75, 90, 99)
TEMPERATURE_PERCENTILES = (5, 50, 95)

# The frequent-items sketch's error is at most this factor * total count / max items tracked.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_BUCKETS = 256


def build_vocabulary_sketches(
    lines: DataFrame, rule: WordRule = ASCII_WORD_TOKENIZER
) -> DataFrame:
    """Return each file's exact ``total_words`` and an HLL ``sketch`` of its distinct words."""
    return (
        lines.select("file_name", F.explode_outer(rule.split("line")).alias("word"))
        .groupBy("file_name")
        .agg(
            F.count("word").alias("total_words"),
            F.hll_sketch_agg("word", HLL_BITS).alias("sketch"),
        )
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate the vocabulary size per file and for the whole corpus (null ``file_name``)."""
    merge_aggs = [
        F.zeroifnull(F.sum("total_words")).alias("total_words"),
        _union_sketches("sketch"),
    ]
    # Pre-aggregate by hash bucket to bound the final task's input, regardless of the file count.
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(_MERGE_BUCKETS))
    corpus = sketches.groupBy(bucket).agg(*merge_aggs).agg(*merge_aggs)
    return sketches.unionByName(corpus, allowMissingColumns=True).select(
        "file_name",
        "total_words",
        F.hll_sketch_estimate("sketch").alias("unique_estimate"),
    )


def _union_sketches(sketch: Column | str) -> Column:
    return F.hll_union_agg(sketch, allowDifferentLgConfigK=True).alias("sketch")


def find_frequent_words(
    lines: DataFrame, min_support: float = 0.001, rule: WordRule = ASCII_WORD_TOKENIZER
) -> DataFrame:
    """Find all words with a relative frequency of at least ``min_support``.

    False positives are possible, but never below half of ``min_support``. The sketch is sized so
    that the count error is at most ``min_support / 4`` times the total word count. Only one sketch
    per task is shuffled.
    """
    max_items = math.ceil(_FREQUENT_ITEMS_ERROR * 4 / min_support)
    # Derive the bucket from the input file and offset so it is stable across task retries.
    split_hash = F.xxhash64(F.input_file_name(), F.input_file_block_start())
    top_words = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {max_items})"
    )
    return (
        tokenize(
            lines.select(
                "line", F.pmod(split_hash, F.lit(_MERGE_BUCKETS)).alias("lane")
            ),
            rule=rule,
        )
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_items})").alias("sketch"),
            F.count("*").alias("words"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit("all"))
        .agg(top_words.alias("top"), F.sum("words").alias("total_words"))
        .select(F.inline("top").alias("word", "count_estimate"), "total_words")
        .where(F.col("count_estimate") >= 0.75 * min_support * F.col("total_words"))
    )


def build_customer_sketches(sales: DataFrame) -> DataFrame:
    """Return each date's exact ``sale_count`` and an HLL ``sketch`` of its distinct customers."""
    return (
        filter_valid_timestamps(sales)
        .groupBy(utc_date(F.col("invoice_ts")).alias("sale_date"))
        .agg(
            F.count("*").alias("sale_count"),
            F.hll_sketch_agg("customer_id", HLL_BITS).alias("sketch"),
        )
    )


def estimate_active_customers(
    sketches: DataFrame, spans_days: Sequence[int] = ACTIVITY_SPANS_DAYS
) -> DataFrame:
    """Estimate distinct customers over trailing windows ending on each date with sales."""
    day_offset = F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    estimates = [
        F.max(F.when(F.col("span") == span, F.hll_sketch_estimate("sketch"))).alias(
            f"customers_{span}d"
        )
        for span in spans_days
    ]
    return (
        sketches.withColumn("span", F.explode(F.lit(list(spans_days))))
        .withColumn("age", day_offset)
        .groupBy(F.date_add("sale_date", "age").alias("sale_date"), "span")
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("sale_count"))).alias("sales"),
            _union_sketches("sketch"),
        )
        .where(F.col("sales").isNotNull())
        .groupBy("sale_date")
        .agg(F.max("sales").alias("sale_count"), *estimates)
    )


def _approx_quantiles(column: str, percentiles: Sequence[int]) -> Column:
    probabilities = [pct / 100 for pct in percentiles]
    return F.percentile_approx(column, probabilities, QUANTILE_ACCURACY).alias(
        "quantiles"
    )


def estimate_order_amount_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = ORDER_AMOUNT_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of invoice totals per month and overall (null ``order_month``)."""
    estimate = F.get("quantiles", "index").alias("amount_estimate")
    return (
        filter_valid_timestamps(sales)
        .groupBy("invoice_no", "customer_id")
        .agg(
            spend(round_lines=False).cast("double").alias("total"),
            utc_month(F.min("invoice_ts")).alias("order_month"),
        )
        .where(F.col("total").isNotNull())
        .rollup("order_month")
        .agg(F.count("*").alias("invoices"), _approx_quantiles("total", percentiles))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "pct"))
        .select("order_month", "pct", "invoices", estimate)
    )


def estimate_temperature_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = TEMPERATURE_PERCENTILES
) -> DataFrame:
    """Estimate temperature percentiles per sensor, in columns named like ``p05``."""
    percentile_cols = [
        F.get("quantiles", i).alias(f"p{pct:02}") for i, pct in enumerate(percentiles)
    ]
    return (
        readings.where(F.col("temperature").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("temp_count"),
            _approx_quantiles("temperature", percentiles),
        )
        .select("sensor_id", "temp_count", *percentile_cols)
    )
