"""Weekly demand forecasts per product."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import utc_date
from tallymill.models.regression import fit_lad_regression, prediction
from tallymill.operators.sales import filter_valid_timestamps
from tallymill.plans.scratch import materialize

# Lookback windows, in weeks, for the features: rolling medians of a product's weekly units.
_MEDIAN_WINDOWS = {f"median_{weeks}": weeks for weeks in (2, 4, 8, 16)}
# Forecast origins for training, in weeks before the latest possible training origin.
_TRAINING_LAGS = range(0, 13, 2)


def demand_forecast(sales: DataFrame, start: date, weeks: int = 4) -> DataFrame:
    """Return forecast and actual units for ``weeks`` weeks from ``start``.

    Only products sold before ``start`` are included. The forecast is a weighted combination of
    median weekly units over several lookback windows, which makes it robust to one-off bulk
    orders. The weights are fitted on earlier forecast origins across all products. No data from
    ``start`` onwards leaks into the forecast.
    """
    origins = [0, *(-weeks - lag for lag in _TRAINING_LAGS)]
    week = F.floor(F.datediff(utc_date(F.col("invoice_ts")), F.lit(start)) / 7).cast(
        "int"
    )
    # Older sales only establish that a product exists, so bucket them into a single week.
    min_week = min(origins) - max(_MEDIAN_WINDOWS.values()) - 1
    products = (
        filter_valid_timestamps(
            sales.where(F.col("stock_code").isNotNull() & (F.col("quantity") > 0))
        )
        .where(week < weeks)
        .groupBy("stock_code", F.greatest(week, F.lit(min_week)).alias("week"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy("stock_code")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("units")
        )
    )
    examples = materialize(_build_examples(products, origins, weeks))
    training = examples.where(F.col("origin") < 0)
    weights = fit_lad_regression(
        training, list(_MEDIAN_WINDOWS), "actual_units", small_error=1.0
    )
    return examples.where(F.col("origin") == 0).select(
        "stock_code",
        F.date_add(F.lit(start), 7 * F.col("ahead")).alias("week_start"),
        "actual_units",
        F.greatest(F.lit(0.0), prediction(weights)).alias("forecast_units"),
    )


def _build_examples(
    products: DataFrame, origins: Sequence[int], weeks: int
) -> DataFrame:
    """Build median features and weekly targets for the products sold before each origin."""
    origin = F.col("origin")

    def weekly_units(first: Column, last: Column) -> Column:
        return F.transform(
            F.sequence(first, last), lambda week: F.zeroifnull(F.col("units")[week])
        )

    medians = [
        F.sort_array(weekly_units(origin - lookback, origin - 1))[
            (lookback - 1) // 2
        ].alias(name)
        for name, lookback in _MEDIAN_WINDOWS.items()
    ]
    return (
        products.withColumn("origin", F.explode(F.lit(list(origins))))
        .where(F.array_min(F.map_keys("units")) < origin)
        .select(
            "stock_code",
            "origin",
            *medians,
            weekly_units(origin, origin + weeks - 1).alias("next"),
        )
        .select("*", F.posexplode_outer("next").alias("ahead", "actual_units"))
        .drop("next")
    )
