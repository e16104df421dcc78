"""Clean invoice lines into the ``sales`` DataFrame used by every retail analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import amount, round_to_cents
from tallymill.functions.times import INVOICE_TIME_FORMAT, parse_time
from tallymill.plans.evaluation import filter_not_null
from tallymill.sources.schemas import INVOICE_NAMES

# Invoice number prefix that marks a cancellation. Matched case-sensitively and without trimming.
CANCELLATION_PREFIX = "C"


def is_cancellation() -> Column:
    """Return whether a line is a cancellation, or null if it has no invoice number."""
    return F.col("invoice_no").startswith(CANCELLATION_PREFIX)


def is_valid_sale() -> Column:
    """Return whether a line has a customer id and an invoice number and is not a cancellation."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("invoice_no").isNotNull()
        & ~is_cancellation()
    )


def with_timestamp_and_amounts(
    lines: DataFrame, time_format: str = INVOICE_TIME_FORMAT
) -> DataFrame:
    """Add ``invoice_ts``, the exact ``line_amount``, and ``total_amount`` rounded to cents."""
    line_amount = amount(F.col("quantity"), F.col("unit_price"))
    return lines.withColumns(
        {
            "invoice_ts": parse_time(F.col("invoice_date"), time_format),
            "line_amount": line_amount,
            "total_amount": round_to_cents(line_amount),
        }
    )


def clean_sales(lines: DataFrame, time_format: str = INVOICE_TIME_FORMAT) -> DataFrame:
    """Filter to valid sales, and add the parsed timestamp and both amount columns.

    Cancellations are dropped, not netted against sales. Duplicate lines are kept, as are lines with
    an unparseable date or with a null, zero or negative quantity or price.
    """
    return with_timestamp_and_amounts(lines.where(is_valid_sale()), time_format)


def filter_valid_timestamps(sales: DataFrame) -> DataFrame:
    """Return the sales with a non-null ``invoice_ts``."""
    return filter_not_null(sales, "invoice_ts")


def audit_invoice_lines(
    lines: DataFrame, time_format: str = INVOICE_TIME_FORMAT
) -> DataFrame:
    """Count dropped lines by reason and data quality issues in the remaining lines, per batch.

    The three drop reasons and ``kept`` sum to ``line_count``. The quality issue counts may overlap.
    """

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    has_customer = F.col("customer_id").isNotNull()
    quantity = F.col("quantity")
    price = F.col("unit_price")
    has_invalid_ts = parse_time(F.col("invoice_date"), time_format).isNull()
    return (
        lines.groupBy("batch_no", *INVOICE_NAMES)
        .agg(F.count("*").alias("copies"))
        .groupBy("batch_no")
        .agg(
            F.sum("copies").alias("line_count"),
            count_lines_where(~has_customer).alias("anonymous"),
            count_lines_where(has_customer & F.col("invoice_no").isNull()).alias(
                "no_invoice"
            ),
            count_lines_where(has_customer & is_cancellation()).alias("cancelled"),
            count_lines_where(is_valid_sale()).alias("kept"),
            count_lines_where(is_valid_sale() & has_invalid_ts).alias("no_time"),
            count_lines_where(
                is_valid_sale() & (quantity.isNull() | price.isNull())
            ).alias("no_amount"),
            count_lines_where(is_valid_sale() & ((quantity <= 0) | (price <= 0))).alias(
                "not_positive"
            ),
            (count_lines_where(is_valid_sale()) - F.count_if(is_valid_sale())).alias(
                "repeats"
            ),
        )
    )
