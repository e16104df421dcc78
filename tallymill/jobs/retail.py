"""Jobs that build customer profiles, purchase histories and segments from retail CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.options import DEFAULT_FILE_OPTIONS, FileOptions
from tallymill.operators import customers, segments, sequences
from tallymill.operators.orders import nest_invoices
from tallymill.operators.sales import clean_sales
from tallymill.operators.segments import (
    GOLD_TIER,
    DEFAULT_SIZE_THRESHOLDS,
    SizeLimits,
    Tier,
)
from tallymill.plans.scratch import ScratchTable, scratch_scope
from tallymill.sources.parsing import parse_invoice_lines
from tallymill.sources.readers import read_invoice_lines, read_text
from tallymill.sources.schemas import INVOICE_COLUMNS
from tallymill.sources.writers import write_csv, write_json, write_table


def read_sales(
    spark: SparkSession, source: str, files: FileOptions = DEFAULT_FILE_OPTIONS
) -> DataFrame:
    """Read retail CSV files and return the cleaned sales."""
    lines = read_invoice_lines(spark, source, files.infer_schema, files.multi_line)
    return clean_sales(lines, files.time_format)


@scratch_scope()
def write_customer_reports(
    spark: SparkSession,
    source: str,
    profile_output: str | None = None,
    history_output: str | None = None,
    files: FileOptions = DEFAULT_FILE_OPTIONS,
) -> None:
    """Write the customer profile, the purchase history, or both, reading the input only once."""
    if not profile_output and not history_output:
        raise ValueError("name an output for the profile, for the history or for both")
    sales = read_sales(spark, source, files).drop("line_amount")
    if history_output:
        sales_table = ScratchTable(sales)
        history = sequences.build_purchase_history(sales_table)
        write_csv(
            history, history_output, files.single_file, compression=files.compression
        )
        sales = sales_table.rows
    if profile_output:
        profile = customers.customer_profile(sales)
        write_csv(
            profile, profile_output, files.single_file, compression=files.compression
        )


def write_order_sizes(
    spark: SparkSession,
    source: str,
    output: str,
    limits: SizeLimits = DEFAULT_SIZE_THRESHOLDS,
    files: FileOptions = DEFAULT_FILE_OPTIONS,
) -> None:
    """Write each invoice's total with its size label: Small, Medium, Large or Unknown."""
    invoices = segments.compute_invoice_totals(read_sales(spark, source, files))
    sizes = segments.order_sizes(invoices, limits)
    write_csv(sizes, output, files.single_file, compression=files.compression)


def write_loyal_customers(
    spark: SparkSession,
    source: str,
    output: str,
    tier: Tier = GOLD_TIER,
    files: FileOptions = DEFAULT_FILE_OPTIONS,
) -> None:
    """Write the customers who qualify for a loyalty tier, highest spend first."""
    spend = customers.customer_spend(
        read_sales(spark, source, files), round_lines=False
    )
    loyal_customers = segments.loyal_customers(spend, tier)
    write_csv(
        loyal_customers,
        output,
        files.single_file,
        segments.spend_sort_order(),
        files.compression,
    )


def write_tier_table(sales: DataFrame, table: str, tier: Tier = GOLD_TIER) -> DataFrame:
    """Overwrite a Parquet table with the customers who qualify for a tier and their spend."""
    spend = customers.customer_spend(sales, round_lines=False)
    return write_table(segments.loyal_customers(spend, tier), table)


@scratch_scope()
def write_tiered_invoices(
    spark: SparkSession,
    source: str,
    tiers: DataFrame,
    output: str,
    single_file: bool = False,
) -> None:
    """Write the invoice totals of new raw exports, left-joined to ``tiers`` by customer.

    ``tiers`` is any table with one row per ``customer_id``. Malformed lines are skipped, and
    customers without a tier get nulls.
    """
    sales = clean_sales(parse_invoice_lines(read_text(spark, source)))
    enriched = segments.join_loyalty_tiers(
        segments.compute_invoice_totals(sales), tiers, "left"
    )
    key_columns = ["invoice_no", "customer_id"]
    write_csv(
        enriched.select(*key_columns, *enriched.drop(*key_columns).columns),
        output,
        single_file,
    )


def combine_exports(
    spark: SparkSession,
    source: str,
    table: str,
    files: FileOptions = DEFAULT_FILE_OPTIONS,
) -> DataFrame:
    """Overwrite a typed invoice-line table with exports of any layout. Empty strings become null."""
    lines = read_invoice_lines(spark, source, files.infer_schema, files.multi_line)
    string_columns = [
        name for _, name, data_type in INVOICE_COLUMNS if data_type == "string"
    ]
    empty_to_null = {name: F.nullif(name, F.lit("")) for name in string_columns}
    return write_table(lines.withColumns(empty_to_null), table)


def publish_sales(sales: DataFrame, table: str) -> DataFrame:
    """Overwrite the Parquet table of cleaned sales, which any retail operator can use as input."""
    return write_table(sales, table)


def export_nested_orders(sales: DataFrame, output: str) -> None:
    """Write sales as JSON Lines orders, so that the order jobs can run on them."""
    write_json(nest_invoices(sales), output)
