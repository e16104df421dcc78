"""Command-line interface with one subcommand per batch job or stream."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import queries
from tallymill.functions.times import INVOICE_TIME_FORMAT
from tallymill.functions.words import ASCII_WORD_PATTERN, STOP_WORDS, WordRule
from tallymill.jobs import loads, orders, retail, text
from tallymill.jobs.options import FileOptions
from tallymill.jobs.refresh import CustomerSummary, WordTotals
from tallymill.jobs.sensors import ReadingArchive, backfill_windows
from tallymill.operators.segments import (
    GOLD_TIER,
    DEFAULT_SIZE_THRESHOLDS,
    SizeLimits,
    Tier,
)
from tallymill.operators.sensor_history import (
    DEFAULT_HEAT_THRESHOLDS,
    HeatLimits,
    compute_baselines,
)
from tallymill.operators.sensors import WATERMARK_DELAY, with_finite_temperature
from tallymill.operators.text import TOP_WORDS
from tallymill.session import build_session
from tallymill.sources import readers
from tallymill.sources.dated import ROWS_PER_FILE
from tallymill.sources.filesystem import is_subpath
from tallymill.sources.tables import stream_deliveries
from tallymill.sources.writers import write_table
from tallymill.streaming import alerts, sensors
from tallymill.streaming.heat import start_heat_alerts
from tallymill.streaming.late_data import replay_tumbling_stats
from tallymill.streaming.loads import start_sensor_load
from tallymill.streaming.loyalty import start_tier_changes
from tallymill.streaming.monitor import STATUS_QUERY, SensorMonitor, query_monitor
from tallymill.streaming.products import start_product_summary
from tallymill.streaming.runner import CONTINUOUS, StreamOptions
from tallymill.streaming.words import start_word_counts

_Argument = tuple[str, dict[str, object]]
_Run = Callable[[SparkSession, Namespace], None]
_COMMAND_REGISTRY: dict[_Run, tuple[_Argument, ...]] = {}


def _argument(name: str, help_text: str, **kwargs: object) -> _Argument:
    if "default" in kwargs:
        help_text += " (default: %(default)s)"
    return name, {"help": help_text, **kwargs}


def _register_command(*arguments: _Argument) -> Callable[[_Run], _Run]:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(handler: _Run) -> _Run:
        _COMMAND_REGISTRY[handler] = arguments
        return handler

    return register


_SOURCE = _argument("source", "input file, folder or glob")
_PATHS = (_SOURCE, _argument("output", "output folder"))
_BATCH_NO = _argument("--batch-no", "number of this delivery", type=int, required=True)
_WORD_ARGS = (
    _argument(
        "--word-pattern", "what a lower-cased word matches", default=ASCII_WORD_PATTERN
    ),
    _argument(
        "--stop-words", "words that are not counted", nargs="*", default=STOP_WORDS
    ),
)
_INFER_SCHEMA = _argument(
    "--infer-schema", "find columns and types from the data", action="store_true"
)
_SINGLE_FILE = _argument("--single-file", "write one part file", action="store_true")
_RETAIL_CSV_ARGS = (
    _INFER_SCHEMA,
    _argument("--multi-line", "allow line breaks inside quotes", action="store_true"),
    _argument("--time-format", "pattern of InvoiceDate", default=INVOICE_TIME_FORMAT),
)
_TIER_ARGS = (
    _argument("--tier", "name of the tier", default=GOLD_TIER.name),
    _argument(
        "--threshold", "spend to exceed", type=float, default=GOLD_TIER.threshold
    ),
)
_STREAM_ARGS = (
    _argument("source", "folder in which files arrive"),
    _argument("output", "folder for the table and the checkpoint"),
    _argument(
        "--until-done", "end once the present input is processed", action="store_true"
    ),
    _argument("--interval", "how often to look for input", default=CONTINUOUS.interval),
    _argument("--state-partitions", "partitions of the stream's state", type=int),
)
_LATENESS = _argument(
    "--lateness", "how late a reading may be", default=WATERMARK_DELAY
)

_UNWATERMARKED_STREAMS = {
    "running": sensors.start_running_stats,
    "latest": sensors.start_latest_reading,
}
_WATERMARKED_STREAMS = {
    "tumbling": sensors.start_tumbling_stats,
    "sliding": sensors.start_sliding_stats,
    "hourly": sensors.start_hourly_rollup,
    "sessions": sensors.start_sessions,
    "hottest": sensors.start_hottest,
    "dedup": sensors.start_dedup,
}


def _rule(args: Namespace) -> WordRule:
    return WordRule(args.word_pattern, tuple(args.stop_words))


def _files(args: Namespace) -> FileOptions:
    options = {
        name: value for name, value in vars(args).items() if hasattr(FileOptions, name)
    }
    return FileOptions(**options)


def _build_stream_options(args: Namespace) -> StreamOptions:
    return StreamOptions(args.until_done, args.interval, args.state_partitions)


@_register_command(*_PATHS, *_WORD_ARGS)
def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count the words of text files into word-tab-count files."""
    text.count_words(spark, args.source, args.output, _rule(args))


@_register_command(*_PATHS)
def word_lengths(spark: SparkSession, args: Namespace) -> None:
    """From word-count files, write the occurrences of each word length."""
    text.count_lengths(spark, args.source, args.output)


@_register_command(
    *_PATHS, _argument("--top", "words to list", type=int, default=TOP_WORDS)
)
def word_report(spark: SparkSession, args: Namespace) -> None:
    """From word-count files, write the most frequent words and the totals."""
    text.write_report(spark, args.source, args.output, args.top)


@_register_command(*_PATHS, *_WORD_ARGS)
def text_analysis(spark: SparkSession, args: Namespace) -> None:
    """Write word counts, lengths and the report; a restart skips finished stages."""
    text.analyse_text(spark, args.source, args.output, _rule(args))


@_register_command(*_PATHS)
def merge_counts(spark: SparkSession, args: Namespace) -> None:
    """Compact files of partial word counts into one total per word."""
    skipped = text.compact_counts(readers.read_text(spark, args.source), args.output)
    print(f"Skipped lines: {skipped}")


@_register_command(
    *_PATHS, _argument("--initial", "word-count files to start from"), *_WORD_ARGS
)
def refresh_words(spark: SparkSession, args: Namespace) -> None:
    """Add the text files that are not counted yet to stored word totals."""
    totals = WordTotals(spark, args.output, _rule(args))
    if args.initial:
        totals.initialise(readers.read_counts(spark, args.initial))
    totals.refresh(readers.read_text(spark, args.source))


@_register_command(
    _SOURCE,
    _argument("--profile", "output folder for the customer profile"),
    _argument("--history", "output folder for the purchase history"),
    *_RETAIL_CSV_ARGS,
    _SINGLE_FILE,
)
def customers(spark: SparkSession, args: Namespace) -> None:
    """From retail CSV files, write the customer profile, the purchase history or both."""
    retail.write_customer_reports(
        spark, args.source, args.profile, args.history, _files(args)
    )


@_register_command(
    *_PATHS,
    _argument(
        "--small-below",
        "end of Small",
        type=float,
        default=DEFAULT_SIZE_THRESHOLDS.small_below,
    ),
    _argument(
        "--medium-up-to",
        "end of Medium",
        type=float,
        default=DEFAULT_SIZE_THRESHOLDS.medium_up_to,
    ),
    *_RETAIL_CSV_ARGS,
    _SINGLE_FILE,
)
def order_sizes(spark: SparkSession, args: Namespace) -> None:
    """From retail CSV files, write each invoice's total and size."""
    thresholds = SizeLimits(args.small_below, args.medium_up_to)
    retail.write_order_sizes(spark, args.source, args.output, thresholds, _files(args))


@_register_command(*_PATHS, *_TIER_ARGS, *_RETAIL_CSV_ARGS, _SINGLE_FILE)
def loyal_customers(spark: SparkSession, args: Namespace) -> None:
    """From retail CSV files, write the customers who hold a tier."""
    tier = Tier(args.tier, args.threshold)
    retail.write_loyal_customers(spark, args.source, args.output, tier, _files(args))


@_register_command(
    *_PATHS,
    _argument("--tier-table", "Parquet table with a row per member", required=True),
    _argument(
        "--past", "earlier retail CSV files from which to rebuild the tier table first"
    ),
    *_TIER_ARGS,
    _SINGLE_FILE,
)
def tier_invoices(spark: SparkSession, args: Namespace) -> None:
    """From new retail CSV files, write each invoice with its customer's tier."""
    if args.past:
        past_sales = retail.read_sales(spark, args.past)
        tier = Tier(args.tier, args.threshold)
        retail.write_tier_table(past_sales, args.tier_table, tier)
    tiers = spark.read.parquet(args.tier_table)
    retail.write_tiered_invoices(
        spark, args.source, tiers, args.output, args.single_file
    )


@_register_command(*_PATHS, *_RETAIL_CSV_ARGS[:2])
def combine_exports(spark: SparkSession, args: Namespace) -> None:
    """Combine retail CSV files of different layouts into one typed Parquet table."""
    retail.combine_exports(spark, args.source, args.output, _files(args))


@_register_command(*_PATHS, *_RETAIL_CSV_ARGS)
def publish_sales(spark: SparkSession, args: Namespace) -> None:
    """From retail CSV files, write the cleaned sales as a Parquet table."""
    retail.publish_sales(
        retail.read_sales(spark, args.source, _files(args)), args.output
    )


@_register_command(*_PATHS, *_RETAIL_CSV_ARGS)
def export_orders(spark: SparkSession, args: Namespace) -> None:
    """From retail CSV files, write the invoices as nested JSON orders."""
    retail.export_nested_orders(
        retail.read_sales(spark, args.source, _files(args)), args.output
    )


@_register_command(*_PATHS, _BATCH_NO)
def refresh_customers(spark: SparkSession, args: Namespace) -> None:
    """Merge one retail CSV export into the stored summary per customer."""
    invoice_lines = readers.read_invoice_lines(spark, args.source)
    CustomerSummary(spark, args.output).refresh(
        invoice_lines.withColumn("batch_no", F.lit(args.batch_no))
    )


@_register_command(*_PATHS, _INFER_SCHEMA, _SINGLE_FILE)
def product_summary(spark: SparkSession, args: Namespace) -> None:
    """From nested JSON orders, write units, orders and revenue per product."""
    orders.write_product_summary(spark, args.source, args.output, _files(args))


@_register_command(
    *_PATHS,
    _argument("--products", "the only ids to list", nargs="+"),
    _INFER_SCHEMA,
    _SINGLE_FILE,
)
def product_pivot(spark: SparkSession, args: Namespace) -> None:
    """From nested JSON orders, write the table of units by customer and product."""
    file_options = _files(args)
    orders.write_customer_product_pivot(
        spark, args.source, args.output, args.products, file_options
    )


@_register_command(*_PATHS, _BATCH_NO)
def load_invoices(spark: SparkSession, args: Namespace) -> None:
    """Load a delivery of retail CSV files into a typed table and a quarantine."""
    loads.load_invoices(
        readers.read_delivery(spark, args.source, args.batch_no), args.output
    )


@_register_command(*_PATHS, _BATCH_NO)
def load_orders(spark: SparkSession, args: Namespace) -> None:
    """Load a delivery of JSON orders into a nested table and a quarantine."""
    loads.load_orders(
        readers.read_delivery(spark, args.source, args.batch_no), args.output
    )


@_register_command(
    *_PATHS, _BATCH_NO, _argument("--initial", "JSON orders to start from")
)
def merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of new and corrected JSON orders into the stored orders."""
    store = loads.OrderStore(spark, args.output)
    if args.initial:
        store.initialise(readers.read_orders(spark, args.initial))
    store.merge(readers.read_delivery(spark, args.source, args.batch_no))


@_register_command(
    *_PATHS,
    _BATCH_NO,
    _argument("--initial", "JSON orders to start from", required=True),
)
def order_adjustments(spark: SparkSession, args: Namespace) -> None:
    """Enter in a ledger the units and revenue that a delivery of JSON orders changes."""
    lines = readers.read_delivery(spark, args.source, args.batch_no)
    loads.write_order_adjustments(
        readers.read_orders(spark, args.initial), lines, args.output
    )


@_register_command(*_PATHS, _BATCH_NO)
def archive_readings(spark: SparkSession, args: Namespace) -> None:
    """Append a delivery of sensor files to the archive of readings, which is divided by date."""
    raw_readings = readers.read_sensor_files(spark, args.source)
    ReadingArchive(spark, args.output).add_delivery(args.batch_no, raw_readings)


@_register_command(
    _argument("table", "folder of the archive"),
    _argument("--rows-per-file", "size to aim at", type=int, default=ROWS_PER_FILE),
)
def compact_readings(spark: SparkSession, args: Namespace) -> None:
    """Compact the archive's small files, and list the old folders that may now be deleted."""
    archive = ReadingArchive(spark, args.table)
    print(f"Compacted dates: {len(archive.compact(args.rows_per_file))}")
    print(*archive.retired_folders(), sep="\n")


@_register_command(
    *_PATHS,
    _argument("--first-date", "first date to replace", type=date.fromisoformat),
    _argument("--last-date", "last date to replace", type=date.fromisoformat),
)
def sensor_backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the tumbling and sliding windows from stored sensor files."""
    raw_readings = readers.read_sensor_files(spark, args.source)
    backfill_windows(raw_readings, args.output, args.first_date, args.last_date)


@_register_command(*_PATHS, _LATENESS)
def sensor_replay(spark: SparkSession, args: Namespace) -> None:
    """Replay a Parquet table of readings by batch_no, and list the deliveries that lose some."""
    readings = spark.read.parquet(args.source)
    result = replay_tumbling_stats(readings, args.output, args.lateness)
    late_data_batches = sorted(
        row.batch_no for row in result.deliveries.where("dropped_late_data").collect()
    )
    print(f"Deliveries with dropped readings: {late_data_batches}")


@_register_command(*_STREAM_ARGS)
def sensor_monitor(spark: SparkSession, args: Namespace) -> None:
    """Run the running, tumbling and sliding sensor streams, and show their tables at the end."""
    with SensorMonitor(
        spark, args.source, args.output, _build_stream_options(args)
    ) as monitor:
        monitor.wait()
    for kind in monitor.streams:
        print(monitor.table_name(kind))
        monitor.report(kind).show(truncate=False)


@_register_command(
    _argument("monitor", "output folder of a running or stopped sensor-monitor"),
    _argument("--sql", "query on the tables sensor_{running,tumbling,sliding}_stats"),
    _argument("--rows", "rows to show", type=int, default=20),
)
def sensor_status(spark: SparkSession, args: Namespace) -> None:
    """Show what a sensor monitor's tables hold now, or run SQL on them, without stopping it."""
    query_monitor(spark, args.monitor, args.sql or STATUS_QUERY).show(
        args.rows, truncate=False
    )


@_register_command(
    _argument(
        "kind", "which stream", choices=[*_UNWATERMARKED_STREAMS, *_WATERMARKED_STREAMS]
    ),
    *_STREAM_ARGS,
    _LATENESS,
)
def sensor_stream(spark: SparkSession, args: Namespace) -> None:
    """Run one stream of statistics over arriving sensor files."""
    common_args = (
        readers.stream_sensor_files(spark, args.source),
        args.output,
        _build_stream_options(args),
    )
    if args.kind in _WATERMARKED_STREAMS:
        _WATERMARKED_STREAMS[args.kind](*common_args, args.lateness).result()
    else:
        _UNWATERMARKED_STREAMS[args.kind](*common_args).result()


@_register_command(*_STREAM_ARGS)
def sensor_load(spark: SparkSession, args: Namespace) -> None:
    """Stream sensor files into a table divided by date, and a quarantine."""
    start_sensor_load(
        readers.stream_text(spark, args.source),
        args.output,
        _build_stream_options(args),
    ).result()


@_register_command(
    *_STREAM_ARGS,
    _argument(
        "--open-above",
        "degrees",
        type=float,
        default=DEFAULT_HEAT_THRESHOLDS.open_above,
    ),
    _argument(
        "--clear-below",
        "degrees",
        type=float,
        default=DEFAULT_HEAT_THRESHOLDS.clear_below,
    ),
)
def heat_alerts(spark: SparkSession, args: Namespace) -> None:
    """Open and clear heat alerts as sensor files arrive."""
    raw_readings = readers.stream_sensor_files(spark, args.source)
    thresholds = HeatLimits(args.open_above, args.clear_below)
    start_heat_alerts(
        raw_readings, args.output, _build_stream_options(args), thresholds
    ).result()


@_register_command(
    *_STREAM_ARGS, _argument("--baseline", "earlier sensor files", required=True)
)
def baseline_alerts(spark: SparkSession, args: Namespace) -> None:
    """Store the arriving readings that are unusual for their sensor's history."""
    baselines = compute_baselines(
        with_finite_temperature(readers.read_sensor_files(spark, args.baseline))
    )
    raw_readings = readers.stream_sensor_files(spark, args.source)
    alerts.start_baseline_alerts(
        raw_readings, baselines, args.output, _build_stream_options(args)
    ).result()


@_register_command(*_STREAM_ARGS, *_WORD_ARGS)
def word_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep word counts current as text files arrive."""
    lines = readers.stream_text(spark, args.source)
    start_word_counts(
        lines, args.output, _build_stream_options(args), _rule(args)
    ).result()


@_register_command(*_STREAM_ARGS, *_TIER_ARGS)
def loyalty_stream(spark: SparkSession, args: Namespace) -> None:
    """Store tier changes as folders of Parquet invoice lines arrive."""
    lines = stream_deliveries(spark, args.source, "invoice_lines")
    start_tier_changes(
        lines, args.output, _build_stream_options(args), Tier(args.tier, args.threshold)
    ).result()


@_register_command(*_STREAM_ARGS)
def product_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the product summary current as folders of Parquet order lines arrive."""
    lines = stream_deliveries(spark, args.source, "order_drops")
    start_product_summary(lines, args.output, _build_stream_options(args)).result()


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in ``tallymill.queries``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            defined_in_query_module = (
                module_info.name != "common" and function.__module__ == module.__name__
            )
            has_query_signature = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if (
                defined_in_query_module
                and has_query_signature
                and not name.startswith("_")
            ):
                queries_by_name[name] = function
    return queries_by_name


@_register_command(
    _argument(
        "name", "one of those below", choices=get_builtin_queries(), metavar="name"
    ),
    _argument("data_dir", "folder of the Parquet tables"),
    _argument(
        "--output", "write the result here as Parquet instead of showing its first rows"
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = get_builtin_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="tallymill",
        description="Text, retail, order and sensor analytics as Spark jobs.",
    )
    subcommands = parser.add_subparsers(metavar="command", required=True)
    for handler, arguments in _COMMAND_REGISTRY.items():
        name = handler.__name__.replace("_", "-")
        subcommand = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument, kwargs in arguments:
            subcommand.add_argument(argument, **kwargs)
        subcommand.set_defaults(run=handler, command=name)

    query_help = (
        f"  {name}\n      {query_fn.__doc__}"
        for name, query_fn in get_builtin_queries().items()
    )
    subcommands.choices["query"].epilog = "\n".join(["queries:", *query_help])
    subcommands.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def _validate_output_path(spark: SparkSession, args: Namespace) -> None:
    """Exit if an output path contains an input path, since outputs are overwritten."""
    get_arg = vars(args).get
    input_args = ["source", "initial", "baseline", "data_dir", "past"]
    output_args = ["output", "profile", "history"]
    (output_args if get_arg("past") else input_args).append("tier_table")
    for source in filter(None, map(get_arg, input_args)):
        for output in filter(None, map(get_arg, output_args)):
            if is_subpath(spark, source, output):
                raise SystemExit(
                    f"the output {output} would replace the input {source}"
                )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    spark = build_session(f"tallymill {args.command}")
    _validate_output_path(spark, args)
    args.run(spark, args)
