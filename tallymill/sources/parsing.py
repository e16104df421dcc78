"""Parse and validate raw lines from batch or streaming DataFrames with a ``line`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions import json_values as json
from tallymill.functions.csv_fields import split_fields
from tallymill.functions.numbers import parse_double, parse_integer_part
from tallymill.functions.words import is_blank
from tallymill.plans.evaluation import filter_not_null, with_column_once
from tallymill.sources.schemas import INVOICE_COLUMNS, INVOICE_HEADERS

# Load statuses for accepted and quarantined lines.
LOADED, REJECTED = "loaded", "rejected"

# Accepted JSON keys for the customer name in raw orders, in order of precedence.
CUSTOMER_NAME_KEYS = ("customer_name", "Customer_name")


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Parse tab-separated lines into ``word, word_count``; the count is null if malformed.

    The word is everything before the first tab, unmodified. The rest must be a single 64-bit
    integer, optionally signed or padded, so a third field makes the line malformed.
    """
    digits = F.regexp_extract("line", r"(?U)^[^\t]*+\t\s*+([+-]?[0-9]++)\s*+\z", 1)
    return lines.select(
        F.substring_index("line", "\t", 1).alias("word"),
        digits.try_cast("bigint").alias("word_count"),
    )


def parse_valid_counts(lines: DataFrame) -> DataFrame:
    """Parse tab-separated lines into ``word, word_count``, dropping malformed lines."""
    return filter_not_null(parse_count_lines(lines), "word_count")


def split_invoice_lines(lines: DataFrame) -> DataFrame:
    """Drop blank and header lines and add an array of eight ``fields``, or null if malformed."""
    line = F.col("line")
    records = lines.where(~is_blank(line) & (line != ",".join(INVOICE_HEADERS)))
    return with_column_once(records, "fields", split_fields(line, len(INVOICE_HEADERS)))


def parse_invoice_lines(lines: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the eight typed columns of a retail export.

    A line is well formed if it has eight fields and no unclosed quotes. An unparseable number
    becomes null but does not make the line malformed.
    """

    def parse_field(position: int, dtype: str) -> Column:
        text = F.get("fields", position)
        if dtype == "string":
            return F.nullif(text, F.lit(""))
        return (
            parse_double(text) if dtype == "double" else parse_integer_part(text, dtype)
        )

    columns = {
        name: parse_field(i, dtype)
        for i, (_, name, dtype) in enumerate(INVOICE_COLUMNS)
    }
    records = split_invoice_lines(lines).withColumn(
        "well_formed", F.col("fields").isNotNull()
    )
    return records.withColumns(columns).drop("fields")


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add the parsed ``document``, or null if a line is not a JSON object.

    Duplicate keys resolve to the last value. Spark only supports this through a setting read at
    execution time, so the setting is enabled on the session of ``lines`` and is not restored.
    """
    lines.sparkSession.conf.set(json.ALLOW_DUPLICATE_KEYS_CONF, True)
    non_blank_lines = lines.where(~is_blank(F.col("line")))
    return with_column_once(
        non_blank_lines, "document", json.parse_object(F.col("line"))
    )


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the nested order columns, which are all null for malformed lines.

    A line is well formed if it is one JSON object whose ``products`` is an array, null or missing.
    Values of the wrong type become null, except that quantities and prices may be quoted.
    """

    def get_field(name: str) -> Column:
        return json.get_field(F.col("document"), name)

    def parse_product(element: Column) -> Column:
        fields = F.struct(
            json.string_value(json.get_field(element, "product_id")).alias(
                "product_id"
            ),
            json.string_value(json.get_field(element, "name")).alias("name"),
            json.lenient_integer(json.get_field(element, "quantity")).alias("quantity"),
            json.lenient_number(json.get_field(element, "price")).alias("price"),
        )
        return F.when(~F.is_variant_null(element), fields)

    products = F.col("products")
    no_products = get_field("products").isNull() | F.is_variant_null(
        get_field("products")
    )
    columns = {
        "order_id": json.string_value(get_field("order_id")),
        "customer_name": F.coalesce(
            *(json.string_value(get_field(name)) for name in CUSTOMER_NAME_KEYS)
        ),
        "order_date": json.string_value(get_field("order_date")),
        "total_amount": json.number_value(get_field("total_amount")),
        "products": F.transform(products, parse_product),
    }
    well_formed = F.col("document").isNotNull() & (products.isNotNull() | no_products)
    return (
        with_column_once(
            parse_json_lines(lines), "products", json.elements(get_field("products"))
        )
        .withColumn("well_formed", well_formed)
        .withColumns(
            {
                name: F.when(F.col("well_formed"), value)
                for name, value in columns.items()
            }
        )
        .drop("document")
    )


def parse_sensor_lines(lines: DataFrame, any_id: bool = False) -> DataFrame:
    """Add ``well_formed``, ``sensor_id``, ``temperature`` and the unparsed ``reading_time``.

    A line is well formed if it is one JSON object. Values of the wrong type become null, except
    that ``any_id`` casts non-string sensor IDs, such as numbers, to strings.
    """
    document = F.col("document")
    sensor_id = json.get_field(document, "sensor_id")
    columns = {
        "well_formed": document.isNotNull(),
        "sensor_id": (
            sensor_id.try_cast("string") if any_id else json.string_value(sensor_id)
        ),
        "temperature": json.number_value(json.get_field(document, "temperature")),
        "reading_time": json.string_value(json.get_field(document, "timestamp")),
    }
    return parse_json_lines(lines).withColumns(columns).drop("document")
