"""Infer data types from raw files to detect schema drift in incoming batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions import json_values as json
from tallymill.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from tallymill.plans.scratch import materialize
from tallymill.sources.parsing import parse_json_lines, split_invoice_lines
from tallymill.sources.schemas import INVOICE_HEADERS

# Ordered from narrowest to widest: each type can hold the values of those before it.
CSV_TYPES = ("int", "bigint", "double", "string")


def _narrowest_type_index(field: Column) -> Column:
    """Return the ``CSV_TYPES`` index of the narrowest type that fits a field; null for null input."""
    trimmed = F.trim(field)
    return (
        F.when(~trimmed.rlike(DECIMAL_PATTERN), CSV_TYPES.index("string"))
        .when(~trimmed.rlike(INTEGER_PATTERN), CSV_TYPES.index("double"))
        .when(trimmed.try_cast("int").isNotNull(), CSV_TYPES.index("int"))
        .when(trimmed.try_cast("bigint").isNotNull(), CSV_TYPES.index("bigint"))
        .when(trimmed.isNotNull(), CSV_TYPES.index("double"))
    )


def infer_invoice_column_types(lines: DataFrame) -> DataFrame:
    """Infer the type of each column in raw retail CSV lines, per file and across all files."""

    def get_type_name(index: Column) -> Column:
        return F.get(F.lit(list(CSV_TYPES)), index)

    file_types = materialize(
        split_invoice_lines(lines)
        .select("file_name", F.posexplode("fields").alias("position", "field"))
        .withColumn("field", F.nullif("field", F.lit("")))
        .groupBy("file_name", "position")
        .agg(
            F.count_if(F.col("field").isNull()).alias("empty_fields"),
            F.max(_narrowest_type_index(F.col("field"))).alias("type_index"),
        )
    )
    # Small enough to broadcast: one row for each of the eight columns.
    overall_types = file_types.groupBy("position").agg(
        get_type_name(F.max("type_index")).alias("overall_type")
    )
    return file_types.join(F.broadcast(overall_types), "position").select(
        "file_name",
        F.get(F.lit(list(INVOICE_HEADERS)), "position").alias("column_name"),
        "empty_fields",
        get_type_name(F.col("type_index")).alias("file_type"),
        "overall_type",
    )


def infer_order_field_types(lines: DataFrame) -> DataFrame:
    """Profile order and product fields in raw JSON lines by type, with counts and first batch seen."""

    def extract_field_types(value: Column, prefix: str) -> Column:
        fields = F.transform(
            F.map_entries(json.object_to_map(value)),
            lambda entry: F.struct(
                F.concat(F.lit(prefix), entry["key"]).alias("field_path"),
                json.json_type(entry["value"]).alias("json_type"),
            ),
        )
        return F.coalesce(fields, F.array())

    document = F.col("document")
    products = json.elements(json.get_field(document, "products"))
    product_fields = F.flatten(
        F.transform(products, lambda item: extract_field_types(item, "products[]."))
    )
    all_fields = F.concat(
        extract_field_types(document, ""), F.coalesce(product_fields, F.array())
    )
    # Emit each line's keys twice, with and without duplicates, so that both counts come from a
    # single low-cardinality aggregation by field and type.
    field_lists = F.posexplode(F.array("keys", F.array_distinct("keys"))).alias(
        "distinct", "listing"
    )
    return (
        parse_json_lines(lines)
        .select("batch_no", all_fields.alias("keys"))
        .select("batch_no", field_lists)
        .select("batch_no", "distinct", F.inline("listing"))
        .groupBy("field_path", "json_type")
        .agg(
            F.count_if(F.col("distinct") == 0).alias("value_count"),
            F.count_if(F.col("distinct") == 1).alias("line_count"),
            F.min("batch_no").alias("first_batch_no"),
        )
    )
