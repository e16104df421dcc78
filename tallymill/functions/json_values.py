"""Strict, type-aware access to JSON lines through Spark's variant type.

``from_json`` coerces numbers to strings, returns partial results for malformed lines and ignores
trailing text. Validation needs to detect each of these cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.numbers import INTEGER_PATTERN

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_NUMERIC_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_object(line: Column) -> Column:
    """Parse a line as a variant, returning null unless it is exactly one JSON object.

    Duplicate keys are accepted only if the session enables ``ALLOW_DUPLICATE_KEYS_CONF``.

    The parser stops after the first value and ignores trailing text. To detect it, the line is
    parsed as ``[line,checksum]``: the checksum is the second element only if there is none.
    """
    checksum = F.xxhash64(line)
    wrapped = F.concat(
        F.lit("["), line, F.lit(","), checksum.cast("string"), F.lit("]")
    )

    def unwrap(parsed: Column) -> Column:
        is_single_value = F.try_variant_get(parsed, "$[1]", "bigint") == checksum
        is_object = line.startswith("{") | line.rlike(r"^\s*\{")
        return F.when(
            is_single_value & is_object, F.try_variant_get(parsed, "$[0]", "variant")
        )

    # Bind the result to a lambda argument so the JSON is parsed once despite being used twice.
    return F.transform(F.array(F.try_parse_json(wrapped)), unwrap)[0]


def get_field(value: Column, key: str) -> Column:
    """Return the field for ``key``, or null if it is missing or the value is not an object."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def object_to_map(value: Column) -> Column:
    """Convert a JSON object to a map, returning null for any other type."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return F.try_variant_get(value, "$", "array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, null, array or object."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(value.isNotNull(), "number")
    )


def string_value(value: Column) -> Column:
    """Return the unescaped value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def number_value(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    is_number = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(is_number, value.try_cast("double"))


def lenient_number(value: Column) -> Column:
    """Cast a JSON number or numeric string to a double."""
    text = string_value(value)
    parsed_number = F.when(text.rlike(_NUMERIC_PATTERN), text.try_cast("double"))
    return F.coalesce(number_value(value), parsed_number)


def lenient_integer(value: Column) -> Column:
    """Cast a JSON integer or a string of optionally signed digits to bigint; null on overflow."""
    is_integer = F.schema_of_variant(value) == "BIGINT"
    return F.when(
        is_integer | string_value(value).rlike(INTEGER_PATTERN),
        value.try_cast("bigint"),
    )
