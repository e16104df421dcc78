"""Readers for text, count, CSV and JSON files. A path may be a file, a directory or a glob."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallymill.functions.numbers import parse_integer_part
from tallymill.functions.words import is_blank
from tallymill.plans import ordered
from tallymill.plans.evaluation import with_column_once
from tallymill.plans.joins import lookup_join
from tallymill.plans.scratch import materialize
from tallymill.session import overridden
from tallymill.sources.csv_headers import as_path, group_files_by_header, is_from_files
from tallymill.sources.parsing import parse_valid_counts, parse_sensor_lines
from tallymill.sources.schemas import (
    INVOICE_HEADERS,
    INVOICE_SCHEMA,
    OPTIONAL_INVOICE_HEADERS,
    ORDER_SCHEMA,
    SENSOR_JSON_SCHEMA,
    quoted,
)

# Quotes inside a field are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {"header": True, "escape": '"', "timeZone": "UTC"}

# By default a quoted empty string is read as null, like a missing field. A null sentinel that does
# not occur in text (a Unicode noncharacter between two NULs) distinguishes the two.
_UNUSED_NULL_MARKER = "\u0000\uffff\u0000"

# Read every value as a string so that one invalid value does not null out the rest of the order.
_LENIENT_ORDER_TYPE = (
    "struct<order_id:string,customer_name:string,Customer_name:string,order_date:string,"
    "total_amount:string,"
    "products:array<struct<product_id:string,name:string,quantity:string,price:string>>>"
)

_RAW_READING_COLUMNS = ("sensor_id", "temperature", "reading_time")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files as ``line_id, file_name, line``. IDs increase within each file."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


def read_delivery(spark: SparkSession, path: str, batch_no: int) -> DataFrame:
    """Read the raw files of one batch as ``line_id, file_name, line, batch_no``.

    Lines are numbered from 0 by file name and then by position, however Spark splits the files.
    """
    split_keys = ["file_name", "offset"]
    offset = F.col("_metadata.file_block_start")
    lines = materialize(read_text(spark, path).withColumn("offset", offset))
    splits = lines.groupBy(*split_keys).agg(
        F.min("line_id").alias("first"), F.count("*").alias("size")
    )
    split_starts = ordered.ordered_scan(
        splits, [], split_keys, earlier=ordered.preceding_sum("size")
    )
    line_id = F.zeroifnull("earlier") + F.col("line_id") - F.col("first")
    return lookup_join(lines, split_starts, split_keys).select(
        line_id.alias("line_id"), "file_name", "line", F.lit(batch_no).alias("batch_no")
    )


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated files as ``word, word_count``, dropping malformed lines."""
    return parse_valid_counts(read_text(spark, path))


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV files with a header. Without a schema, types are inferred in an extra pass."""
    reader = spark.read.options(**CSV_DIALECT, nullValue=_UNUSED_NULL_MARKER, **options)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines files. Without a schema, one is inferred in an extra pass."""
    return spark.read.json(path, schema=schema)


def read_invoice_lines(
    spark: SparkSession, path: str, infer_schema: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read retail CSV exports as typed invoice lines. Unparseable numbers become null.

    Columns are matched by name against each file's header, ignoring order and case. Partition
    columns from directories such as ``batch_no=3`` are preserved. Unknown columns are ignored, and
    a missing column other than Description or Country raises ``ValueError``. With ``infer_schema``,
    any column may be missing and unknown columns are kept with inferred types. Known columns always
    use their declared types, so a code such as ``007`` stays a string. ``multi_line`` allows line
    breaks inside quotes but limits parallelism to one task per file.
    """
    files_by_header = group_files_by_header(spark, path)
    dfs = []
    for header, files in files_by_header.items():
        if not infer_schema:
            _require_invoice_columns(header, files)
        schema = _build_export_schema(
            spark, header, files if infer_schema else [], multi_line
        )
        raw = read_csv(spark, path, schema, multiLine=multi_line)
        raw = raw.where(is_from_files(files)) if len(files_by_header) > 1 else raw
        typed_columns = [
            _extract_field(F.col, schema, name, field.dataType).alias(field.name)
            for name, field in zip(INVOICE_HEADERS, StructType.fromDDL(INVOICE_SCHEMA))
        ]
        extra_columns = raw.drop(
            *(INVOICE_HEADERS if infer_schema else schema.names)
        ).columns
        dfs.append(raw.select(*typed_columns, *map(quoted, extra_columns)))
    if not dfs:
        return spark.createDataFrame([], INVOICE_SCHEMA)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _require_invoice_columns(header: Sequence[str], files: list[str]) -> None:
    present = {name.strip().lower() for name in (*header, *OPTIONAL_INVOICE_HEADERS)}
    if missing := [name for name in INVOICE_HEADERS if name.lower() not in present]:
        raise ValueError(f"the CSV header of {files[0]} lacks {', '.join(missing)}")


def _build_export_schema(
    spark: SparkSession, header: Sequence[str], infer_from: list[str], multi_line: bool
) -> StructType:
    """Build a string schema from a header, inferring unknown columns if ``infer_from`` is set."""
    names: list[str] = []
    for position, name in enumerate(map(str.strip, header)):
        names.append(
            name
            if name.lower() not in ["", *map(str.lower, names)]
            else f"_c{position}"
        )
    is_known = [name.lower() in map(str.lower, INVOICE_HEADERS) for name in names]
    dtypes = [StringType()] * len(names)
    if infer_from and not all(is_known):
        inferred = read_csv(
            spark, list(map(as_path, infer_from)), multiLine=multi_line
        ).schema
        dtypes = [
            StringType() if known else f.dataType
            for known, f in zip(is_known, inferred)
        ]
    return StructType(list(map(StructField, names, dtypes)))


def read_orders(
    spark: SparkSession, path: str, infer_schema: bool = False
) -> DataFrame:
    """Read nested JSON orders conformed to ``ORDER_SCHEMA``. Unparseable values become null.

    IDs may be numbers, numbers may be quoted, and the name key may be ``customer_name`` or
    ``Customer_name``. With ``infer_schema``, all keys are matched case-insensitively.
    """
    source_schema = StructType.fromDDL(_LENIENT_ORDER_TYPE)
    if infer_schema:
        with overridden(spark, {"spark.sql.caseSensitive": True}):
            source_schema = read_json(spark, path).schema
    # Field resolution is case-insensitive, so cast to give each case variant a unique name.
    aliases = {field.name: f"key{index}" for index, field in enumerate(source_schema)}
    aliased_schema = StructType(
        [StructField(aliases[field.name], field.dataType) for field in source_schema]
    )
    lines = spark.read.text(path).where(~is_blank(F.col("value")))
    raw = with_column_once(
        lines, "order", F.from_json("value", source_schema).cast(aliased_schema)
    )
    target_schema = StructType.fromDDL(ORDER_SCHEMA)
    orders = raw.select(
        *_fields(lambda key: F.col("order")[aliases[key]], source_schema, target_schema)
    )
    return with_column_once(orders, "products", F.col("products"))


def _fields(
    getter: Callable[[str], Column], source: StructType, target: StructType
) -> list[Column]:
    return [
        _extract_field(getter, source, field.name, field.dataType).alias(field.name)
        for field in target
    ]


def _extract_field(
    getter: Callable[[str], Column],
    schema: StructType,
    name: str,
    target_type: DataType,
) -> Column:
    """Look up a field case-insensitively and convert it to ``target_type``, or null if missing."""
    matches = [field for field in schema if field.name.lower() == name.lower()]
    matches.sort(key=lambda field: field.name != name)
    values = [
        _convert(getter(field.name), field.dataType, target_type) for field in matches
    ]
    return F.coalesce(*values, F.lit(None).cast(target_type))


def _convert(value: Column, source: DataType, target: DataType) -> Column:
    match source, target:
        case ArrayType(), ArrayType():
            return F.transform(
                value, lambda v: _convert(v, source.elementType, target.elementType)
            )
        case StructType(), StructType():
            return F.when(
                value.isNotNull(), F.struct(*_fields(value.getField, source, target))
            )
        case _, ArrayType() | StructType():
            return F.lit(None).cast(target)
        case StringType(), IntegralType():
            return F.coalesce(
                value.try_cast(target), parse_integer_part(value, target.simpleString())
            )
    return value.try_cast(target)


def read_sensor_files(spark: SparkSession, path: str) -> DataFrame:
    """Read sensor files as ``sensor_id, temperature, reading_time``; invalid values become null."""
    return read_json(spark, path, SENSOR_JSON_SCHEMA).toDF(*_RAW_READING_COLUMNS)


def stream_text(
    spark: SparkSession, folder: str, files_per_step: int | None = None
) -> DataFrame:
    """Stream text files from a directory as ``file_name, line``."""
    lines = _stream(spark, files_per_step).text(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"), lines.value.alias("line")
    )


def stream_json(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_step: int | None = None,
) -> DataFrame:
    """Stream JSON Lines files from a directory."""
    return _stream(spark, files_per_step).schema(schema).json(folder)


def stream_sensor_files(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Stream sensor files from a directory, with the same columns as ``read_sensor_files``.

    Spark's JSON reader is permissive and accepts, for example, an object with trailing text. With
    ``strict``, which is slower, a line that is not exactly one object yields an all-null row.
    """
    if not strict:
        return stream_json(spark, folder, SENSOR_JSON_SCHEMA).toDF(
            *_RAW_READING_COLUMNS
        )
    return parse_sensor_lines(stream_text(spark, folder), any_id=True).select(
        *_RAW_READING_COLUMNS
    )


def _stream(spark: SparkSession, files_per_step: int | None) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_step)
        if files_per_step
        else reader
    )
