"""Queries over the raw lines in ``invoice_drops`` and ``order_drops``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import add_present
from tallymill.jobs import loads
from tallymill.operators import schema_discovery
from tallymill.plans.scratch import scratch_path
from tallymill.queries.common import (
    json_number_sql,
    json_objects_sql,
    json_string_sql,
    price_sql,
    cast_decimals_to_double,
)
from tallymill.sources.schemas import INVOICE_HEADERS, INVOICE_NAMES
from tallymill.sources.tables import read_repartitioned, read_table
from tallymill.streaming.products import start_product_summary
from tallymill.streaming.replay import NO_DELAY_OPTIONS, Replay

_ORDER_HEAD = ("order_id", "customer_name", "order_date", "total_amount")

_CSV_FIELD = '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|)'
_WITH_FIELDS = rf"""
WITH split AS (
    SELECT line_id, file_name,
        CASE WHEN (line || ',') SIMILAR TO '(?:{_CSV_FIELD},){{8}}' THEN [
            nullif(if(
                starts_with(f, '"'),
                replace(regexp_replace(f, '^"((?:[^"]|"")*)"', '\1'), '""', '"'),
                f
            ), '')
            FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD},', 1)
        ] END AS fields
    FROM invoice_drops WHERE regexp_matches(line, '\S') AND line <> '{",".join(INVOICE_HEADERS)}'
)"""

_WITH_ORDERS = rf"""
WITH objects AS ({json_objects_sql("order_drops")}),
accepted AS (
    SELECT line_id, batch_no,
        CASE WHEN coalesce(json_type(doc, '$.products'), 'NULL') IN ('ARRAY', 'NULL') THEN doc END
            AS doc
    FROM objects
), parsed AS (
    SELECT line_id, batch_no, if(doc IS NULL, 'rejected', 'loaded') AS status,
        {json_string_sql("doc", "order_id")} AS order_id,
        coalesce(
            {json_string_sql("doc", "customer_name")}, {json_string_sql("doc", "Customer_name")}
        ) AS customer_name,
        {json_string_sql("doc", "order_date")} AS order_date,
        {json_number_sql("doc", "total_amount")} AS total_amount,
        CASE WHEN json_type(doc, '$.products') = 'ARRAY' THEN [
            {{
                product_id: {json_string_sql("p", "product_id")},
                quantity: CASE WHEN (p ->> '$.quantity') SIMILAR TO '[+-]?[0-9]+'
                    THEN try_cast(p ->> '$.quantity' AS BIGINT) END,
                price: CASE WHEN (p ->> '$.price') SIMILAR TO '[-+.0-9eE]+'
                    THEN try_cast(p ->> '$.price' AS DOUBLE) END
            }}
            FOR p IN json_extract(doc, '$.products[*]')
        ] END AS products
    FROM accepted
), latest AS (
    SELECT * FROM parsed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC, line_id DESC) = 1
)"""


def invoice_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw invoice CSV lines and return both the loaded and quarantined records."""
    raw_df = read_repartitioned(spark, data_dir, "invoice_drops")
    result_df = loads.load_invoices(raw_df, scratch_path(spark, "invoices"))
    return result_df.select("line_id", "status", *INVOICE_NAMES)


LOADED_INVOICE_LINES_SQL = rf"""{_WITH_FIELDS}
SELECT line_id, if(fields IS NULL, 'rejected', 'loaded') AS status,
    fields[1] AS invoice_no, fields[2] AS stock_code, fields[3] AS description,
    try_cast(split_part(numbers[4], '.', 1) AS INT) AS quantity, fields[5] AS invoice_date,
    numbers[6]::DOUBLE AS unit_price,
    try_cast(split_part(numbers[7], '.', 1) AS BIGINT) AS customer_id, fields[8] AS country
FROM (
    SELECT *, [if(f SIMILAR TO ' *[+-]?\d+(\.\d+)? *', trim(f), NULL) FOR f IN fields] AS numbers
    FROM split
)"""


def invoice_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each raw invoice file and across all files."""
    return schema_discovery.infer_invoice_column_types(
        read_repartitioned(spark, data_dir, "invoice_drops")
    )


INVOICE_COLUMN_TYPES_SQL = rf"""{_WITH_FIELDS},
widths AS (
    SELECT file_name, column_name, count(*) - count(field) AS empty_fields,
        max(CASE
            WHEN field SIMILAR TO '[+-]?[0-9]+' AND try_cast(field AS INT) IS NOT NULL THEN 1
            WHEN field SIMILAR TO '[+-]?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL THEN 2
            WHEN field SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?' THEN 3
            WHEN field IS NOT NULL THEN 4
        END) AS width
    FROM (
        SELECT file_name, unnest({list(INVOICE_HEADERS)}) AS column_name,
            trim(unnest(fields)) AS field
        FROM split WHERE fields IS NOT NULL
    ) GROUP BY ALL
)
SELECT file_name, column_name, empty_fields,
    ['int', 'bigint', 'double', 'string'][width] AS file_type,
    ['int', 'bigint', 'double', 'string'][max(width) OVER (PARTITION BY column_name)]
        AS overall_type
FROM widths"""


def order_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw order JSON lines and return both the loaded and quarantined records."""
    raw_df = read_repartitioned(spark, data_dir, "order_drops")
    units = F.aggregate("products.quantity", F.lit(None).cast("bigint"), add_present)
    return loads.load_orders(raw_df, scratch_path(spark, "orders")).select(
        "line_id",
        "status",
        *_ORDER_HEAD,
        F.array_size("products").alias("item_count"),
        units.alias("units"),
    )


LOADED_ORDERS_SQL = f"""{_WITH_ORDERS}
SELECT * EXCLUDE (batch_no, products), len(products)::INT AS item_count,
    list_sum([p.quantity FOR p IN products])::BIGINT AS units
FROM parsed"""


def order_json_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed JSON types of each field in the raw orders and their products."""
    return schema_discovery.infer_order_field_types(
        read_repartitioned(spark, data_dir, "order_drops")
    )


ORDER_FIELD_TYPES_SQL = f"""
WITH objects AS ({json_objects_sql("order_drops")}),
holders AS (
    SELECT line_id, batch_no, '' AS prefix, doc FROM objects
    UNION ALL
    SELECT line_id, batch_no, 'products[].', unnest(json_extract(doc, '$.products[*]'))
    FROM objects WHERE json_type(doc, '$.products') = 'ARRAY'
), fields AS (
    SELECT line_id, batch_no, prefix || unnest(json_keys(doc)) AS field_path,
        unnest(json_type(doc, '$.*')) AS kind
    FROM holders WHERE json_type(doc) = 'OBJECT'
)
SELECT field_path,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS value_count, count(DISTINCT line_id) AS line_count, min(batch_no) AS first_batch_no
FROM fields GROUP BY ALL"""


def order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the order store from ``shop_orders``, upsert the raw orders and return the result."""
    store = loads.OrderStore(spark, scratch_path(spark, "order-store"))
    store.initialise(read_repartitioned(spark, data_dir, "shop_orders"))
    store.merge(read_repartitioned(spark, data_dir, "order_drops"))
    item_count = F.array_size("products").alias("item_count")
    return store.orders().select(*_ORDER_HEAD, item_count, "origin")


MERGED_ORDERS_SQL = f"""{_WITH_ORDERS}
SELECT order_id, customer_name, order_date, total_amount, len(products)::INT AS item_count,
    'kept' AS origin
FROM shop_orders ANTI JOIN latest USING (order_id)
UNION ALL
SELECT order_id, customer_name, order_date, total_amount, len(products)::INT,
    if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'inserted')
FROM latest"""


def order_adjustments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ledger of unit and revenue deltas for each new or corrected order."""
    orders_df = read_table(spark, data_dir, "shop_orders")
    raw_df = read_repartitioned(spark, data_dir, "order_drops")
    return cast_decimals_to_double(
        loads.write_order_adjustments(orders_df, raw_df, scratch_path(spark, "ledger"))
    )


ORDER_ADJUSTMENTS_SQL = f"""{_WITH_ORDERS},
versions AS (
    SELECT line_id, batch_no, order_id, products, lag(products) OVER arrival AS replaced,
        row_number() OVER arrival AS nth
    FROM parsed WHERE order_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY order_id ORDER BY batch_no, line_id)
), items AS (
    SELECT line_id, 1 AS sign, unnest(products, recursive := true) FROM versions
    UNION ALL BY NAME
    SELECT line_id, -1 AS sign, unnest(replaced, recursive := true) FROM versions
    UNION ALL BY NAME
    SELECT line_id, -1 AS sign, unnest(shop_orders.products, recursive := true)
    FROM versions JOIN shop_orders USING (order_id) WHERE nth = 1
)
SELECT line_id, batch_no, order_id, product_id,
    coalesce(sum(sign * quantity), 0)::BIGINT AS units_change,
    coalesce(sum(sign * quantity * {price_sql("price")}), 0)::DOUBLE AS revenue_change
FROM items JOIN versions USING (line_id) WHERE product_id IS NOT NULL
GROUP BY ALL HAVING units_change <> 0 OR revenue_change <> 0"""


def product_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw order lines in batch order and aggregate them by product."""
    with Replay(read_repartitioned(spark, data_dir, "order_drops")) as replay:
        path = scratch_path(spark, "product-stream")
        return cast_decimals_to_double(
            replay.run(start_product_summary(replay.stream, path, NO_DELAY_OPTIONS))
        )


LATEST_PRODUCT_SUMMARY_SQL = f"""{_WITH_ORDERS}
SELECT item.product_id, sum(item.quantity)::BIGINT AS total_quantity,
    count(DISTINCT order_id) AS num_orders,
    round(sum(item.quantity * {price_sql("item.price")}), 2)::DOUBLE AS total_revenue
FROM (SELECT order_id, unnest(products) AS item FROM latest)
WHERE item.product_id IS NOT NULL GROUP BY ALL"""
