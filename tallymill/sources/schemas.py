"""Schema definitions for the input data."""

# Retail export columns in file order, as (CSV header, column name, data type).
INVOICE_COLUMNS = (
    ("InvoiceNo", "invoice_no", "string"),
    ("StockCode", "stock_code", "string"),
    ("Description", "description", "string"),
    ("Quantity", "quantity", "int"),
    ("InvoiceDate", "invoice_date", "string"),
    ("UnitPrice", "unit_price", "double"),
    ("CustomerID", "customer_id", "bigint"),
    ("Country", "country", "string"),
)
INVOICE_HEADERS = tuple(header for header, _, _ in INVOICE_COLUMNS)
OPTIONAL_INVOICE_HEADERS = ("Description", "Country")
INVOICE_NAMES = tuple(name for _, name, _ in INVOICE_COLUMNS)
INVOICE_SCHEMA = ", ".join(f"{name} {dtype}" for _, name, dtype in INVOICE_COLUMNS)

PRODUCTS_TYPE = (
    "array<struct<product_id:string,name:string,quantity:bigint,price:double>>"
)
ORDER_NAMES = ("order_id", "customer_name", "order_date", "total_amount", "products")
ORDER_SCHEMA = (
    "order_id string, customer_name string, order_date string, total_amount double, "
    f"products {PRODUCTS_TYPE}"
)

SENSOR_JSON_SCHEMA = "sensor_id string, temperature double, timestamp string"

# Schemas for lines of text files and for lines of raw files delivered in numbered batches.
LINES_SCHEMA = "line_id bigint, file_name string, line string"
DROPS_SCHEMA = "line_id bigint, batch_no int, file_name string, line string"

TABLE_SCHEMAS = {
    "corpus_lines": LINES_SCHEMA,
    "count_lines": LINES_SCHEMA,
    "documents": "doc_id bigint, text string, lang string",
    "invoice_lines": f"{INVOICE_SCHEMA}, batch_no int",
    "invoice_drops": DROPS_SCHEMA,
    "shop_orders": ORDER_SCHEMA,
    "order_drops": DROPS_SCHEMA,
    "sensor_readings": "sensor_id string, temperature double, reading_time string, batch_no int",
    "sensor_drops": DROPS_SCHEMA,
}


def quoted(name: str) -> str:
    """Quote a column name so that its dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
