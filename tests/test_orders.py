"""Tests for the nested-order jobs, raw data ingestion and order upserts."""

import json

import pytest
from pyspark.sql import functions as F

from tallymill.cli import main
from tallymill.jobs.loads import OrderStore
from tallymill.operators.orders import (
    customer_product_pivot,
    flatten_orders,
    pivot_headers,
)
from tallymill.queries import orders as queries
from tallymill.session import overridden
from tallymill.sources.readers import read_orders
from tallymill.sources.schemas import DROPS_SCHEMA, INVOICE_HEADERS, ORDER_NAMES
from tallymill.sources.tables import read_table, stream_deliveries
from tallymill.sources.writers import write_json
from tallymill.streaming.products import start_product_summary
from tallymill.streaming.runner import UNTIL_DONE
from tests.support import (
    assert_rows,
    delete_last_commit,
    output_lines,
    rows,
    run_sql,
    write_lines,
)


def order(order_id, name, *products, name_key="customer_name") -> str:
    items = [
        dict(zip(["product_id", "name", "quantity", "price"], item))
        for item in products
    ]
    return json.dumps({"order_id": order_id, name_key: name, "products": items})


ORDERS = [
    order("o1", "Ana", ("P2", "Pen", 2, 2.5), ("P10", "Pad", 1, 20.0)),
    order("o2", "Ana", ("P2", "Pen", 1, 2.5), ("P2", "Pen", 3, 2.5)),
    order("o3", "Bo", ("P2", "Pen", 4, 3.0)),
    order("o4", "Cy"),
    '{"order_id": "o5", "customer_name": "Di", "products": null}',
]


@pytest.fixture
def source(tmp_path):
    return write_lines(tmp_path / "orders.json", ORDERS)


@pytest.mark.parametrize("options", [[], ["--infer-schema"]])
def test_summary_and_pivot(spark, tmp_path, source, options):
    main(["product-summary", source, f"{tmp_path}/summary", "--single-file", *options])
    assert output_lines(tmp_path / "summary") == [
        "product_id,name,price,total_quantity,num_orders,total_revenue",
        "P10,Pad,20.0,1,1,20.00",
        "P2,Pen,2.5,6,2,15.00",
        "P2,Pen,3.0,4,1,12.00",
    ]
    main(["product-pivot", source, f"{tmp_path}/pivot", "--single-file", *options])
    header, *body = output_lines(tmp_path / "pivot")
    assert (header, sorted(body)) == (
        "customer_name,P10,P2,Total",
        ["Ana,1,6,7", "Bo,0,4,4"],
    )


@pytest.mark.parametrize("infer_schema", [False, True])
def test_reads_numeric_ids_quoted_numbers_and_alternate_name_key(
    spark, tmp_path, infer_schema
):
    items = [(101, "Pen", "2", "2.50"), (102, None, "two", 1)]
    line = order(17, "Ana", *items, name_key="Customer_name")
    source = write_lines(tmp_path / "in.json", [line, order(18, "Bo"), "", "junk"])
    products = (("101", "Pen", 2, 2.5), ("102", None, None, 1.0))
    assert rows(read_orders(spark, source, infer_schema)) == [
        (None, None, None, None, None),
        ("17", "Ana", None, None, products),
        ("18", "Bo", None, None, ()),
    ]


def test_edge_case_orders_round_trip_through_json(spark, tmp_path, odd_dir):
    orders = read_table(spark, odd_dir, "shop_orders")
    write_json(orders, str(tmp_path))
    assert_rows(read_orders(spark, str(tmp_path)), orders)


def test_pivot_matches_sql(spark, odd_dir):
    pivot_rows = rows(queries.customer_product_pivot(spark, odd_dir))
    actual = [
        (name, ",".join(map(str, cells)), total) for name, *cells, total in pivot_rows
    ]
    assert_rows(actual, run_sql(queries.PIVOT_CELLS_SQL, odd_dir).to_pylist())


def test_colliding_pivot_headers_are_disambiguated():
    ids = [None, "", "P1", "Total", "null", "p1", "p1_2"]
    assert pivot_headers(ids) == [
        "null",
        "_2",
        "P1",
        "Total_2",
        "null_2",
        "p1_2",
        "p1_2_2",
    ]


def test_pivot_with_explicit_too_many_or_no_products(spark, source):
    items = flatten_orders(read_orders(spark, source))
    with overridden(spark, {"spark.sql.pivotMaxValues": 1}):
        with pytest.raises(ValueError, match="more than 1 products"):
            customer_product_pivot(items)
        explicit_pivot = customer_product_pivot(items, ["P10", "unsold"])
    assert rows(explicit_pivot) == [("Ana", 1, 0, 1), ("Bo", 0, 0, 0)]
    assert customer_product_pivot(items.limit(0)).columns == ["customer_name", "Total"]


def test_reloading_batch_is_idempotent(spark, tmp_path):
    # The last line is deliberately truncated.
    lines = [
        ",".join(INVOICE_HEADERS),
        '1,007,"12"" lamp",2.9,,1.5, 17.0 ,',
        "",
        '2,007,"cut',
    ]
    source = write_lines(tmp_path / "drop.csv", lines)
    for batch_no in ("1", "2", "1"):
        main(["load-invoices", source, f"{tmp_path}/table", "--batch-no", batch_no])
    loaded = spark.read.parquet(f"{tmp_path}/table/status=loaded")
    values = rows(
        loaded, "batch_no", "stock_code", "description", "quantity", "customer_id"
    )
    assert values == [(batch_no, "007", '12" lamp', 2, 17) for batch_no in (1, 2)]
    quarantine = spark.read.parquet(f"{tmp_path}/table/status=rejected")
    assert (
        rows(quarantine, "file_name", "line") == [(f"file:{source}", '2,007,"cut')] * 2
    )


@pytest.mark.parametrize(
    "command, good",
    [("load-invoices", "1,A,,1,,1,1,"), ("load-orders", order("o1", "Ana"))],
)
def test_corrected_batch_overwrites_previous_load(spark, tmp_path, command, good):
    def load_batch(batch_no, *lines):
        source = write_lines(tmp_path / "drop", lines)
        main([command, source, f"{tmp_path}/table", "--batch-no", batch_no])
        return rows(
            spark.read.parquet(f"{tmp_path}/table"), "batch_no", "line_id", "status"
        )

    load_batch("1", "junk")
    load_batch("2", good, "junk")
    assert load_batch("2", good, good) == [
        (1, 0, "rejected"),
        (2, 0, "loaded"),
        (2, 1, "loaded"),
    ]
    assert load_batch("2", "junk") == [(1, 0, "rejected"), (2, 0, "rejected")]


def test_merge_keeps_last_line_of_last_file_regardless_of_file_size(spark, tmp_path):
    write_lines(tmp_path / "in/01.json", [order("o1", "Old")])
    write_lines(
        tmp_path / "in/02.json",
        [order("o1", f"New {version}") for version in range(50)],
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        main(["merge-orders", f"{tmp_path}/in", f"{tmp_path}/store", "--batch-no", "1"])
    assert rows(OrderStore(spark, f"{tmp_path}/store").orders(), "customer_name") == [
        ("New 49",)
    ]


def test_ledger_appends_adjustments_once_per_batch(spark, tmp_path, source):
    for batch_no, units in [("1", 5), ("2", 1), ("2", 1), ("1", 5)]:
        path = write_lines(
            tmp_path / "drop", ["junk", order("o3", "Bo", ("P2", "", units, 3.0))]
        )
        options = ["--batch-no", batch_no, "--initial", source]
        main(["order-adjustments", path, f"{tmp_path}/out", *options])
    ledger = spark.read.parquet(f"{tmp_path}/out/ledger")
    assert rows(ledger, "batch_no", "units_change", "revenue_change") == [
        (1, 1, 3),
        (2, -4, -12),
    ]


def test_load_orders_casts_numeric_strings(spark, tmp_path):
    lines = [order("o1", "Ana", ("P1", "Pen", "2", "2.50")), '{"products": "none"}']
    source = write_lines(tmp_path / "drop.json", lines)
    for _ in range(2):
        main(["load-orders", source, f"{tmp_path}/table", "--batch-no", "1"])
    assert rows(
        spark.read.parquet(f"{tmp_path}/table"), "status", "products", "line"
    ) == [
        ("loaded", (("P1", "Pen", 2, 2.5),), None),
        ("rejected", None, lines[1]),
    ]


def test_upsert_replaces_entire_order(spark, tmp_path, source):
    lines = [
        order("o1", "Al"),
        order("o1", None, ("P7", "Ink", 1, 9.0)),
        order("o9", "Ed"),
        "junk",
    ]
    path = write_lines(tmp_path / "drop.json", lines)
    main(
        [
            "merge-orders",
            path,
            f"{tmp_path}/store",
            "--batch-no",
            "1",
            "--initial",
            source,
        ]
    )
    store = OrderStore(spark, f"{tmp_path}/store")
    changed = store.orders().where("origin <> 'kept'")
    assert rows(changed, "order_id", "customer_name", "products", "origin") == [
        ("o1", None, (("P7", "Ink", 1, 9.0),), "updated"),
        ("o9", "Ed", (), "inserted"),
    ]
    assert store.orders().count() == 6
    assert rows(store.set_aside(), "batch_no", "line") == [(1, "junk")]


def test_incremental_and_replayed_merges_match_single_merge(spark, tmp_path, odd_dir):
    updates = read_table(spark, odd_dir, "order_drops")
    is_early = F.col("batch_no") <= 2
    scenarios = {
        "at once": [updates],
        "in parts": [updates.where(is_early), updates, updates.where(is_early)],
    }
    results = []
    for name, batches in scenarios.items():
        store = OrderStore(spark, f"{tmp_path}/{name}")
        store.initialise(read_table(spark, odd_dir, "shop_orders"))
        for batch in batches:
            store.merge(batch)
        results.append(store.orders().select(*ORDER_NAMES, "origin"))
    assert_rows(*results)


def test_small_merges_do_not_rewrite_base_snapshot(spark, tmp_path, sample_dir):
    def merge_order(batch_no, name):
        store.merge(
            spark.createDataFrame(
                [(1, batch_no, "f", order("new", name))], DROPS_SCHEMA
            )
        )

    def get_changed_orders():
        return rows(store.orders().where("origin <> 'kept'"), "customer_name", "origin")

    store = OrderStore(spark, str(tmp_path))
    store.initialise(read_table(spark, sample_dir, "shop_orders"))
    merge_order(1, "Ana")
    merge_order(2, "Bo")
    assert [directory.name for directory in (tmp_path / "orders").iterdir()] == [
        "step=0"
    ]
    assert get_changed_orders() == [("Bo", "inserted")]
    store.compact()
    merge_order(1, "Ana")
    assert get_changed_orders() == [("Bo", "inserted")]


def test_product_stream_retracts_superseded_orders(spark, tmp_path):
    source = f"{tmp_path}/in"
    output = f"{tmp_path}/out"

    def write_batch(name, batch_no, *lines):
        records = [
            (line_id, batch_no, name, line) for line_id, line in enumerate(lines)
        ]
        spark.createDataFrame(records, DROPS_SCHEMA).write.parquet(f"{source}/{name}")

    original = order("o1", "Ana", ("gone", "", 1, 5.0), ("P1", "", 2, 1.005))
    write_batch("first", 1, original, order("o2", "Bo", ("P2", "", 3, 1.0)))
    main(["product-stream", source, output, "--until-done"])
    write_batch("second", 2, order("o1", "Ana", ("P1", "", None, 1.0)), "junk")
    main(["product-stream", source, output, "--until-done"])
    delete_last_commit(output)
    write_batch("first-again", 1, original, order("o2", "Bo", ("P2", "", 3, 1.0)))
    lines = stream_deliveries(spark, source, "order_drops")
    stream = start_product_summary(lines, output, UNTIL_DONE)
    assert rows(stream.result()) == [("P1", None, 1, None), ("P2", 3, 1, 3.0)]
