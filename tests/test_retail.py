"""Tests for the retail jobs, using a handwritten export with manually computed results."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallymill.cli import main
from tallymill.jobs.refresh import CustomerSummary
from tallymill.jobs.retail import read_sales
from tallymill.operators import customers, segments
from tallymill.sources.keyed import KeyedTable
from tallymill.sources.readers import read_invoice_lines
from tallymill.sources.schemas import INVOICE_HEADERS, INVOICE_NAMES, TABLE_SCHEMAS
from tallymill.sources.tables import read_table
from tallymill.sources.writers import write_invoice_csv
from tests.support import (
    assert_rows,
    delete_last_commit,
    output_lines,
    output_records,
    part_files,
    rows,
    write_lines,
)

HEADER = ",".join(INVOICE_HEADERS)
EXPORT_LINES = [
    "1001,A,,2,1/1/2021 23:59,10.00,1,",
    "1001,B,,3,1/1/2021 23:59,10.00,1,",
    "1002,A,,1,1/2/2021 0:01,49.99,1,",
    "C1003,A,,-1,1/3/2021 9:00,10.00,1,",
    "1004,A,,5,1/3/2021 9:00,10.00,,",
    "1004,A,,5,1/3/2021 9:00,10.00,guest,",
    ",A,,5,1/3/2021 9:00,10.00,1,",
    "1005,C,,20,1/5/2021 8:00,10.00,2,",
    "1006,D,,1,1/5/2021 8:00,1800.00,2.0,",
    '1007,E,,1," 2/1/2021 7:05 ",200.01,3,',
    "1008,F,,2,2/11/2021 7:05,450.00,3,",
    "1008,G,,1,2/11/2021 7:05,900.00,3,",
    "1009,H,,1,3/1/2021 10:00,0.004,4,",
    "1009,I,,1,3/1/2021 10:00,0.004,4,",
    "c1010,J,,,3/2/2021 10:00,5.00,5,",
    "c1010,K,,n/a,junk,5.00,5,",
]
EXPECTED_PROFILE = [
    "1,2,A,3,99.99,50.00",
    "1,2,B,3,99.99,50.00",
    "2,2,C,20,2000.00,1000.00",
    "3,2,F,2,2000.01,1000.01",
    "4,1,H,1,0.00,0.00",
    "4,1,I,1,0.00,0.00",
    "5,1,,,,",
]


@pytest.fixture
def export(tmp_path):
    return write_lines(tmp_path / "export.csv", [HEADER, *EXPORT_LINES])


def read_output_rows(output_dir, *columns) -> list[str]:
    return [
        ",".join(r[name] for name in columns or r) for r in output_records(output_dir)
    ]


def make_invoice_lines(spark, *sales):
    """Build invoice lines from (batch_no, invoice_no, customer_id, amount) tuples."""
    lines = [
        (i, "A", None, 1, f"1/{b}/2024 9:00", float(a), c, None, b)
        for b, i, c, a in sales
    ]
    return spark.createDataFrame(lines, TABLE_SCHEMAS["invoice_lines"])


@pytest.mark.parametrize("options", [[], ["--infer-schema", "--single-file"]])
def test_writes_profile_and_history_from_one_input(spark, tmp_path, export, options):
    profile = f"{tmp_path}/profile"
    history = f"{tmp_path}/history"
    main(["customers", export, "--profile", profile, "--history", history, *options])
    assert sorted(read_output_rows(profile)) == EXPECTED_PROFILE
    columns = ["customer_id", "order_number", "stock_code", "days_since_last_order"]
    assert sorted(
        read_output_rows(history, *columns, "first_product", "last_product")
    ) == [
        *["1,1,A,0,A,A", "1,1,B,0,A,A", "1,2,A,1,A,A"],
        *["2,1,C,0,C,D", "2,1,D,0,C,D"],
        *["3,1,E,0,E,G", "3,2,F,10,E,G", "3,2,G,0,E,G"],
        *["4,1,H,0,H,I", "4,1,I,0,H,I"],
        *["5,1,K,0,K,J", "5,2,J,0,K,J"],
    ]
    if options:
        assert len(part_files(profile)) == len(part_files(history)) == 1


def test_inferred_schema_resolves_columns_by_name_and_preserves_extra_columns(
    spark, tmp_path
):
    lines = [
        "shop.id,customerid,UnitPrice,Quantity,InvoiceNo,InvoiceDate",
        "s,7.0,2.5,2,55,2.1.24",
    ]
    source = write_lines(tmp_path / "other.csv", lines)
    command = [
        "customers",
        source,
        "--history",
        f"{tmp_path}/out",
        "--time-format",
        "d.M.yy",
    ]
    with pytest.raises(Exception, match="CSV header"):
        main(command)
    main([*command, "--infer-schema"])
    columns = ["shop.id", "customer_id", "total_amount", "country", "invoice_ts"]
    assert read_output_rows(tmp_path / "out", *columns) == [
        "s,7,5.00,,2024-01-02T00:00:00.000Z"
    ]


@pytest.mark.parametrize("infer_schema", [False, True])
def test_resolves_headers_per_file_and_keeps_codes_as_strings(
    spark, tmp_path, infer_schema
):
    bom_csv = f"\ufeff{HEADER}\n01,007,1,2,3,4,5,6\n"
    (tmp_path / "a [1].csv.gz").write_bytes(gzip.compress(bom_csv.encode()))
    reordered_header = (
        "note,customerid,UNITPRICE,InvoiceDate,Quantity,StockCode,InvoiceNo"
    )
    write_lines(
        tmp_path / "b {2}%.csv", ["", reordered_header, f"8,{2**53 + 1}.0,4,3,2,7,1"]
    )
    write_lines(tmp_path / "empty.csv", [])
    lines = read_invoice_lines(spark, str(tmp_path), infer_schema)
    assert lines.dtypes[8:] == ([("note", "int")] if infer_schema else [])
    assert rows(lines, *INVOICE_NAMES) == [
        ("01", "007", "1", 2, "3", 4.0, 5, "6"),
        ("1", "7", None, 2, "3", 4.0, 2**53 + 1, None),
    ]


def test_missing_required_column_raises_with_file_name(spark, tmp_path):
    command = ["combine-exports", f"{tmp_path}/in", f"{tmp_path}/table"]
    write_lines(tmp_path / "in/batch_no=4/good.csv", [HEADER, '1,A,"",2,,3,4,'])
    for _ in range(2):
        main(command)
    assert rows(spark.read.parquet(command[-1])) == [
        ("1", "A", None, 2, None, 3.0, 4, None, 4)
    ]
    write_lines(tmp_path / "in/batch_no=5/short.csv", [HEADER.replace("Quantity,", "")])
    with pytest.raises(ValueError, match="short.csv lacks Quantity"):
        main(command)


def test_edge_case_lines_round_trip_through_csv(spark, tmp_path, odd_dir):
    lines = read_table(spark, odd_dir, "invoice_lines").select(*INVOICE_NAMES)
    write_invoice_csv(lines, str(tmp_path))
    assert_rows(read_invoice_lines(spark, str(tmp_path), multi_line=True), lines)


def test_order_size_boundaries(spark, tmp_path, export):
    main(["order-sizes", export, f"{tmp_path}/out"])
    assert sorted(
        read_output_rows(tmp_path / "out", "invoice_no", "order_amount", "order_size")
    ) == [
        *[
            "1001,50.00,Medium",
            "1002,49.99,Small",
            "1005,200.00,Medium",
            "1006,1800.00,Large",
        ],
        *[
            "1007,200.01,Large",
            "1008,1800.00,Large",
            "1009,0.01,Small",
            "c1010,,Unknown",
        ],
    ]
    main(
        [
            "order-sizes",
            export,
            f"{tmp_path}/out",
            "--small-below=49.99",
            "--medium-up-to=200.01",
        ]
    )
    sizes = sorted(read_output_rows(tmp_path / "out", "order_size"))
    assert sizes == ["Large"] * 2 + ["Medium"] * 4 + ["Small", "Unknown"]


def test_custom_rule_receives_null_totals(spark, export):
    invoices = segments.compute_invoice_totals(read_sales(spark, export))
    classified = segments.classify_order_sizes_by_rule(
        invoices, lambda total: type(total).__name__
    )
    summary = segments.summarize_order_sizes(classified)
    assert rows(summary, "order_size", "invoices") == [("NoneType", 1), ("float", 7)]


def test_loyal_customers_exceed_threshold_and_are_sorted_by_spend(
    spark, tmp_path, export
):
    main(["loyal-customers", export, f"{tmp_path}/out", "--single-file"])
    header = "customer_id,total_spent,loyalty_tier,threshold"
    assert output_lines(tmp_path / "out") == [header, "3,2000.01,Gold,2000.0"]
    main(
        [
            "loyal-customers",
            export,
            f"{tmp_path}/out",
            "--tier",
            "Tin",
            "--threshold",
            "0",
        ]
    )
    actual = read_output_rows(tmp_path / "out", "customer_id", "loyalty_tier")
    assert actual == ["3,Tin", "2,Tin", "1,Tin", "4,Tin"]


def test_join_loyalty_tiers(spark, export, either_scale):
    spend = customers.customer_spend(read_sales(spark, export), round_lines=False)
    joined = segments.join_loyalty_tiers(spend, segments.assign_loyalty_tiers(spend))
    assert rows(joined) == [(3, 2000.01, "Gold", 2000.0)]


def test_new_invoices_are_enriched_from_generated_or_custom_tier_table(
    spark, tmp_path, export
):
    lines = [HEADER, "1,A,,1,,2.5,3,", "1,A,,,,1,2,", "2,A,,1,,1,3"]
    source = write_lines(tmp_path / "new.csv", lines)
    command = ["tier-invoices", source, f"{tmp_path}/out", "--tier-table"]
    main([*command, f"{tmp_path}/gold", "--past", export])
    assert sorted(read_output_rows(tmp_path / "out")) == [
        "1,2,,,,",
        "1,3,2.50,2000.01,Gold,2000.0",
    ]
    spark.createDataFrame([(2, "Tin")], ["customer_id", "tier"]).write.parquet(
        f"{tmp_path}/own"
    )
    main([*command, f"{tmp_path}/own", "--single-file"])
    assert sorted(read_output_rows(tmp_path / "out")) == ["1,2,,Tin", "1,3,2.50,"]


def test_line_and_total_rounding_differ_on_sub_cent_prices(spark, tmp_path, export):
    for _ in range(2):
        main(["publish-sales", export, f"{tmp_path}/sales"])
    ranking = customers.spend_ranking(spark.read.parquet(f"{tmp_path}/sales"))
    assert rows(ranking)[-2:] == [(4, 0.0, 0.01, -0.01, 4), (5, None, None, None, None)]


def test_order_jobs_read_exported_invoices(spark, tmp_path, export):
    main(["export-orders", export, f"{tmp_path}/orders"])
    main(["product-summary", f"{tmp_path}/orders", f"{tmp_path}/summary"])
    assert read_output_rows(tmp_path / "summary")[:2] == [
        "A,,10.0,2,1,20.00",
        "A,,49.99,1,1,49.99",
    ]


def test_summary_refresh_resumes_from_first_unapplied_batch(
    spark, tmp_path, monkeypatch
):
    lines = make_invoice_lines(
        spark, (1, "x", 7, 10), (2, "x", 7, 5), (2, "y", 7, 1), (3, "x", 7, 4)
    )
    original_add = KeyedTable.add

    def fail_on_second_summary_write(table, step, df, note=None):
        original_add(table, step, 1 / 0 if note and step == 1 else df, note)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "add", fail_on_second_summary_write)
        CustomerSummary(spark, str(tmp_path)).refresh(lines)

    summary = CustomerSummary(spark, str(tmp_path))
    assert rows(summary.read(), "num_orders", "total_spent") == [(1, 10.0)]
    assert summary.refresh(lines.where(F.col("batch_no") > 1)) == [2, 3]
    assert summary.refresh(lines) == []
    first_ts = datetime(2024, 1, 1, 9)
    last_ts = datetime(2024, 1, 3, 9)
    assert rows(summary.read()) == [(7, 2, 20.0, 10.0, first_ts, last_ts, 3)]


def test_out_of_order_batch_is_applied_once(spark, tmp_path, export):
    for batch_no in ("2", "1", "1"):
        main(
            ["refresh-customers", export, f"{tmp_path}/summary", "--batch-no", batch_no]
        )
    summary = CustomerSummary(spark, f"{tmp_path}/summary").read()
    assert rows(summary, "customer_id", "num_orders", "total_spent")[0] == (
        1,
        2,
        199.98,
    )


def test_tier_changes_are_emitted_exactly_once_across_restarts(spark, tmp_path):
    command = ["loyalty-stream", f"{tmp_path}/in", f"{tmp_path}/out", "--until-done"]
    first_df = make_invoice_lines(
        spark, (1, "a", 7, 2000), (2, "b", 7, 0.005), (2, "c", 8, 3000)
    )
    first_df.write.parquet(f"{tmp_path}/in/first")
    main(command)
    delete_last_commit(tmp_path / "out")
    second_df = make_invoice_lines(
        spark, (3, "d", 7, -0.001), (4, "e", 7, 1), (4, "C9", 8, -3000)
    )
    second_df.write.parquet(f"{tmp_path}/in/second")
    main(command)
    assert rows(spark.read.parquet(f"{tmp_path}/out/table").drop("step")) == [
        (7, 2, "gained", 2000.01),
        (7, 3, "lost", 2000.0),
        (7, 4, "gained", 2001.0),
        (8, 2, "gained", 3000.0),
    ]
