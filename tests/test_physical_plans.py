"""Tests for physical plan properties that matter at scale but do not affect query results."""

import re

import pytest

from tallymill.jobs.retail import write_customer_reports
from tallymill.operators.orders import flatten_orders
from tallymill.queries import markets, orders, retail, segments, sensors, text
from tallymill.sources.readers import read_orders
from tallymill.sources.schemas import INVOICE_SCHEMA
from tests.support import (
    assert_matches_sql,
    part_files,
    physical_plan,
    rows,
    write_lines,
)


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(retail.customer_order_counts(spark, sample_dir))
    assert "Not(StringStartsWith(invoice_no,C))" in plan
    assert "ReadSchema: struct<invoice_no:string,customer_id:bigint>" in plan


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (orders.flatten_orders, 0),
        (orders.order_total_check, 0),
        (orders.customer_product_pivot, 1),
        (segments.order_sizes, 1),
        (segments.loyalty_tiers, 1),
        (segments.net_customer_spend, 1),
        (sensors.sliding_stats, 1),
        (text.word_counts, 1),
    ],
)
def test_simple_reports_avoid_extra_shuffles_and_python_udfs(
    spark, sample_dir, query, shuffles
):
    plan = physical_plan(query(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Arrow|Join", plan)


def test_rank_limit_is_applied_before_shuffle(spark, odd_dir):
    plan = physical_plan(text.top_words_by_language(spark, odd_dir))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [text.word_rank_coverage, retail.customer_spend, markets.product_abc_classes],
)
def test_global_rankings_avoid_single_partition(
    spark, odd_dir, large_scale_plans, query
):
    plan = physical_plan(query(spark, odd_dir))
    assert "SinglePartition" not in plan
    assert "_slice" in plan


def test_parse_expressions_are_not_duplicated(spark, sample_dir, tmp_path):
    assert (
        physical_plan(segments.cohort_retention(spark, sample_dir)).count(
            "gettimestamp("
        )
        == 1
    )
    source = write_lines(tmp_path / "orders.json", ["{}"])
    plan = physical_plan(flatten_orders(read_orders(spark, source)))
    assert plan.count("from_json(") == plan.count("transform(") == 1


@pytest.mark.parametrize(
    "code, whole_files", [('#a, "b" ', False), ("a\nb", True), ("a\rb", True)]
)
def test_exports_are_splittable_unless_values_contain_line_breaks(
    spark, tmp_path, monkeypatch, code, whole_files
):
    def job_spy(*args, files, **outputs):
        assert files.multi_line == whole_files
        write_customer_reports(*args, files=files, **outputs)

    monkeypatch.setattr(retail.jobs, "write_customer_reports", job_spy)
    line = {
        "invoice_no": "#1",
        "stock_code": code,
        "quantity": 2,
        "customer_id": 5,
        "batch_no": 1,
    }
    df = spark.createDataFrame([line], f"{INVOICE_SCHEMA}, batch_no int")
    df.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    assert rows(retail.customer_profile_job(spark, str(tmp_path)), "top_product") == [
        (code,)
    ]


def test_purchase_history_input_and_output_are_compressed(
    spark, sample_dir, monkeypatch
):
    size_ratios = []

    def job_spy(spark, source, history_output, files):
        write_customer_reports(
            spark, source, history_output=history_output, files=files
        )
        for path in (source, history_output):
            raw_bytes = (
                spark.read.text(path).selectExpr("sum(octet_length(value))").first()[0]
            )
            size_ratios.append(
                sum(part.stat().st_size for part in part_files(path)) / raw_bytes
            )

    monkeypatch.setattr(retail.jobs, "write_customer_reports", job_spy)
    history = retail.purchase_history_job(spark, sample_dir)
    assert_matches_sql(history, retail.PURCHASE_HISTORY_SQL, sample_dir)
    assert 0 < min(size_ratios) <= max(size_ratios) < 0.6
