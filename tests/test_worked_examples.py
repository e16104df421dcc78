"""Report tests with hand-computed results on synthetic rows covering ties, nulls and boundaries."""

import math
from datetime import date, datetime

import pytest

from tallymill.queries import (
    loads,
    markets,
    orders,
    retail,
    segments,
    sensor_streams,
    sensors,
    text,
)
from tallymill.sources.schemas import INVOICE_HEADERS
from tests.odd_tables import write_table
from tests.support import assert_rows, rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
at = datetime.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    """Run a query against the tables passed in this call or an earlier one."""

    def run_query(query, session=spark, **tables):
        for name, records in tables.items():
            write_table(tmp_path, name, records)
        return query(session, str(tmp_path))

    return run_query


def make_invoice_line(
    invoice_no,
    customer_id=1,
    code="A",
    units=1,
    price=1.0,
    day="1/1/2024 9:00",
    **kwargs,
):
    return (
        invoice_no,
        code,
        kwargs.get("label"),
        units,
        day,
        price,
        customer_id,
        kwargs.get("land"),
        1,
    )


def add_line_ids(*lines):
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def test_audit_counts_line_under_first_matching_reason(run):
    lines = [
        make_invoice_line("C1", None),
        make_invoice_line(None),
        make_invoice_line("C2"),
        make_invoice_line("c3", day="2/30/2024 9:00"),
    ]
    lines += [make_invoice_line("4", units=None, price=0.0)] * 3 + [
        make_invoice_line("5", units=-1)
    ]
    audit_df = run(retail.invoice_line_audit, invoice_lines=lines)
    assert rows(audit_df) == [(1, 8, 1, 1, 1, 5, 1, 3, 4, 2)]


def test_rolling_spend_covers_exactly_ninety_calendar_days(run):
    lines = [make_invoice_line("9", price=10.0, day="1/1/2024 23:59")]
    lines += [make_invoice_line("9", price=0.005, day="1/5/2024 0:00")]
    lines += [
        make_invoice_line("10", price=None, day="1/1/2024 23:59"),
        make_invoice_line("x", day=None),
    ]
    lines += [
        make_invoice_line("b", price=2, day="3/30/2024 0:01"),
        make_invoice_line("a", price=4, day="3/31/2024 0:00"),
    ]
    assert rows(run(retail.invoice_sequence, invoice_lines=lines)) == [
        (1, "10", at("2024-01-01 23:59"), 0.0, 1, 0, 0.0, 10.01),
        (1, "9", at("2024-01-01 23:59"), 10.01, 2, 0, 10.01, 10.01),
        (1, "a", at("2024-03-31 00:00"), 4.0, 4, 1, 16.01, 6.0),
        (1, "b", at("2024-03-30 00:01"), 2.0, 3, 89, 12.01, 12.01),
    ]


def test_cancellation_matches_latest_valid_purchase_as_of_its_timestamp(run):
    before_midnight = "1/1/2024 23:59"
    after_midnight = "1/2/2024 0:01"
    lines = [
        make_invoice_line("10", day=before_midnight),
        make_invoice_line("9", day=before_midnight),
        make_invoice_line("99", units=0, day=after_midnight),
    ]
    lines += [
        make_invoice_line("C1", day=after_midnight),
        make_invoice_line("C2", day=before_midnight),
        make_invoice_line("C3"),
        make_invoice_line("C4", day=None),
    ]
    lines += [
        make_invoice_line("5", code=None),
        make_invoice_line("C5", code=None),
        make_invoice_line("C6", None, day=after_midnight),
    ]
    result_df = run(retail.cancellation_matching, invoice_lines=lines)
    unmatched = [(f"C{i}", None, None) for i in range(3, 7)]
    matches = rows(result_df, "invoice_no", "sale_invoice_no", "days_between")
    assert matches == [("C1", "9", 1), ("C2", "9", 0), *unmatched]


def test_orders_and_products_per_customer(run):
    lines = [
        make_invoice_line("1", 1, "B", 3),
        make_invoice_line("01", 1, "B", -1),
        make_invoice_line("1", 1, "a", 2),
    ]
    lines += [
        make_invoice_line("1", code=None, price=0.01, day=None),
        make_invoice_line("1", code="Z", units=None),
    ]
    lines += [
        make_invoice_line("C7", code="B", units=9),
        make_invoice_line("2", 2, "Q", None),
    ]
    assert rows(run(retail.customer_product_quantities, invoice_lines=lines)) == [
        *[
            (1, None, 1, 1, 3),
            (1, "B", 2, 2, 1),
            (1, "Z", None, 1, None),
            (1, "a", 2, 1, 1),
        ],
        (2, "Q", None, 1, None),
    ]
    assert rows(run(retail.customer_order_counts)) == [(1, 2), (2, 1)]
    assert rows(run(retail.avg_order_value)) == [(1, 2, 4.01, 2.01), (2, 1, None, None)]
    assert rows(run(retail.top_products)) == [(1, "B", 2), (1, "a", 2)]
    assert rows(run(retail.first_last_product)) == [(1, None, "a"), (2, "Q", "Q")]


def test_tied_values_get_equal_rfm_scores(run):
    prices = [None, 5.0, 5.0, 7.0, 9.0]
    lines = [
        make_invoice_line("1", n, price=price, day=f"1/{n}/2024 9:00")
        for n, price in enumerate(prices, 1)
    ]
    lines += [
        make_invoice_line("2", 5, price=0.0),
        make_invoice_line("3", 1, price=99.0, day=None),
    ]
    assert rows(run(segments.customer_rfm_scores, invoice_lines=lines)) == [
        *[(1, 4, 1, 0.0, 1, 1, 1), (2, 3, 1, 5.0, 2, 1, 2), (3, 2, 1, 5.0, 3, 1, 2)],
        *[(4, 1, 1, 7.0, 4, 1, 4), (5, 0, 2, 9.0, 5, 5, 5)],
    ]


def test_cohort_retention_omits_months_without_sales(run):
    lines = [
        make_invoice_line("1", 1, day="1/31/2024 23:59"),
        make_invoice_line("2", 2),
        make_invoice_line("3", 3, day="2/1/2024 0:00"),
    ]
    lines += [
        make_invoice_line("4", 1, price=None, day="3/1/2024 0:00"),
        make_invoice_line("5", 4, day=None),
    ]
    assert rows(run(segments.cohort_retention, invoice_lines=lines)) == [
        (JANUARY, 0, 2, 2, 1.0, 2.0),
        (JANUARY, 2, 1, 2, 0.5, None),
        (FEBRUARY, 0, 1, 1, 1.0, 1.0),
    ]


def test_net_spend_equal_to_threshold_does_not_qualify_for_tier(run):
    lines = [
        make_invoice_line("1", price=2000.005),
        make_invoice_line("C1", units=-1, price=0.005),
        make_invoice_line(None, price=9.0),
    ]
    lines += [
        make_invoice_line("C2", 2, units=-2),
        make_invoice_line("c2", 2, price=None),
    ]
    assert rows(run(segments.net_customer_spend, invoice_lines=lines)) == [
        (1, 2000.01, -0.01, 2000.0, True, False),
        (2, 0.0, -2.0, -2.0, False, False),
    ]


def test_order_size_mix_at_bucket_boundaries(run):
    totals = [49.994, 49.995, 200.0, 200.01, None]
    lines = [make_invoice_line(f"{i}", price=price) for i, price in enumerate(totals)]
    lines += [
        make_invoice_line("u", price=1500.01, day=None),
        make_invoice_line("0", 2, price=2000.0),
    ]
    assert rows(run(segments.order_size_mix_by_tier, invoice_lines=lines)) == [
        (None, "Gold", 0, 0, 1, 0, 1),
        (JANUARY, "Gold", 1, 2, 1, 1, 5),
        (JANUARY, "Other", 0, 0, 1, 0, 1),
    ]


def test_rollup_distinguishes_null_groups_from_subtotals(run):
    lines = [
        make_invoice_line("1", price=0.03, land="X"),
        make_invoice_line("1", price=None, day=None),
    ]
    lines += [make_invoice_line("1", 2, land="X")]
    metrics = (2, 2, 1.03, 0.52)
    null_group_metrics = (1, 1, None, None)
    assert rows(run(markets.revenue_rollup, invoice_lines=lines)) == [
        ("all", None, None, *metrics),
        *[
            ("country", None, None, *null_group_metrics),
            ("country", None, "X", *metrics),
        ],
        *[
            ("month", None, None, *null_group_metrics),
            ("month", JANUARY, None, *metrics),
        ],
        *[
            ("month_country", None, None, *null_group_metrics),
            ("month_country", JANUARY, "X", *metrics),
        ],
    ]


def test_top_products_include_ties_and_previous_ranks_outside_top_ten(run):
    units = [20 - i for i in range(9)] + [5, 5, 4]
    lines = [
        make_invoice_line("1", code=f"p{i:02}", units=count)
        for i, count in enumerate(units)
    ]
    lines += [
        make_invoice_line("2", 1, "p11", day="2/1/2024 0:00"),
        make_invoice_line("3", 1, "p00", day="3/1/2024 0:00"),
    ]
    assert rows(run(markets.top_products_by_market, invoice_lines=lines))[9:] == [
        (None, JANUARY, "p09", 5, 10, None),
        (None, JANUARY, "p10", 5, 10, None),
        (None, FEBRUARY, "p11", 1, 1, 12),
        (None, MARCH, "p00", 1, 1, None),
    ]


def test_abc_class_changes_when_prior_cumulative_share_reaches_threshold(run):
    revenues = {"x": 80.0, "y": 15.0, "b": 2.5, "B": 2.5, "free": 0.004, None: 50.0}
    lines = [
        make_invoice_line("1", code=code, price=price)
        for code, price in revenues.items()
    ]
    expected = [("x", 80.0, 1, 0.8, "A"), ("y", 15.0, 2, 0.95, "B")]
    expected += [("B", 2.5, 3, 0.975, "C"), ("b", 2.5, 4, 1.0, "C")]
    assert_rows(run(markets.product_abc_classes, invoice_lines=lines), expected)


def test_description_words_are_deduplicated_per_sale(run):
    lines = [
        make_invoice_line("1", label="The RED red-mug", price=0.005),
        make_invoice_line("2", code=None, label="red"),
    ]
    lines += [make_invoice_line("3", label="café", price=None), make_invoice_line("4")]
    result_df = run(markets.description_word_revenue, invoice_lines=lines)
    assert rows(result_df) == [
        ("caf", 1, 1, None),
        ("mug", 1, 1, 0.01),
        ("red", 2, 1, 1.01),
    ]


def order(order_id, prices, total=None, day=None):
    items = prices and [
        None if price is None else ("P", None, 1, price) for price in prices
    ]
    return order_id, None, day, total, items


def test_reconciles_stated_totals_with_line_items(run):
    input_orders = [
        order("a", [1.0025, 0.0025], 1.005),
        order("b", [2.0], 1.99),
        order("c", [], 1.0),
    ]
    input_orders += [
        order("d", None),
        order("e", [1.0, None], 1.0),
        order("f", [1.0], math.inf),
    ]
    assert rows(run(orders.order_total_check, shop_orders=input_orders)) == [
        *[("a", 1.005, 1.01, 0.0, "match"), ("b", 1.99, 2.0, -0.01, "mismatch")],
        *[("c", 1.0, None, None, "no_items"), ("d", None, None, None, "no_items")],
        *[
            ("e", 1.0, None, None, "incomplete"),
            ("f", math.inf, 1.0, None, "incomplete"),
        ],
    ]


def test_reverting_to_previous_price_starts_new_period(run):
    prices_by_day = {
        "01": [1.0, 1.0, 2.0],
        "05": [1.0],
        "06": [1.0, 2.0],
        "7": [9.0],
        "09": [1.0, math.nan],
    }
    input_orders = [
        order("o", prices, day=f"2024-01-{day}")
        for day, prices in prices_by_day.items()
    ]
    jan_6, jan_9 = date(2024, 1, 6), date(2024, 1, 9)
    assert rows(run(orders.product_price_periods, shop_orders=input_orders)) == [
        ("P", JANUARY, jan_6, 1.0, 2),
        ("P", jan_6, jan_9, 2.0, 1),
        ("P", jan_9, None, 1.0, 1),
    ]


def test_inferred_column_types_widen_at_type_boundaries(run):
    lines = [(1, "f", ",".join(INVOICE_HEADERS))]
    lines += [(1, "f", f'{2**31 - 1},{2**63 - 1},," 5 ",,1.5,,')]
    lines += [(1, "g", f"{2**31},{2**63},,-7,,1e3,,"), (1, "g", "too,few")]
    result_df = run(loads.invoice_csv_column_types, invoice_drops=add_line_ids(*lines))
    assert {
        name: tuple(rest) for file, name, *rest in rows(result_df) if file == "f"
    } == {
        "InvoiceNo": (0, "int", "bigint"),
        "StockCode": (0, "bigint", "double"),
        "Quantity": (0, "int", "int"),
        "UnitPrice": (0, "double", "string"),
        **dict.fromkeys(
            ["Description", "InvoiceDate", "CustomerID", "Country"], (1, None, None)
        ),
    }


def test_json_field_profiling_descends_one_level_into_products(run):
    lines = [
        (2, "f", '{"A": "1", "products": [{"q": 1}, {"q": 2.5, "o": {"deep": 1}}, 7]}')
    ]
    lines += [(1, "f", '{"a": null, "products": [{"q": 3}]}'), (1, "f", '{"cut": 1')]
    assert rows(
        run(loads.order_json_field_types, order_drops=add_line_ids(*lines))
    ) == [
        *[
            ("A", "string", 1, 1, 2),
            ("a", "null", 1, 1, 1),
            ("products", "array", 2, 2, 1),
        ],
        *[("products[].o", "object", 1, 1, 2), ("products[].q", "number", 3, 2, 1)],
    ]


def test_file_word_stats_and_rank_coverage(run):
    lines = add_line_ids(
        ("f", "Bee ant, the BEE ant"), ("f", ""), ("F", "ant wasps"), ("mute", "a an")
    )
    assert rows(run(text.file_word_stats, corpus_lines=lines)) == [
        ("F", 1, 2, 2, 1, 4.0, "ant"),
        ("f", 2, 4, 2, 1, 3.0, "ant"),
        ("mute", 1, 0, 0, 0, None, None),
    ]
    expected = [("ant", 3, 1, 3, 0.5), ("bee", 2, 2, 5, 5 / 6), ("wasps", 1, 3, 6, 1.0)]
    assert_rows(run(text.word_rank_coverage), expected)


def test_top_words_are_limited_to_twenty_per_language_but_totals_include_all(run):
    long_text = " ".join(f"w{i:02}" for i in range(21))
    docs = add_line_ids(
        ("Été été été the", None), (long_text, "xx"), ("w20", "xx"), (None, "yy")
    )
    actual = rows(run(text.top_words_by_language, documents=docs))
    assert actual[:2] == [(None, 1, "été", 2, 3, 2), (None, 2, "été", 1, 3, 2)]
    assert actual[2::19] == [("xx", 1, "w20", 2, 22, 21), ("xx", 20, "w18", 1, 22, 21)]
    assert len(actual) == 22


def test_reading_behind_watermark_can_fall_in_open_window(run):
    arrivals = [("10:09", 1), ("10:07", 5), ("10:05", 5), ("10:04:59", 5), ("never", 5)]
    readings = [
        (None, None, f"2024-01-01 {time_str}", batch_no)
        for time_str, batch_no in arrivals
    ]
    result_df = run(sensors.sensor_lateness_report, sensor_readings=readings)
    assert rows(result_df.where("delay_minutes <= 10")) == [
        *[(1, 2, None, 1, 0, 0, 0), (1, 10, None, 1, 0, 0, 0)],
        *[
            (5, 2, at("2024-01-01 10:07"), 4, 1, 2, 1),
            (5, 10, at("2024-01-01 09:59"), 4, 1, 0, 0),
        ],
    ]


def test_calibration_detects_stuck_sensor_and_requires_twelve_windows(run):
    readings = []
    for hour in range(12):
        temps_by_sensor = {"stuck": 10.0, "steep": 2.0 * hour - 10} | (
            {"brief": 1.0 * hour} if hour else {}
        )
        readings += [
            (sensor_id, temperature, f"2024-01-01 {hour:02}:00", 1)
            for sensor_id, temperature in temps_by_sensor.items()
        ]
    actual = rows(run(sensors.sensor_calibration_fit, sensor_readings=readings))
    expected = [("steep", 12, 2.0, -10.0, 0.0), ("stuck", 12, 0.0, 10.0, 0.0)]
    assert actual == [pytest.approx(row, abs=1e-5) for row in expected]


def test_ledger_reverses_all_stored_rows_and_skips_duplicate_updates(run):
    order_template = '{"order_id": "o", "products": [{"product_id": "%s", "quantity": 1, "price": 1.005}]}'
    lines = add_line_ids(
        (2, "f", order_template % "Q"),
        (1, "f", order_template % "P"),
        (1, "f", order_template % "P"),
    )
    existing_orders = [
        order("o", [1.0, None]),
        order("o", [2.0]),
        order("untouched", [5.0]),
    ]
    assert rows(
        run(loads.order_adjustments_job, shop_orders=existing_orders, order_drops=lines)
    ) == [
        (0, 2, "o", "P", -1, -1.005),
        (0, 2, "o", "Q", 1, 1.005),
        (1, 1, "o", "P", -1, -1.995),
    ]


DUPLICATE_KEY_ORDER_JSON = (
    '{"order_id": "x", "order_id": "o", "note": {"n": 1, "n": 2},'
    ' "products": [{"product_id": "P", "quantity": 1, "quantity": 5}]}'
)
DUPLICATE_KEY_READING_JSON = (
    '{"sensor_id": "s", "temperature": 20, "temperature": 99, "note": {"n": 1, "n": 2},'
    ' "timestamp": "2024-01-01 10:00"}'
)


@pytest.mark.parametrize(
    "query, expected",
    [
        (loads.order_json_load, {"status": "loaded", "order_id": "o", "units": 5}),
        (loads.order_upsert, {"order_id": "o", "origin": "updated"}),
        (loads.product_summary_stream, {"total_quantity": 5}),
        (
            sensor_streams.sensor_json_load_stream,
            {"status": "loaded", "temperature": 99},
        ),
        (sensor_streams.sensor_baseline_alerts_stream, {"temperature": 99}),
        (sensor_streams.sensor_monitor_job, {"sensor_id": "s", "avg_temp": 99}),
    ],
)
def test_duplicate_json_key_uses_last_value_in_any_session(spark, run, query, expected):
    result_df = run(
        query,
        spark.newSession(),
        shop_orders=[order("o", None)],
        order_drops=add_line_ids((1, "f", DUPLICATE_KEY_ORDER_JSON)),
        sensor_readings=[("s", 20.0, None, 1)] * 30,
        sensor_drops=add_line_ids((1, "f", DUPLICATE_KEY_READING_JSON)),
    )
    assert rows(result_df, *expected) == [tuple(expected.values())]


EPOCH_BOUNDARY_TIMESTAMPS = ["1969-12-31 22:00", "1970-01-01 00:00"]


@pytest.mark.parametrize(
    "query, column",
    [
        (sensor_streams.sensor_tumbling_stats_stream, "window_start"),
        (sensor_streams.sensor_sliding_stats_stream, "window_start"),
        (sensor_streams.sensor_monitor_job, "window_start"),
        (sensor_streams.sensor_late_data_stream, "window_start"),
        (sensor_streams.sensor_hottest_stream, "window_start"),
        (sensor_streams.sensor_dedup_stream, "reading_ts"),
        (sensor_streams.sensor_sessions_stream, "session_start"),
        (sensor_streams.sensor_hourly_rollup_stream, "hour_start"),
    ],
)
def test_streams_retain_epoch_and_pre_epoch_timestamps(run, query, column):
    timestamps = [*EPOCH_BOUNDARY_TIMESTAMPS, "2024-01-01 00:00"]
    result_df = run(
        query,
        sensor_readings=[("s", 20.0, ts, 1) for ts in timestamps],
        sensor_drops=add_line_ids(
            *((1, "f", f'{{"timestamp": "{ts}"}}') for ts in timestamps)
        ),
    )
    assert {(at(ts),) for ts in EPOCH_BOUNDARY_TIMESTAMPS} <= set(
        rows(result_df, column)
    )
