"""Generate small edge-case tables with nulls, ties, duplicates, hot keys and malformed values.

All data, including the corrupted lines, is synthetic.
"""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.schemas import INVOICE_HEADERS, TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    "a,b",
    'say "hi"',
    "back\\",
    " pad ",
    "two\nlines",
    "cr\r\nlf",
]
EDGE_CASE_TEXTS += [
    "ﬁ",
    "\U0001f600",
    "Total",
    "x.y`z",
    "#note",
    '"',
    "nul\0",
    "\r",
    "\ufeffbom",
    "\t",
]
NON_FINITE = [math.nan, math.inf, -math.inf]


def _sample_with_edge_cases(
    random: Random, typical_values: list, edge_cases: list, edge_case_rate: float = 0.15
):
    return random.choice(
        edge_cases if random.random() < edge_case_rate else typical_values
    )


def _generate_corpus_lines(random: Random) -> list[tuple]:
    words = [
        "The",
        "cat",
        "CAT",
        "dog",
        "isn't",
        "a",
        "café",
        "007",
        "7",
        "x_y",
        "İs",
        "K",
    ]
    words += ["\t", "\U0001f600", "z" * 300, *(f"w{i}" for i in range(15))]
    files = ["big.txt"] * 3 + ["Big.txt", "b c.txt", ""]
    lines = [
        (
            random.choice(files),
            " ".join(random.choices(words, k=random.choice([0, 0, 1, 2, 9]))),
        )
        for _ in range(150)
    ]
    lines += [("silent.txt", "the a an"), ("silent.txt", ""), ("own.txt", "unheard")]
    return [(7 * i - 50, *line) for i, line in enumerate(lines)]


def _generate_count_lines(random: Random) -> list[tuple]:
    words = [
        "cat",
        "Cat",
        " cat",
        "",
        '"q',
        "é",
        "é",
        "a: 5",
        "the",
        "\U0001f600",
        "ﬁ",
    ]
    words += [f"w{i}" for i in range(15)]
    suffixes = ["\t1", "\t2", "\t 3 ", "\t+4", "\t-5", "\t006", "\t0", "\t\t7", "\t8\t"]
    suffixes += ["", "\t", "\tx", "\t3.0", "\t1_0", "\t1\t2", f"\t{2**63}", "\t٣"]
    lines = [random.choice(words) + random.choice(suffixes) for _ in range(250)]
    lines += [f"wide\t{2**63 - 1}", "wide\t9", f"wide\t{-(2**63)}"]
    return [(i, f"counts-{i % 3}", line) for i, line in enumerate(lines)]


def _generate_documents(random: Random) -> list[tuple]:
    texts = [
        None,
        *(line for _, _, line in _generate_corpus_lines(random)),
        "Größe éte 中文 ٣",
    ]
    return [
        (i, text, random.choice([None, "", "en", "en", "EN"]))
        for i, text in enumerate(texts)
    ]


def _generate_invoice_lines(random: Random) -> list[tuple]:
    months = [(11, 2023), (12, 2023), (1, 2024), (3, 2024), (5, 2024), (6, 2024)]
    dates = [
        f"{m}/{d}/{y} {t}"
        for m, y in months
        for d in (1, 30)
        for t in ("0:01", "23:59")
    ]
    edge_case_dates = [
        None,
        "",
        " 01/02/2024 03:04 ",
        "2/30/2024 1:00",
        "1/1/2024",
        "3/10/2024 2:30",
    ]
    edge_case_dates += ["1/1/2024 24:00", "2024-01-01 10:00:00", "1/1/24 1:00"]
    stock_codes = ["A", "a", "007", "7", "B", "C", "D", "E"]
    rows = []
    for i in range(130):
        invoice_no = _sample_with_edge_cases(
            random, [f"{i % 110}"], [None, "", f"c{i}", f" C{i}"], 0.1
        )
        invoice_no = f"C{i}" if i % 7 == 0 else invoice_no
        customer_id = _sample_with_edge_cases(
            random, [1] * 6 + list(range(2, 14)), [None, 0, -1, 2**53 + 1]
        )
        date = random.choice(dates)
        country = _sample_with_edge_cases(
            random, ["Here", "Here", "There"], EDGE_CASE_TEXTS[:5]
        )
        for _ in range(random.choice([1, 2, 6, 14, 20])):
            row = (
                invoice_no,
                _sample_with_edge_cases(random, stock_codes, EDGE_CASE_TEXTS, 0.1),
                _sample_with_edge_cases(
                    random, ["RED LAMP", "the red red Mug"], EDGE_CASE_TEXTS
                ),
                _sample_with_edge_cases(random, [1, 1, 2, 3], [None, 0, -1, -40, 40]),
                _sample_with_edge_cases(random, [date], edge_case_dates + dates[:3]),
                _sample_with_edge_cases(
                    random,
                    [1.005, 2.5, 50.0],
                    [None, 0.0, -3.0, 0.00405, 1e-9, *NON_FINITE],
                ),
                customer_id,
                country,
                _sample_with_edge_cases(random, [1 + i // 12], [-1, 3, 14]),
            )
            rows += [row] * _sample_with_edge_cases(random, [1], [2, 3])
    rows += [("same", "A", "copy", 1, dates[0], 0.004, 1, "Here", 2)] * 200
    rows += [("lone", "A", None, None, None, 1.0, 77, None, 2)]
    rows += [("bulk", "Z", None, 2**31 - 1, dates[1], 0.001, 78, None, 2)] * 2
    return [*rows, (*[None] * 8, 5)]


def _assign_batches(random: Random, lines: list[str]) -> list[tuple]:
    batch_ids = [random.choice([1, 2, 2, 4, 7]) for _ in lines]
    return [
        (i, batch_id, f"drop-{batch_id}", lines[i])
        for i, batch_id in enumerate(batch_ids)
    ]


def _generate_invoice_batches(random: Random) -> list[tuple]:
    texts = [
        "x",
        "",
        '""',
        '"a,b"',
        '"a""b"',
        'a"b',
        " pad ",
        "back\\",
        '"back\\"',
        '""""',
        ' "x"',
    ]
    numbers = [
        "1",
        "-2",
        "+3",
        " 4 ",
        "17.0",
        "-0.9",
        '"5"',
        "",
        "1e3",
        ".5",
        "5.",
        "n/a",
        " ",
    ]
    numbers += [str(2**31), f"{2**63 - 1}.5", str(2**63)]
    column_choices = [
        texts,
        ["007"],
        texts,
        numbers,
        [""],
        numbers[:7],
        numbers[-3:-1],
        texts,
    ]
    lines = [",".join(map(random.choice, column_choices)) for _ in range(120)]
    lines += [
        "",
        "  ",
        ",".join(INVOICE_HEADERS),
        "a,b",
        ",,,,,,,",
        ",,,,,,,,",
        '1,2,"cut',
    ]
    lines += [',,,,,,,"open', ',,,,,,,"open""', ',,"' + 'long "" ' * 3000 + '",,,,,']
    return _assign_batches(random, lines)


def _generate_order(random: Random, edge_case_prices: list) -> dict:
    def generate_product() -> dict | None:
        fields = {
            "product_id": _sample_with_edge_cases(
                random, ["P1", "P1", "p1", "P2", "P10", "P3", "P4"], EDGE_CASE_TEXTS
            ),
            "name": _sample_with_edge_cases(random, ["Pen"], EDGE_CASE_TEXTS),
            "quantity": _sample_with_edge_cases(random, [1, 2], [None, 0, -1, 2**33]),
            "price": _sample_with_edge_cases(
                random, [2.5, 1.005], [None, 0.0, *edge_case_prices]
            ),
        }
        return None if random.random() < 0.05 else fields

    dates = [f"2024-01-0{day}" for day in range(1, 9)]
    products = [generate_product() for _ in range(random.choice([0, 1, 1, 2, 6]))]
    return {
        "order_id": _sample_with_edge_cases(
            random, [f"o{n}" for n in range(60)] + ["o1"] * 20, [None, "", "O1"]
        ),
        "customer_name": _sample_with_edge_cases(
            random, ["Guest"] * 3 + ["Ana", "ana", "Bo", "Cy"], EDGE_CASE_TEXTS, 0.3
        ),
        "order_date": _sample_with_edge_cases(
            random, dates, [None, "2024-02-30", "2024-1-5", " 2024-01-05"]
        ),
        "total_amount": _sample_with_edge_cases(
            random, [2.5, 5.0, 1.005], [None, *edge_case_prices]
        ),
        "products": _sample_with_edge_cases(random, [products], [None]),
    }


def _generate_shop_orders(random: Random) -> list[tuple]:
    orders = [tuple(_generate_order(random, NON_FINITE).values()) for _ in range(110)]
    return orders + orders[:10] + [(None,) * 5]


def _make_malformed_json(line: str) -> list[str]:
    return [
        "",
        " ",
        "null",
        "7",
        "words",
        "{}",
        f"[{line}]",
        line[:-1],
        line + " x",
        line + line,
    ]


def _generate_order_batches(random: Random) -> list[tuple]:
    replacements = [
        ('"customer_name"', '"Customer_name"'),
        ('"quantity": 1', '"quantity": "+1"'),
        ('"quantity": 2', '"quantity": 2.5'),
        ('"quantity": 2', '"quantity": "two"'),
        ('"total_amount": 2.5', '"total_amount": "2.5"'),
        ('"order_id": "o2"', '"order_id": 2'),
        ('"product_id": "P2"', '"product_id": 2'),
        ('"products"', '"goods"'),
        ('"products": null', '"products": "[]"'),
        ('"products": []', '"products": [7, "x", [], {}]'),
        ('"order_date"', '"a.b": {"c": [1]}, "ok": true, "order_date"'),
    ]
    lines = [
        json.dumps(_generate_order(random, ["3.25", "free", True])).replace(
            *random.choice(replacements)
        )
        for _ in range(160)
    ]
    return _assign_batches(
        random, lines + _make_malformed_json(lines[0]) + [f" {lines[1]} "]
    )


def _generate_reading(random: Random, minute: int) -> tuple:
    event_time = datetime(2024, 3, 10, 2) + timedelta(
        minutes=minute - _sample_with_edge_cases(random, [0], [3, 40, 130])
    )
    valid_timestamps = [
        f"{event_time}",
        f"{event_time:%FT%T}Z",
        f" {event_time}.250 ",
        f"{event_time:%F %R}",
    ]
    valid_timestamps += [
        f"{event_time + timedelta(hours=2):%FT%T}+02:00",
        f"{event_time:%FT%R}Z",
    ]
    invalid_timestamps = [
        None,
        "",
        "no fix",
        "2024",
        "2024-03-10",
        "03:04:05",
        "2024-13-40 25:61:00",
    ]
    return (
        _sample_with_edge_cases(
            random, ["s0", "s0", "s1", "s2"], [None, "S0", "s0 ", ""]
        ),
        _sample_with_edge_cases(
            random,
            [20.25, 27.5, 28.0, 29.0, 30.0, 30.5, 41.0],
            [None, -7.0, *NON_FINITE],
        ),
        _sample_with_edge_cases(
            random, valid_timestamps, [*invalid_timestamps, "2000-01-01 00:00:07"], 0.08
        ),
    )


def _generate_sensor_readings(random: Random) -> list[tuple]:
    minutes = [*range(0, 150), *range(164, 200), *range(270, 303)]
    rows = [
        (*_generate_reading(random, m), 1 + m // 60)
        for m in random.choices(minutes, k=600)
    ]
    return (
        rows
        + rows[:30]
        + [("s0", 20.25, "2024-03-10 07:02:00", 6), ("mute", None, None, 6)]
    )


def _generate_sensor_batches(random: Random) -> list[tuple]:
    lines = []
    for _ in range(150):
        sensor_id, _, timestamp = _generate_reading(random, random.randrange(45))
        temperature = _sample_with_edge_cases(
            random, [20.25, 29, 95.5], [None, "21.5", "NaN", True, [1]]
        )
        reading = {
            "timestamp": timestamp,
            "temperature": temperature,
            "sensor_id": sensor_id,
        }
        lines.append(json.dumps(reading))
    return _assign_batches(
        random,
        lines + _make_malformed_json(lines[0]) + ['{"Sensor_id": "s0", "battery": 1}'],
    )


def write_table(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / f"{table_name}.parquet")


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Generate all input tables and write them to a directory in random row order."""
    generators = {
        "corpus_lines": _generate_corpus_lines,
        "count_lines": _generate_count_lines,
        "documents": _generate_documents,
        "invoice_lines": _generate_invoice_lines,
        "invoice_drops": _generate_invoice_batches,
        "shop_orders": _generate_shop_orders,
        "order_drops": _generate_order_batches,
        "sensor_readings": _generate_sensor_readings,
        "sensor_drops": _generate_sensor_batches,
    }
    for table_name, generate_rows in generators.items():
        random = Random(f"{table_name}-{seed}")
        rows = generate_rows(random)
        random.shuffle(rows)
        write_table(data_dir, table_name, rows)
