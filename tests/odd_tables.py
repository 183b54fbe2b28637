"""Small, randomly generated tables of edge-case and deliberately corrupted rows.

Low-cardinality columns produce many ties, duplicates, hot keys and null keys on both join sides.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tallymill.schemas import LOG_FIELDS, ORDER_COLUMNS, SALES, TABLES
from tests.frames import make_arrow_table

DAYS = [
    "2025-06-30",
    "2025-07-01",
    "2025-07-09",
    "2025-08-31",
    "2025-10-01",
    "2026-01-01",
]
DATES = [*DAYS, None, "2025-02-30", "2025/07/01", " 2025-07-01", "later"]
IDS = [None, "K1", "K1", "K1", "K2", "K3", "K4", "k2", "K2 ", " ", "K'5"]
NAMES = [None, " ", "Alder", "ALDER ", "Birch  Ltd", "birch ltd", "Çedar", "çedar"]
SEGMENTS = ["Home", "home", "Trade", "Unknown"]
PRODUCTS = [
    None,
    "Mug",
    "Mug",
    "Mug ",
    "mug",
    "Ｚip",
    "🪁",
    'Lamp, 12"',
    "Two\nlines",
    "3\\4",
]
CATEGORIES = [None, "Kitchen", "KITCHEN", "Décor"]
QUANTITIES = [None, 0, 1, 1, 2, -1, 40]
PRICES = [None, 0, 2.675, 0.125, 5, 5, 5, 5.005, 50, -1]
AMOUNTS = [0, 500, 499.99, -500, 12.5, 12.5, 99999999.99]
NUMBERS = [
    None,
    "",
    " ",
    "NA",
    "NA ",
    "0",
    "-0",
    "0.4",
    "1",
    "2.5",
    " 3\u3000",
    "-2",
    "1e2",
    "inf",
    "1,5",
]
CLOCKS = [
    "T00:00:00Z",
    " 00:05:00",
    "T00:10:00.000001Z",
    "T09:04:00+09:00",
    "T23:59:59.9-00:30",
    "",
]
TIMES = [
    *(day + time_suffix for day in DAYS[:3] for time_suffix in CLOCKS),
    None,
    "",
    "2025-07-01T24:00:00Z",
]
RECEIPT_TIMES = [
    "01/Jul/2025:09:00:00 +0900",
    " 01/jul/2025:05:30:00 -0030\t",
    "2025/07/02 05:59:59",
    "07/02/2025 12:05:00 am",
    "31/Jun/2025:00:00:00 +0000",
    "13/07/2025 01:00:00 PM",
]
ENDPOINTS = [None, "\t", "/a", "/a", "/a", " /a", "/unknown", "/b/1", "/b/2"]
METHODS = [None, "", "GET", "GET", "get"]
STATUSES = [None, "OK", "0", "99", "200", "404", "499.5", "500", "503", "599", "599.5"]
LATENCIES = [None, "NaN", "-2.675", "0", "10", "10", "10", "11.5", "12", " 13", "9e3"]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate random edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def sample_rows(count: int, *columns: list) -> list[tuple]:
        return [tuple(map(rng.choice, columns)) for _ in range(count)]

    def add_ids(rows: list[tuple]) -> list[tuple]:
        return [
            (n, *row) for n, row in zip(rng.sample(range(-5, 999), len(rows)), rows)
        ]

    def make_file_rows(bodies: list[str]) -> list[tuple]:
        return add_ids([("same name", body) for body in bodies])

    def to_dicts(names: list[str], rows: list[tuple]) -> list[dict]:
        return [dict(zip(names, row)) for row in rows]

    order_ids = [f"S{n}" for n in range(30)]
    sale_choices = (DATES, PRODUCTS, CATEGORIES, QUANTITIES, PRICES)
    order_choices = (DAYS, IDS[1:], SEGMENTS, ["card", "Card"], ["Nord", ""])
    request_choices = (TIMES, ENDPOINTS, METHODS, STATUSES, LATENCIES)
    sales = sample_rows(150, *sale_choices)
    exports = [sales[:70], sales[75:], sample_rows(5, *sale_choices), []]
    feed_choices = (order_ids[25:] + ["N1", "N2"], *order_choices, [*AMOUNTS, 10**8])
    feed = add_ids(sample_rows(60, *(values * 4 + [None] for values in feed_choices)))
    logs = add_ids(sample_rows(200, *request_choices))
    drift_fields = [
        {},
        {"client": "old"},
        {"client": {"geo": {"zone": 1}}},
        {"endpoint": {"path": "/a"}},
    ]
    records = [
        record | rng.choice(drift_fields)
        for record in to_dicts(LOG_FIELDS, sample_rows(90, *request_choices))
    ]
    return {
        "sales_records": sales + sales[:5],
        "sales_json_files": make_file_rows(
            [*(json.dumps(to_dicts(SALES.names, e)) for e in exports), "[{"]
        ),
        "order_lines": sample_rows(
            200,
            [None, *order_ids],
            DATES,
            [*IDS, "k1", "K9"],
            PRODUCTS,
            *sale_choices[3:],
        ),
        "customer_master": add_ids(
            sample_rows(14, [*IDS, "K7"], NAMES, [None, *SEGMENTS], [None, "Nord"])
        ),
        "sales_orders": [
            (key, *row)
            for key, row in zip(order_ids, sample_rows(30, *order_choices, AMOUNTS))
        ],
        "sales_order_feed": feed + feed[::3],
        "raw_orders": add_ids(
            sample_rows(
                120,
                [None, "NA", " S1", *order_ids[:4]],
                DATES,
                IDS,
                PRODUCTS,
                NUMBERS,
                NUMBERS,
            )
        ),
        "order_csv_files": make_file_rows(
            ["", ",".join(ORDER_COLUMNS) + "\nS1,2025-07-01,,,x,2,3", "a\n1"]
        ),
        "api_logs": logs + logs[::7],
        "api_log_lines": make_file_rows(
            [*map(json.dumps, records), "", " ", "{}", "[{}]", "7", "{}{}", "{'"]
        ),
        "api_log_receipts": add_ids(
            sample_rows(
                300,
                [None, 5000, *(row[0] for row in logs)],
                [None, "east"],
                TIMES + RECEIPT_TIMES,
            )
        ),
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to `data_dir` as Parquet; tables not provided are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
