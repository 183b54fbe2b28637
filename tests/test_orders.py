"""Test the order jobs using synthetic orders and an in-process database."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import day
from tallymill.plans.orders import queries, sql
from tallymill.schemas import ORDER_COLUMNS, SALES_ORDERS
from tests.compare import connect
from tests.frames import make_df, read_json, rows
from tests.odd_tables import write_tables

ORDERS = [
    ("S'1", "2030-01-31", "K1", "Trade", "card", "Nord", "500.00"),
    ("S2", "2030-01-31", "K2", "Home", "cash", " Süd ", "499.99"),
    ("s2", "2030-02-01", "K1", "Trade", "cash", "北 🪁", "99999999.99"),
    ("S4", "2030-02-01", "", "Home", "card", "Nord", "-0.50"),
]


def _make_order_version(feed_seq, order_id, amount, order_date="2030-03-01") -> tuple:
    return (feed_seq, order_id, order_date, "K1", "Trade", "card", "Nord", amount)


@pytest.fixture
def orders(spark):
    return make_df(spark, SALES_ORDERS, ORDERS)


def test_consolidation_counts_each_valid_row_once(spark, tmp_path):
    header = ",".join(ORDER_COLUMNS)
    tables = {
        "order_lines": [
            *[("A1", "2030-01-02", "K1", "Saw", 2, "1.0025")] * 2,
            (" ", "2030-01-02", "UNKNOWN_CUSTOMER", "Saw", None, 1),
            ("A2", "2030-02-30", "K1", "Saw", 1, 1),
        ],
        "raw_orders": [
            (1, " P1", "2030/01/03", "", "Axe", "2.5", "2.675"),
            (2, "P2", "", "", "", "", ""),
        ],
        "order_csv_files": [
            (
                1,
                "a",
                f"{header}\nB1,2030-01-04,K1,Hoe,3,2\nB1,2030-01-04,K1,Hoe,x,1\nB2,never",
            ),
            (2, "b", "order_id,order_date\nB3,2030-01-04"),
        ],
        "sales_orders": ORDERS[1:2],
        "customer_master": [
            (1, "K1", "", "Home", ""),
            (2, "K1", "", "Trade", ""),
            (3, None, "", "X", ""),
        ],
    }
    for _ in range(2):
        actual = queries.orders_consolidation(
            spark, write_tables(tmp_path, tables), f"{tmp_path}/out"
        )
        assert rows(
            actual.withColumn("order_date", day("order_date")), "source", "order_id"
        ) == [
            ("branches", "B1", 4, "K1", "Trade", 2, 9.0),
            ("database", "S2", 31, "K2", "Unknown", 1, 499.99),
            ("hand_kept", "P1", 3, None, "Unknown", 1, 5.35),
            ("lines", None, 2, None, "Unknown", 1, 0.0),
            ("lines", "A1", 2, "K1", "Trade", 2, 4.01),
        ]
    report = read_json(tmp_path / "out" / "report.json")
    assert report["lines"] == {"read": 4, "left_out": 1, "used": 3}
    assert [[*counts.values()] for counts in report.values()][1:] == [
        [2, 1, 1],
        [4, 2, 2],
        [1, 0, 1],
    ]


def test_approx_unique_customers_is_within_five_percent(spark, large_data_dir):
    exact = connect(large_data_dir).sql(sql.EXACT_UNIQUE_CUSTOMERS).fetchall()
    estimates = {
        row[:4]: row[4]
        for row in rows(queries.approx_unique_customers(spark, large_data_dir))
    }
    assert estimates == pytest.approx(
        {row[:4]: row[4] for row in exact}, rel=0.05, abs=2
    )
