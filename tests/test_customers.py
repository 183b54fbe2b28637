"""Tests for the customer jobs using synthetic customers and orders."""

from tallymill.plans.customers import master, order_lines, segments
from tallymill.plans.customers.segments import run_customer_report
from tallymill.schemas import CUSTOMER_MASTER, CUSTOMERS, ORDER_LINES
from tallymill.sources.tables import load_table
from tests.frames import make_df, read_json, rows, read_rows_in_file_order, write
from tests.plans import recorded_plans

CUSTOMERS_CSV = """segment,customer_id,customer_name
Trade,K1,Alder Ltd
Home,K2,Birch
Trade,K2,
,K3,Cedar
"""
ORDERS_CSV = """order_id,order_date,customer_id,product,quantity,unit_price
A1,2030-01-03,K1,Saw,2,10
A2,2030-01-02,K2,Axe,4,5
A3,,K9,Axe,1,2.675
,2030-01-01,K3,Nail,1,
A5,2030-01-01,NA,Nail,3,1
"""


def _make_segment_summary(*values) -> dict:
    names = (
        "segment",
        "total_sales",
        "order_count",
        "avg_order_amount",
        "unique_customers",
    )
    return dict(zip(names, values))


def test_customer_report_writes_summary_and_orphan_orders(spark, tmp_path):
    customers_csv = write(tmp_path / "customers.csv", CUSTOMERS_CSV)
    run_customer_report(
        spark, customers_csv, write(tmp_path / "o.csv", ORDERS_CSV), f"{tmp_path}/out"
    )
    matched_segments = [
        _make_segment_summary("Trade", 40, 2, 20, 2),
        _make_segment_summary("Home", 20, 1, 20, 1),
    ]
    assert read_json(tmp_path / "out" / "report.json") == {
        "summary": {
            "customers_count": 4,
            "orders_count": 5,
            "inner_join_rows": 4,
            "left_join_rows": 6,
            "orphan_order_count": 3,
        },
        "segment_sales_inner": matched_segments,
        "segment_sales_left": [
            *matched_segments,
            _make_segment_summary("Unknown", 5.67, 2, 2.84, 2),
        ],
        "top_products_by_segment_inner": [
            {
                "segment": "Home",
                "product": "Axe",
                "total_sales": 20,
                "total_quantity": 4,
            },
            {
                "segment": "Trade",
                "product": "Axe",
                "total_sales": 20,
                "total_quantity": 4,
            },
        ],
    }
    orphans = read_rows_in_file_order(tmp_path / "out" / "orphan_orders")
    assert [(o["order_id"], o["line_total"]) for o in orphans] == [
        ("A5", 3),
        ("A2", 20),
        ("A3", 2.67),
    ]


def test_customer_report_accepts_fractional_quantities_and_high_precision_prices(
    spark, tmp_path
):
    orders = f"{ORDERS_CSV.splitlines()[0]}\nA1,d,K1,Oil,1.5,2\nA2,d,K1,Oil,1000000,0.0000004\n"
    paths = write(tmp_path / "customers.csv", CUSTOMERS_CSV), write(
        tmp_path / "orders.csv", orders
    )
    run_customer_report(spark, *paths, f"{tmp_path}/out")
    assert read_json(tmp_path / "out" / "report.json")[
        "top_products_by_segment_inner"
    ] == [
        {
            "segment": "Trade",
            "product": "Oil",
            "total_sales": 3.4,
            "total_quantity": 1000001,
        }
    ]


def test_customer_report_detects_hot_keys_without_extra_scan(
    spark, tmp_path, as_if_large
):
    customer_ids = ["K1"] * 200 + [None] * 100 + ["K9"] * 50
    lines_df = make_df(
        spark, ORDER_LINES, [("A1", "d", key, "Saw", 1, 2) for key in customer_ids]
    ).coalesce(1)
    customer_rows = [
        ("K1", "Alder", "Trade"),
        ("K1", None, "Trade"),
        (None, "Birch", "Home"),
    ]
    master_counts_df = segments.count_master_rows(
        make_df(spark, CUSTOMERS, customer_rows)
    )
    with recorded_plans() as plans:
        segments.publish_customer_report(lines_df, master_counts_df, str(tmp_path))
    assert not any("Sample" in plan for plan in plans)
    assert any("RoundRobinPartitioning" in plan and "_salt" in plan for plan in plans)
    assert read_json(tmp_path / "report.json")["top_products_by_segment_inner"] == [
        {
            "segment": "Trade",
            "product": "Saw",
            "total_sales": 800,
            "total_quantity": 400,
        },
        {
            "segment": "Home",
            "product": "Saw",
            "total_sales": 200,
            "total_quantity": 100,
        },
    ]
    orphans = [
        row["customer_id"]
        for row in read_rows_in_file_order(tmp_path / "orphan_orders")
    ]
    assert sorted(orphans) == ["K1"] * 200 + ["K9"] * 50


def test_customer_report_handles_empty_orders(spark, tmp_path, either_path):
    orders_csv = write(tmp_path / "orders.csv", f"{ORDERS_CSV.splitlines()[0]}\n")
    customers_csv = write(tmp_path / "customers.csv", CUSTOMERS_CSV)
    assert (
        rows(run_customer_report(spark, customers_csv, orders_csv, f"{tmp_path}/out"))
        == []
    )
    assert read_json(tmp_path / "out" / "report.json")["summary"]["orders_count"] == 0


def test_duplicate_customers_are_linked_by_non_blank_id_or_name(spark, either_path):
    customer_rows = [
        (9, "K1", "Alder  Ltd"),
        (2, "K2", " alder ltd"),
        (5, "K2", "Alder & Sons"),
        (7, None, "ALDER & SONS"),
        (3, None, " "),
        (4, None, None),
        (6, "k1", " "),
    ]
    groups_df = master.find_duplicate_groups(
        make_df(spark, CUSTOMER_MASTER, [(*r, "", "") for r in customer_rows])
    )
    actual = {row_no: tuple(group) for row_no, _, *group in rows(groups_df)}
    assert actual == {
        **dict.fromkeys((2, 5, 7, 9), (2, 4, 2)),
        3: (3, 1, 0),
        4: (4, 1, 0),
        6: (6, 1, 1),
    }


def test_export_is_sorted_by_position_across_files(
    spark, tmp_path, data_dir, as_if_large
):
    lines_df = load_table(spark, data_dir, "order_lines")
    order_lines.export_sorted(lines_df, str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert [row["position"] for row in read_rows_in_file_order(tmp_path)] == list(
        range(lines_df.count())
    )
