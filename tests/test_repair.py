"""Test the repair jobs using synthetic orders with deliberately invalid values."""

import pyarrow.parquet as pq
import pytest

from tallymill.plans.repair import analysis, branch_files, etl, queries
from tallymill.plans.repair.rules import repair_orders
from tallymill.schemas import ORDER_COLUMNS, RAW_ORDERS
from tallymill.sources.tables import load_table
from tests.faults import stop_during_write
from tests.frames import (
    row_multiset,
    make_df,
    read_json,
    rows,
    read_rows_in_file_order,
    write,
)
from tests.plain_python import (
    compute_expected_load_result,
    parse_csv,
    number,
    parse_order_fields,
)
from tests.plans import recorded_plans

HEADER = ",".join(ORDER_COLUMNS)
DIRTY_CSV = f"""{HEADER}
 P3 ,2030/02/01,K1,Saw\u3000,1,2.675
P2,2030-01-31 23:30:00-01:00,NA,Axe,2,0
P1,2030-01-15, ,,-4,7
P9,2030-02-30,,Hoe,100,100
,2030-02-01,K2,Nail,some,-1
"""


def test_orders_etl_output_and_report_are_idempotent(spark, tmp_path):
    output = tmp_path / "new" / "clean"
    for _ in range(2):
        etl.run_orders_etl(
            spark, write(tmp_path / "orders.csv", DIRTY_CSV), str(output)
        )
        assert [tuple(row.values()) for row in read_rows_in_file_order(output)] == [
            ("P1", "2030-01-15", "UNKNOWN_CUSTOMER", "", 2, 7.0, "2030-01", 14.0),
            ("", "2030-02-01", "K2", "Nail", 2, 2.675, "2030-02", 5.35),
            ("P2", "2030-02-01", "UNKNOWN_CUSTOMER", "Axe", 2, 0.0, "2030-02", 0.0),
            ("P3", "2030-02-01", "K1", "Saw", 1, 2.675, "2030-02", 2.68),
        ]
    first_column = pq.read_metadata(next(output.glob("part-*"))).row_group(0).column(0)
    assert first_column.compression == "UNCOMPRESSED"

    report = read_json(tmp_path / "new" / "clean.report.json")
    assert report["summary"] == {
        "extract": {"input_records": 5},
        "transform": {
            "transformed_records": 4,
            "dropped_invalid_order_date_count": 1,
            "filled_customer_id_count": 2,
            "filled_quantity_count": 2,
            "filled_unit_price_count": 1,
            "quantity_fill_value": 1.5,
            "unit_price_fill_value": 2.67,
        },
        "load": {"output_path": str(output), "loaded_records": 4},
        "total_sales": 22.03,
    }
    assert [row["order_id"] for row in report["sample_cleaned_rows"]] == [
        "P1",
        "",
        "P2",
    ]


@pytest.mark.usefixtures("any_split_size")
@pytest.mark.parametrize("any_split_size", ["128m", "16"], indirect=True)
def test_tied_rows_keep_input_order_in_preview_and_output(spark, tmp_path):
    products = ["first\nline", "second", "third\nline", "fourth"]
    text = "\n".join(
        [HEADER, *(f'P1,2030-01-01,K1,"{product}",1,1' for product in products)]
    )
    result = etl.run_orders_etl(
        spark, write(tmp_path / "orders.csv", text), f"{tmp_path}/out"
    )
    assert [row[4] for row in rows(result.preview, "position")] == products[:3]
    assert [
        row["product"] for row in read_rows_in_file_order(tmp_path / "out")
    ] == products


def test_incremental_load_scans_only_new_file_bodies(spark, tmp_path, data_dir):
    files = load_table(spark, data_dir, "order_csv_files")
    loader = branch_files.OrderFileLoader(spark, str(tmp_path))
    max_file_id = max(rows(files.select("file_id")))[0]
    loader.load(files.filter(f"file_id < {max_file_id}"))
    with recorded_plans() as plans:
        loader.load(files)
        loader.load(files)
    [scan] = [plan for plan in plans if "body:string" in plan]
    assert f"GreaterThanOrEqual(file_id,{max_file_id})" in scan


def test_imputation_uses_defaults_when_no_values_are_valid(spark):
    raw = make_df(spark, RAW_ORDERS, [(1, "P1", "2030-01-01", "K1", "Saw", "0", "NaN")])
    assert rows(repair_orders(raw).select("quantity", "unit_price")) == [(1, 0.0)]
    assert rows(analysis.impute_prices_by_product_median(raw)) == [
        (1, "Saw", 0.0, "overall")
    ]
    assert rows(analysis.audit_repairs(raw), "column_name") == [
        (1, "quantity", "filled", "out_of_range", "0", 1.0),
        (1, "unit_price", "filled", "missing", "NaN", 0.0),
    ]


def test_small_fractional_quantity_is_valid_and_rounds_to_zero(spark):
    raw = make_df(spark, RAW_ORDERS, [(1, "P1", "2030-01-01", "K1", "Saw", "0.4", "9")])
    repaired = repair_orders(raw).select("quantity", "quantity_invalid", "line_total")
    assert rows(repaired) == [(0, False, 0.0)]


def _compute_expected_validation(body: str) -> tuple:
    header, records = parse_csv(body)
    order_rows = parse_order_fields(body)
    quantities = [number(row[4]) for row in order_rows if row[4] is not None]
    issue_counts = (
        len(set(ORDER_COLUMNS) - set(header)),
        sum(len(record) > len(header) for record in records),
        sum(len(record) < len(header) for record in records),
        sum(quantity is None or not quantity.is_integer() for quantity in quantities),
        sum(row[5] is not None and number(row[5]) is None for row in order_rows),
    )
    return (len(records), *issue_counts, sum(issue_counts) == issue_counts[2])


def test_validation_matches_python_reference(spark, large_data_dir):
    files = rows(load_table(spark, large_data_dir, "order_csv_files"), "file_id")
    actual = rows(queries.order_csv_validation(spark, large_data_dir), "file_id")
    assert actual == [
        (file_id, *_compute_expected_validation(body)) for file_id, _, body in files
    ]


def test_validation_handles_empty_files_and_incomplete_rows(spark):
    bodies = ["", HEADER, f"{HEADER}\nP1,never,,,3.0\n", f"{HEADER}\nP1,,,, , \n"]
    files = make_df(spark, "file_id long, body string", enumerate(bodies))
    assert rows(branch_files.validate_files(files), "file_id") == [
        (0, 0, 6, 0, 0, 0, 0, False),
        (1, 0, 0, 0, 0, 0, 0, True),
        (2, 1, 0, 0, 1, 0, 0, True),
        (3, 1, 0, 0, 0, 1, 1, False),
    ]


@pytest.mark.parametrize("stopped_write", [1, 2])
def test_loads_files_exactly_once_across_runs_and_crashes(
    spark, tmp_path, data_dir, stopped_write
):
    sample_files = rows(
        load_table(spark, data_dir, "order_csv_files").select("file_id", "body"),
        "file_id",
    )
    files = [(-3, ""), (-2, HEADER), (-1, "order_id\nP1\n"), *sample_files]

    def run_loader(file_count: int) -> branch_files.OrderFileLoader:
        loader = branch_files.OrderFileLoader(spark, str(tmp_path))
        loader.load(make_df(spark, "file_id long, body string", files[:file_count]))
        return loader

    after_first_run = row_multiset(run_loader(20).orders())
    with stop_during_write(stopped_write):
        run_loader(40)
    assert row_multiset(run_loader(20).orders()) == after_first_run
    run_loader(len(files))
    loader = run_loader(len(files))

    expected = [
        (file_id, *compute_expected_load_result(body)) for file_id, body in files
    ]
    assert rows(loader.outcomes(), "file_id") == expected
    assert row_multiset(loader.orders().select("file_id")) == {
        (row[0],): row[3] for row in expected if row[3]
    }
    assert len(list((tmp_path / "files").iterdir())) == 2
