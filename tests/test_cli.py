"""CLI tests using synthetic input files."""

import pyarrow.parquet as pq
import pytest

from tallymill.cli import main
from tests.frames import read_json, rows, write

pytestmark = pytest.mark.usefixtures("spark")


def test_kpi_report_supports_japanese(tmp_path):
    sales_csv = write(
        tmp_path / "sales.csv",
        "date,product,category,quantity,price\nd1,Mug,Home,2,3\n",
    )
    main(["kpi-report", sales_csv, f"{tmp_path}/out", "--japanese", "--no-multiline"])
    insight = read_json(tmp_path / "out" / "report.json")["insights"][0]
    assert insight == "売上最大日は d1 で、日次売上は 6 です。"


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("date\n", "lacks the columns"),
        ("date,product,category,quantity,price\n,,,two,", "two"),
    ],
)
def test_invalid_input_exits_with_error_message(tmp_path, text, complaint):
    with pytest.raises(SystemExit, match=f"sales-report stopped: .* {complaint}"):
        main(
            [
                "sales-report",
                write(tmp_path / "sales.csv", text),
                f"{tmp_path}/report.json",
            ]
        )


def test_order_files_are_loaded_incrementally(spark, tmp_path):
    header = "order_id,order_date,customer_id,product,quantity,unit_price\n"
    write(tmp_path / "inbox" / "failed.csv", "")
    for order_id in ("P1", "P2"):
        write(
            tmp_path / "inbox" / f"{order_id}.csv",
            f"{header}{order_id},2030-01-01,K1,Mug,2,3",
        )
        main(["load-order-files", f"{tmp_path}/inbox", f"{tmp_path}/out"])
    orders_df = spark.read.parquet(f"{tmp_path}/out/orders")
    actual_df = orders_df.selectExpr("order_id", "right(file_name, 6)", "line_total")
    assert rows(actual_df, "order_id") == [("P1", "P1.csv", 6.0), ("P2", "P2.csv", 6.0)]
    outcomes_df = spark.read.parquet(f"{tmp_path}/out/files").select("outcome")
    assert rows(outcomes_df, "outcome") == [("loaded",), ("loaded",), ("rejected",)]


def test_new_logs_are_ingested_exactly_once(spark, tmp_path):
    for day in ("2030-01-01", "2030-01-02"):
        write(
            tmp_path / "inbox" / f"{day}.jsonl",
            f'{{"timestamp":"{day}"}}\n-- rotated --\n',
        )
        main(["ingest-logs", f"{tmp_path}/inbox", f"{tmp_path}/out"])
        main(["compact-logs", f"{tmp_path}/out", "--target-bytes=1000000"])
    requests_df = spark.read.parquet(f"{tmp_path}/out/requests").selectExpr(
        "string(day) AS day"
    )
    assert rows(requests_df, "day") == [("2030-01-01",), ("2030-01-02",)]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 2
