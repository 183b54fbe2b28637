"""Tests for the sales jobs, using small synthetic datasets with hand-calculated results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallymill.errors import DataError
from tallymill.plans.sales import exports, kpis, quality, queries, sql
from tallymill.plans.sales.products import run_product_report
from tallymill.plans.sales.reconciliation import run_reconciliation
from tallymill.plans.sales.report import (
    build_sales_report,
    publish_sales_report,
    run_sales_report,
)
from tallymill.schemas import SALES
from tests.compare import connect
from tests.frames import make_df, read_json, rows, write

SALES_LINES = [
    ("2030-05-02", "Mug", "Kitchen", 2, 6.25),
    ("2030-05-01", "提灯", "Décor", 1, 20),
    ("2030-05-01", "Jug", "Kitchen", 5, 2.5),
    ("2030-05-02", "Urn", "Garden", 1, 12.5),
    ("2030-05-02", "Mug", None, 3, None),
    (None, "Hoe", "Garden", 1, 2.675),
]
EXPECTED_REPORT = {
    "daily_sales": [
        {"date": "2030-05-01", "sales": 32.5},
        {"date": "2030-05-02", "sales": 25},
    ],
    "category_sales": [
        {"category": "Kitchen", "sales": 25},
        {"category": "Décor", "sales": 20},
        {"category": "Garden", "sales": 15.18},
    ],
    "top_products": [
        {"product": "提灯", "sales": 20, "quantity": 1},
        {"product": "Jug", "sales": 12.5, "quantity": 5},
        {"product": "Mug", "sales": 12.5, "quantity": 5},
    ],
}


def _write_sales_csv(tmp_path, lines) -> str:
    records = (
        ",".join("NA" if field is None else str(field) for field in line)
        for line in lines
    )
    return write(tmp_path / "sales.csv", "\n".join([",".join(SALES.names), *records]))


def _to_sales_json(lines) -> str:
    return json.dumps([dict(zip(SALES.names, line)) for line in lines])


def test_sales_report_matches_expected_json_exactly(spark, tmp_path):
    path = tmp_path / "new" / "report.json"
    run_sales_report(spark, _write_sales_csv(tmp_path, SALES_LINES), str(path))
    assert path.read_bytes().decode() == json.dumps(
        EXPECTED_REPORT, indent=2, ensure_ascii=False
    )


def test_sales_report_uses_minimal_json_escaping(spark, tmp_path):
    label = 'a"b\\c\n\x1f\x7f/\u2028🪁'
    publish_sales_report(
        make_df(spark, SALES, [(None, None, label, 10**9, 10**8)]), f"{tmp_path}/r"
    )
    entry = {"category": label, "sales": 10**17}
    expected = {"daily_sales": [], "category_sales": [entry], "top_products": []}
    assert (tmp_path / "r").read_bytes().decode() == json.dumps(
        expected, indent=2, ensure_ascii=False
    )


def test_report_document_sections_match_reference_sql(spark, data_dir):
    expected = {"daily_sales": [], "category_sales": [], "top_products": []}
    sections = (
        connect(data_dir).sql(f"{sql.SALES_SECTIONS} ORDER BY position").fetchall()
    )
    for section, _, *values in sections:
        expected[section].append([value for value in values if value is not None])
    [(document,)] = rows(queries.sales_report_document(spark, data_dir))
    actual = {
        name: [[*e.values()] for e in entries]
        for name, entries in json.loads(document).items()
    }
    assert actual == expected


def test_products_rank_by_exact_sales_and_days_by_rounded_sales(spark):
    sales_df = make_df(
        spark, SALES, [("d1", "Axe", None, 1, 1.001), ("d2", "Saw", None, 1, 1.004)]
    )
    report = build_sales_report(sales_df)
    assert rows(kpis.insights(report, kpis.JAPANESE_INSIGHTS), "position") == [
        (0, "best_day", "d1", 1.0, "1", "売上最大日は d1 で、日次売上は 1 です。"),
        (2, "top_product", "Saw", 1.0, "1", "商品別では Saw が最大で、売上は 1 です。"),
    ]
    assert rows(kpis.sales_kpis(report)) == [(2, 2.0, 1.0, "d1", 1.0)]


def test_small_and_negative_values_are_not_scaled_up(spark):
    sales_df = make_df(
        spark, SALES, [("d1", None, None, 1, 0.5), ("d2", None, None, -1, 3)]
    )
    series_df = kpis.chart_series(build_sales_report(sales_df))
    assert rows(series_df.select("scaled", "label"), "label") == [
        (0.5, "d1"),
        (-3.0, "d2"),
    ]


def test_kpi_job_writes_report_and_chart_series(spark, tmp_path):
    kpis.run_kpi_report(
        spark, _write_sales_csv(tmp_path, SALES_LINES), f"{tmp_path}/out"
    )
    report = read_json(tmp_path / "out" / "report.json")
    assert report["summary"] == {
        "total_orders": 6,
        "total_revenue": 57.5,
        "average_order_value": 9.58,
        "best_sales_day": "2030-05-01",
        "best_sales_amount": 32.5,
    }
    assert {name: report[name] for name in EXPECTED_REPORT} == EXPECTED_REPORT
    assert report["insights"] == [
        "The best day was 2030-05-01, with sales of 32.5.",
        "The leading category is Kitchen, with sales of 25.",
        "The leading product is 提灯, with sales of 20.",
    ]
    series_df = spark.read.parquet(
        f"{tmp_path}/out/{report['artifacts']['chart_series']}"
    )
    assert dict(rows(series_df.groupBy("chart").count())) == {
        k: len(v) for k, v in EXPECTED_REPORT.items()
    }


@pytest.mark.parametrize("lines", [[], SALES_LINES[-1:]])
def test_kpi_job_raises_without_dated_rows(spark, tmp_path, lines):
    with pytest.raises(DataError):
        kpis.run_kpi_report(spark, _write_sales_csv(tmp_path, lines), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def _reconcile(spark, tmp_path, *json_files) -> tuple[tuple, dict]:
    for index, lines in enumerate(json_files):
        write(tmp_path / "json" / f"{index}.json", _to_sales_json(lines))
    make_df(spark, SALES, SALES_LINES).write.parquet(f"{tmp_path}/parquet")
    summary_df = run_reconciliation(
        spark, f"{tmp_path}/json", f"{tmp_path}/parquet", f"{tmp_path}/r"
    )
    return rows(summary_df)[0], read_json(tmp_path / "r")


def test_reconciliation_passes_on_equal_reports_despite_different_row_counts(
    spark, tmp_path
):
    summary, report = _reconcile(
        spark, tmp_path, SALES_LINES[3:], [(None,) * 5], SALES_LINES[:3]
    )
    assert summary == (7, 6, 0, 0, 0, True)
    assert report == {
        "summary": {
            "json_record_count": 7,
            "parquet_record_count": 6,
            "is_equivalent": True,
        },
        "json_aggregations": EXPECTED_REPORT,
        "parquet_aggregations": EXPECTED_REPORT,
        "differences": {section: [] for section in EXPECTED_REPORT},
    }


def test_reconciliation_reports_extra_day_and_changed_quantity(spark, tmp_path):
    summary, report = _reconcile(
        spark, tmp_path, [*SALES_LINES, ("2030-04-30", "Jug", None, 1, None)]
    )
    assert summary == (7, 6, 3, 0, 1, False)
    assert report["differences"]["daily_sales"][2] == {
        "index": 2,
        "json_value": {"date": "2030-05-02", "sales": 25},
        "parquet_value": None,
    }


def test_json_conversion_reports_skipped_files(spark, tmp_path):
    write(tmp_path / "json" / "good.json", _to_sales_json(SALES_LINES[:1]))
    write(tmp_path / "json" / "cut.json", _to_sales_json(SALES_LINES)[:-9])
    write(tmp_path / "json" / "empty.json", "")
    sales_df, skipped_df = exports.convert_sales_json(
        spark, f"{tmp_path}/json", f"{tmp_path}/out"
    )
    assert rows(sales_df.drop("file_name")) == [
        ("2030-05-02", "Mug", "Kitchen", 2, Decimal("6.25"))
    ]
    assert sorted(name.rsplit("/")[-1] for (name,) in rows(skipped_df)) == [
        "cut.json",
        "empty.json",
    ]


def test_backfill_overwrites_only_target_month_partitions(spark, tmp_path):
    def make_sales_df(price, *dates):
        return make_df(
            spark, SALES, [(day, "Mug", "Kitchen", 1, price) for day in dates]
        )

    def get_other_partition_mtimes():
        partition_dirs = (tmp_path / "month=2030-01", tmp_path / "month=undated")
        return {
            file: file.stat().st_mtime_ns
            for path in partition_dirs
            for file in path.iterdir()
        }

    exports.write_monthly_partitions(
        make_sales_df(1, "2030-01-31", "2030-02-01", "2030-03-01", "soon"),
        str(tmp_path),
    )
    mtimes_before = get_other_partition_mtimes()
    backfill_df = make_sales_df(
        7, "2030-01-05", "2030-02-02", "2030-02-02", "2030-04-30", "2030-02-30"
    )
    for _ in range(2):
        result_df = exports.backfill_months(
            backfill_df, str(tmp_path), "2030-02", "2030-04"
        )
        assert rows(
            exports.compute_monthly_totals(result_df, "2030-02", "2030-04"), "month"
        ) == [
            ("2030-01", "parquet", 1, 1, 1.0),
            ("2030-02", "json", 2, 2, 14.0),
            ("2030-04", "json", 1, 1, 7.0),
            ("undated", "parquet", 1, 1, 1.0),
        ]
    assert get_other_partition_mtimes() == mtimes_before


def test_backfill_query_preserves_previous_backfill(spark, tmp_path, data_dir):
    first = rows(queries.sales_month_backfill(spark, data_dir, str(tmp_path)))
    other_files = {
        file for file in tmp_path.rglob("part-*") if file.parent.name != "month=2024-01"
    }
    second = rows(
        queries.sales_month_backfill(
            spark, data_dir, str(tmp_path), "2024-01", "2024-01"
        )
    )
    assert other_files < set(tmp_path.rglob("part-*"))
    first, second = ({row[0]: row[2:] for row in months} for months in (first, second))
    assert second["2026-01"] == first["2026-01"]


def test_sales_totals_preserve_precision_of_fractional_quantities_and_prices(
    spark, tmp_path
):
    lines = [
        ("d", "Flour", "c", 1.5, 2),
        ("d", "Salt", "c", 10**6, "0.0000004"),
        ("d", "Rye", "c", "-2.5", "4e-20"),
    ]
    run_sales_report(
        spark, _write_sales_csv(tmp_path, lines), f"{tmp_path}/report.json"
    )
    assert [
        [*entry.values()]
        for entry in read_json(tmp_path / "report.json")["top_products"]
    ] == [
        ["Flour", 3, 1],
        ["Salt", 0.4, 10**6],
        ["Rye", 0, -2],
    ]


def test_product_report_ranks_beyond_double_precision(spark, tmp_path):
    write(
        tmp_path / "in" / "one.csv",
        "product,quantity,unit_price\nAxe,1.5,2\nAxe,1.5,2\n,1,1\nHoe,x,1,9",
    )
    write(
        tmp_path / "in" / "two.csv",
        "unit_price,product,quantity\n6.00000000000000000001,Saw,1\n,Saw,.25",
    )
    report_df = run_product_report(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", lenient=True
    )
    assert rows(report_df, "position") == [
        ("Saw", 0, 6, 1.25, 1),
        ("Axe", 1, 6, 3, 3),
        ("Hoe", 2, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("cells", "complaint"),
    [
        ("two,1", "is no number"),
        ("1,1e-40", "kept exactly"),
        ("1e40,1", "kept exactly"),
        ("1e20,1e20", "RANGE"),
    ],
)
def test_product_report_raises_on_invalid_or_unrepresentable_numbers(
    spark, tmp_path, cells, complaint
):
    path = write(tmp_path / "orders.csv", f"product,quantity,unit_price\nAxe,{cells}")
    with pytest.raises(Exception, match=complaint):
        run_product_report(spark, path, f"{tmp_path}/out")


def test_name_variants_differ_only_in_case_whitespace_or_unicode_form(spark):
    names = ["Café Mug"] * 2 + [
        "CAFE\u0301  MUG",
        "Cafe Mug",
        "びょういん",
        "びよういん",
        "はし",
        "ハシ",
        " ",
        None,
    ]
    variants_df = quality.find_name_variants(
        make_df(spark, SALES, [("d", name, "c", 2, 3) for name in names])
    )
    assert rows(variants_df) == [("CAFE\u0301  MUG", "Café Mug", 1, 6.0)]


def test_volume_anomalies_skip_non_business_days_and_flag_outlier_dates_separately(
    spark,
):
    monday = date(2030, 1, 7)
    counts = {n: 4 for n in range(140) if n % 7 != 6 and not 70 <= n < 112} | {
        9: 0,
        17: 2,
        25: 8,
    }
    days = [
        str(monday + timedelta(n)) for n, count in counts.items() for _ in range(count)
    ]
    sales_df = make_df(
        spark, SALES, [(day, "Mug", "c", 1, 1) for day in [*days, "0025-03-01"]]
    )
    actual = {
        (day - monday).days: anomaly
        for day, *_, anomaly in rows(quality.find_volume_anomalies(sales_df))
    }
    assert actual == {
        (date(25, 3, 1) - monday).days: "stray",
        **{9: "missing", 17: "thin", 25: "swollen"},
        **{n: "missing" for n in range(70, 112) if n % 7 != 6},
    }


def test_volume_anomalies_flag_every_business_day_of_missing_year(spark):
    date_range = (date(2023, 11, 1) + timedelta(n) for n in range(490))
    business_days = [day for day in date_range if day.weekday() != 6]
    lines = [
        (str(day), "Mug", "c", 1, 1) for day in business_days * 4 if day.year != 2024
    ]
    assert rows(quality.find_volume_anomalies(make_df(spark, SALES, lines)), "day") == [
        (day, 0, 4, "missing") for day in business_days if day.year == 2024
    ]
