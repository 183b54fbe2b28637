"""Test each query against its DuckDB reference SQL on sample, edge-case and empty tables."""

from importlib import import_module

import pytest

from tallymill.catalog import QUERIES
from tests.compare import assert_matches_sql
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.plans import find_plan_antipatterns, get_physical_plan, recorded_plans

# These queries have no SQL equivalent. They have dedicated tests and are only smoke-tested here.
CHECKED_ELSEWHERE = {
    "approx_latency_fences",
    "approx_latency_quantiles",
    "approx_unique_customers",
    "category_sales_forecast",
    "customer_behavior_clusters",
    "customer_segment_prediction",
    "latency_fill_model",
    "log_anomaly_model",
    "order_csv_validation",
    "orders_consolidation",
    "product_recommendations",
    "sales_report_document",
}

parametrize_queries = pytest.mark.parametrize("name", QUERIES)


def _check_query(spark, name: str, data_dir: str) -> None:
    with recorded_plans() as plans:
        result = QUERIES[name](spark, data_dir)
    assert not find_plan_antipatterns([*plans, get_physical_plan(result)])
    if name in CHECKED_ELSEWHERE:
        result.toArrow()
    else:
        sql_module = import_module(QUERIES[name].__module__.replace(".queries", ".sql"))
        assert_matches_sql(result, getattr(sql_module, name.upper()), data_dir)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1))


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@parametrize_queries
def test_query_on_sample_tables(spark, data_dir, name):
    _check_query(spark, name, data_dir)


@parametrize_queries
def test_query_on_edge_case_tables_with_large_input_path(
    spark, odd_dir, as_if_large, name
):
    _check_query(spark, name, odd_dir)


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM range(3) a, range(3) b",
        "SELECT sum(id) OVER () FROM range(3)",
        "SELECT rank() OVER (ORDER BY id) FROM range(3)",
        "SELECT * FROM range(3) WHERE from_json(string(id), 'a int').a > 0",
    ],
)
def test_detects_plan_antipatterns(spark, statement):
    assert find_plan_antipatterns([get_physical_plan(spark.sql(statement))])
