"""Deduplicated customer master lookups, plus data quality and referential integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tallymill.functions.money import line_total
from tallymill.functions.text import identifier_key, name_key
from tallymill.operators.aggregates import get_latest_per_key, filter_not_null
from tallymill.operators.columns import union_all
from tallymill.operators.components import connected_components
from tallymill.operators.joins import (
    join_anti,
    join_left,
    join_left_default,
    join_lookup_latest,
)
from tallymill.plans.customers.segments import (
    UNKNOWN_SEGMENT,
    aggregate_customer_totals,
)
from tallymill.workspace import materialize

_CUSTOMER_KEY = ["customer_id"]


def get_current_customers(master_df: DataFrame) -> DataFrame:
    """Return the latest master row per ``customer_id``, without filling nulls from older rows."""
    return get_latest_per_key(master_df, _CUSTOMER_KEY, "row_no")


def with_current_segment(df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Add the customer's current ``segment``, defaulting to 'Unknown', without join fan-out."""
    segments_df = get_current_customers(master_df).select("customer_id", "segment")
    return join_left_default(
        df, segments_df, _CUSTOMER_KEY, {"segment": UNKNOWN_SEGMENT}
    )


def with_current_customer(lines_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Enrich each order line with its total and latest customer record, without join fan-out."""
    return join_lookup_latest(lines_df, master_df, _CUSTOMER_KEY, "row_no").select(
        "order_id",
        "order_date",
        "customer_id",
        "product",
        line_total().cast("double").alias("line_total"),
        expr("row_no IS NOT NULL AS is_matched"),
        "customer_name",
        coalesce("segment", lit(UNKNOWN_SEGMENT)).alias("segment"),
        "region",
    )


def find_orphan_lines(lines_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return the order lines whose ``customer_id`` has no exact match in the master."""
    return join_anti(lines_df, master_df, _CUSTOMER_KEY)


def find_unmatched_ids(lines_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return each unmatched id, its sales, and a master id that differs only in case or padding."""
    normalized_id = identifier_key(col("customer_id"))
    unmatched_df = aggregate_customer_totals(
        filter_not_null(lines_df, *_CUSTOMER_KEY)
    ).join(master_df.select(_CUSTOMER_KEY), _CUSTOMER_KEY, "left_anti")
    suggestions_df = master_df.groupBy(normalized_id.alias("key")).agg(
        F.min("customer_id").alias("suggested_id")
    )
    joined_df = join_left(
        unmatched_df.withColumn("key", normalized_id),
        filter_not_null(suggestions_df, "key"),
        ["key"],
    )
    return joined_df.selectExpr(
        "customer_id", "line_count", "double(sales) AS total_sales", "suggested_id"
    )


def find_duplicate_ids(master_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return duplicate master ids, with the extra rows and sales they cause in a plain join."""
    duplicates_df = (
        master_df.groupBy(*_CUSTOMER_KEY)
        .agg(
            expr("count(*) AS master_rows"),
            expr("count(DISTINCT customer_name) AS name_count"),
            expr("count(DISTINCT segment) AS segment_count"),
        )
        .filter("master_rows > 1")
    )
    totals_df = aggregate_customer_totals(lines_df).withColumnRenamed(
        "customer_id", "buyer_id"
    )
    return duplicates_df.join(
        totals_df, expr("customer_id <=> buyer_id"), "left"
    ).selectExpr(
        *duplicates_df.columns,
        "coalesce(line_count, 0) AS line_count",
        "coalesce(line_count, 0) * (master_rows - 1) AS extra_join_rows",
        "double(coalesce(sales, 0) * (master_rows - 1)) AS overstated_sales",
    )


def find_segment_mismatches(orders_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return orders whose latest master row is missing or has a null or different segment."""
    finding_sql = (
        "CASE WHEN row_no IS NULL THEN 'unlisted' WHEN segment IS NULL THEN 'no_segment'"
        " WHEN segment <> customer_segment THEN 'different' END"
    )
    joined_df = join_lookup_latest(
        orders_df,
        master_df.select(*_CUSTOMER_KEY, "row_no", "segment"),
        _CUSTOMER_KEY,
        "row_no",
    )
    return joined_df.selectExpr(
        "order_id",
        "customer_id",
        "customer_segment",
        "segment AS master_segment",
        f"{finding_sql} AS finding",
        "order_amount",
    ).filter("finding IS NOT NULL")


def find_customers_without_orders(
    master_df: DataFrame, *order_dfs: DataFrame
) -> DataFrame:
    """Return the customers in the master who do not appear in any of the order tables."""
    buyers_df = union_all(
        orders_df.select(_CUSTOMER_KEY) for orders_df in order_dfs
    ).distinct()
    customers_df = get_current_customers(
        filter_not_null(master_df, *_CUSTOMER_KEY)
    ).drop("row_no")
    return customers_df.join(buyers_df, _CUSTOMER_KEY, "left_anti")


def find_duplicate_groups(master_df: DataFrame) -> DataFrame:
    """Cluster master rows for the same company by transitive matches on id or normalized name.

    Each id and each name is represented by its first row. This yields at most one edge per row
    rather than one per pair of rows, and only where the two representatives differ.
    """
    normalized_df = master_df.select(
        "row_no", "customer_id", name_key(col("customer_name")).alias("name")
    )
    nodes_df = _with_min_row_number(normalized_df, "customer_id", "row_no", "node")
    edges_df = materialize(_with_min_row_number(nodes_df, "name", "node", "namesake"))
    components_df = connected_components(edges_df.select("node", "namesake"))
    members_df = join_left(edges_df, components_df, ["node"]).selectExpr(
        "row_no", "customer_id", "node", "coalesce(component, node) AS group_row_no"
    )
    group_sizes_df = members_df.groupBy("group_row_no").agg(
        expr("count(*) AS group_rows"),
        expr("count_if(customer_id IS NOT NULL AND row_no = node) AS group_ids"),
    )
    return join_left(members_df, group_sizes_df, ["group_row_no"]).drop("node")


def _with_min_row_number(
    df: DataFrame, key: str, row_number_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``row_number_col`` per key. Rows with a null key use their own value."""
    min_per_key_df = (
        filter_not_null(df, key)
        .groupBy(key)
        .agg(
            F.min(row_number_col).alias(output_col), F.max(row_number_col).alias("last")
        )
        .filter(f"{output_col} < last")
        .drop("last")
    )
    return join_left(df, min_per_key_df, [key]).withColumn(
        output_col, coalesce(output_col, row_number_col)
    )
