"""Streaming jobs on sales lines, order lines and the order feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from tallymill.operators.aggregates import (
    merge_partial_sums,
    aggregate_sales,
    filter_not_null,
)
from tallymill.operators.joins import broadcast_if_small
from tallymill.plans.customers.segments import (
    UNKNOWN_SEGMENT,
    count_master_rows,
    aggregate_customer_totals,
    build_master_lookup,
    find_orphan_lines,
    join_master_counts,
)
from tallymill.plans.orders.feed import OrderStore
from tallymill.plans.orders.report import HIGH_VALUE, is_high_value
from tallymill.plans.repair.branch_files import OrderFileLoader
from tallymill.sinks.batches import BatchTable
from tallymill.sinks.divided import PartitionedTable
from tallymill.sources.tables import scan_empty_files, stream_whole_files
from tallymill.streaming.job import StreamingJob
from tallymill.workspace import cached, materialize

_NUM_BUYER_BUCKETS = 64


class DailySales(StreamingJob):
    """Maintains line counts, quantities and exact sales totals by date string and category."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "date string, category string, line_count long, quantity long, sales decimal(38,6)"
        self._totals = BatchTable(spark, f"{path}/totals", schema)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = ["date", "category"]
        previous_totals = self._totals.read_last(before=batch_id)
        self._totals.add(
            batch_id,
            merge_partial_sums(
                group_keys, previous_totals, aggregate_sales(batch_df, group_keys)
            ),
        )

    def result(self) -> DataFrame:
        return self._totals.read_last().withColumn("sales", col("sales").cast("double"))


class SegmentSales(StreamingJob):
    """Aggregates sales, orders, buyers and orphans by segment, using a static customer master.

    Orphan lines are appended to ``orphans``. For an exact distinct buyer count, each (segment,
    customer) pair is stored once, hash-bucketed by customer; a batch reads only its customers'
    buckets. The number of ``buckets`` must not change between runs that use the same ``path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        customers: DataFrame,
        buckets: int = _NUM_BUYER_BUCKETS,
    ):
        super().__init__(spark, path)
        master_counts = materialize(count_master_rows(customers))
        self._listings = broadcast_if_small(master_counts)
        self._master = build_master_lookup(master_counts)
        self._bucket = pmod(xxhash64("customer_id"), buckets).alias("bucket")
        metrics_schema = (
            "segment string, total_sales decimal(38,6), order_count long, unique_customers long,"
            " orphan_count long"
        )
        orphan_schema = (
            "order_id string, order_date string, customer_id string, product string,"
            " line_total double"
        )
        self._figures = BatchTable(spark, f"{path}/figures", metrics_schema)
        buyer_schema = "segment string, customer_id string, bucket long"
        self._buyers = PartitionedTable(spark, f"{path}/buyers", buyer_schema, "bucket")
        self.orphans = BatchTable(spark, f"{path}/orphans", orphan_schema)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orphans.add(batch_id, find_orphan_lines(batch_df, self._master))
        joined_df = join_master_counts(
            aggregate_customer_totals(batch_df), self._listings
        )
        defaults = {"segment": UNKNOWN_SEGMENT, "listings": 1, "nameless": 1}
        with cached(joined_df.fillna(defaults)) as customer_totals:
            new_buyers = self._store_new_buyers(
                filter_not_null(customer_totals, "customer_id"), batch_id
            )
            batch_metrics = customer_totals.selectExpr(
                "segment",
                "sales * listings AS total_sales",
                "order_count * listings AS order_count",
                "line_count * nameless AS orphan_count",
            )
            previous_metrics = self._figures.read_last(before=batch_id)
            self._figures.add(
                batch_id,
                merge_partial_sums(
                    ["segment"], previous_metrics, batch_metrics, new_buyers
                ),
            )

    def _store_new_buyers(self, customer_totals: DataFrame, batch_id: int) -> DataFrame:
        buyer_keys = customer_totals.select(
            "segment", "customer_id", self._bucket
        ).distinct()
        buyers, buckets = self._buyers.locate(buyer_keys)
        stored_buyers = self._buyers.read(buckets, before=batch_id)
        returning_buyers = stored_buyers.join(
            broadcast_if_small(buyers), buyers.columns, "semi"
        )
        new_buyers, new_buckets = self._buyers.locate(
            buyers.join(returning_buyers, buyers.columns, "anti")
        )
        if new_buckets:
            self._buyers.add(batch_id, new_buyers)
        return new_buyers.selectExpr("segment", "1 AS unique_customers")

    def result(self) -> DataFrame:
        metrics = self._figures.read_last()
        return metrics.withColumn("total_sales", col("total_sales").cast("double"))


class OrderUpserts(StreamingJob):
    """Upserts the order feed into ``store`` and maintains daily order metrics.

    Metrics are updated incrementally: each new version of an order is added to its date's totals,
    and the version it replaces is subtracted from the totals of its previous date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        orders: DataFrame,
        threshold: float = HIGH_VALUE,
    ):
        super().__init__(spark, path)
        self._threshold = threshold
        self.store = OrderStore(spark, path)
        schema = "order_date date, order_count long, sales decimal(38,2), high_value_order_count long"
        self._days = BatchTable(spark, f"{path}/days", schema)
        self.store.start_with(orders)
        self._days.add(
            0,
            merge_partial_sums(
                ["order_date"], self._figures(self.store.orders(before=1), +1)
            ),
        )

    def _figures(self, orders: DataFrame, sign: int) -> DataFrame:
        return orders.select(
            "order_date",
            lit(sign).alias("order_count"),
            expr(f"{sign} * order_amount AS sales"),
            when(is_high_value(self._threshold), sign).alias("high_value_order_count"),
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        store_batch_id = batch_id + 1
        changes = self.store.take_in(batch_df, store_batch_id)
        daily_metrics = merge_partial_sums(
            ["order_date"],
            self._days.read_last(before=store_batch_id),
            self._figures(changes, +1),
            self._figures(
                changes.filter("replaced IS NOT NULL").select("replaced.*"), -1
            ),
        )
        self._days.add(store_batch_id, daily_metrics.filter("order_count > 0"))

    def result(self) -> DataFrame:
        return self._days.read_last().withColumn("sales", col("sales").cast("double"))


class OrderFileIngest(StreamingJob):
    """Runs the `OrderFileLoader` on a stream of whole files, so each file is read only once."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.loader = OrderFileLoader(spark, path, key="file_name", key_type="string")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as files:
            self.loader.load(files)

    def load_folder(self, input_dir: str) -> DataFrame:
        """Ingest a folder's new files, then reject its zero-byte files, which the stream skips."""
        self.catch_up(stream_whole_files(self.spark, input_dir))
        self.loader.load(scan_empty_files(self.spark, input_dir))
        return self.result()

    def result(self) -> DataFrame:
        return self.loader.outcomes()
