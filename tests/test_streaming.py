"""Tests for the streaming jobs with out-of-order input, restarts and mid-batch failures."""

import os
import time
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallymill.plans.customers.sql import ORPHAN_ORDERS
from tallymill.plans.logs.sql import API_LOG_QUARANTINE
from tallymill.plans.orders.sql import ORDER_TABLE_UPSERT
from tallymill.schemas import (
    API_LOGS,
    CUSTOMERS,
    LOG_LINES,
    LOG_RECEIPTS,
    ORDER_FEED,
    ORDER_LINES,
    SALES_ORDERS,
    TABLES,
)
from tallymill.sources.tables import load_table, stream_files, table_path
from tallymill.streaming import day_close, logs, sales, sql
from tests.compare import assert_matches_sql
from tests.faults import stop_during_write
from tests.frames import make_arrow_table, row_multiset, make_df, rows
from tests.plans import touched_folders


class FileStreamSource:
    """A landing directory read as a stream, one file per micro-batch."""

    def __init__(self, spark, tmp_path, schema):
        self._spark = spark
        self._folder = tmp_path / "inbox"
        self._schema = schema
        self._folder.mkdir()

    def deliver(self, *tables: pa.Table) -> DataFrame:
        for table in tables:
            file_index = len(list(self._folder.iterdir()))
            path = self._folder / f"{file_index}.parquet"
            pq.write_table(table, path)
            # Set each mtime a month before the previous one to simulate old files arriving late.
            os.utime(path, (0, time.time() - file_index * 30 * 86400))
        return stream_files(
            self._spark, str(self._folder), self._schema, files_per_batch=1
        )


# (job class, streaming table, static table, table writes per batch, expected result SQL)
JOBS = [
    (logs.LogIngest, "api_log_lines", None, 2, sql.STREAM_API_LOG_INGEST),
    (logs.LogDeduplication, "api_logs", None, 2, sql.STREAM_LOG_DEDUP),
    (logs.EndpointHours, "api_logs", None, 1, sql.STREAM_ENDPOINT_WINDOWS),
    (logs.LatencyAlerts, "api_log_lines", "api_logs", 1, sql.STREAM_LATENCY_ALERTS),
    (logs.ErrorBursts, "api_logs", None, 1, sql.STREAM_ERROR_BURSTS),
    (sales.DailySales, "sales_records", None, 1, sql.STREAM_DAILY_SALES),
    (sales.SegmentSales, "order_lines", "customer_master", 3, sql.STREAM_SEGMENT_SALES),
    (
        sales.OrderUpserts,
        "sales_order_feed",
        "sales_orders",
        3,
        sql.STREAM_ORDER_UPSERT,
    ),
]
SIDE_TABLES = {
    logs.LogIngest: (lambda job: job.quarantine.read(), API_LOG_QUARANTINE),
    sales.SegmentSales: (lambda job: job.orphans.read(), ORPHAN_ORDERS),
    sales.OrderUpserts: (lambda job: job.store.orders(), ORDER_TABLE_UPSERT),
}


@pytest.mark.parametrize("case", JOBS, ids=lambda case: case[0].__name__)
def test_result_is_independent_of_input_order_batching_and_restarts(
    spark, tmp_path, data_dir, case
):
    job_class, stream_table, static_table, writes_per_batch, expected_sql = case
    table = pq.read_table(table_path(data_dir, stream_table))
    shuffled_indices = np.random.default_rng(1).permutation(table.num_rows)
    batches = [table.take(indices) for indices in np.array_split(shuffled_indices, 3)]
    source = FileStreamSource(spark, tmp_path, TABLES[stream_table])

    def create_job():
        return job_class(
            spark,
            f"{tmp_path}/job",
            *([load_table(spark, data_dir, static_table)] if static_table else []),
        )

    create_job().catch_up(source.deliver(batches[0]))
    stream_df = source.deliver(batches[1])
    # Each restart retries the interrupted write, then fails during the next one.
    for attempt in range(writes_per_batch):
        with stop_during_write(2 if attempt else 1):
            create_job().catch_up(stream_df)
    create_job().catch_up(source.deliver(batches[2], table.slice(0, 0)))

    job = create_job()
    assert_matches_sql(job.catch_up(source.deliver()), expected_sql, data_dir)
    if job_class in SIDE_TABLES:
        read_side_table, side_table_sql = SIDE_TABLES[job_class]
        assert_matches_sql(read_side_table(job), side_table_sql, data_dir)


def test_late_error_merges_two_bursts(spark, tmp_path):
    def time_at(seconds: float) -> datetime:
        return datetime(2030, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)

    def make_errors(*seconds: float) -> pa.Table:
        return make_arrow_table(
            API_LOGS,
            [(0, time_at(s).isoformat(), "/a", "GET", "503", "") for s in seconds],
        )

    source = FileStreamSource(spark, tmp_path, API_LOGS)
    job = logs.ErrorBursts(spark, f"{tmp_path}/job")
    bursts_df = job.catch_up(
        source.deliver(make_errors(0, 0, 300, 900, 1200, 1500, 1800.000001))
    )
    assert rows(bursts_df, "first_error_at") == [
        ("/a", time_at(0), time_at(300), 3),
        ("/a", time_at(900), time_at(1500), 3),
    ]
    assert rows(job.catch_up(source.deliver(make_errors(600)))) == [
        ("/a", time_at(0), time_at(1500), 7)
    ]


def test_order_upsert_retracts_totals_from_previous_date(spark, tmp_path):
    def make_update(feed_seq: int, day: str, amount: int) -> pa.Table:
        return make_arrow_table(
            ORDER_FEED, [(feed_seq, "S1", day, "K1", "Home", "card", "Nord", amount)]
        )

    orders_df = make_df(
        spark, SALES_ORDERS, [("S1", "2030-01-01", "K1", "Home", "card", "Nord", 600)]
    )
    source = FileStreamSource(spark, tmp_path, ORDER_FEED)
    job = sales.OrderUpserts(spark, f"{tmp_path}/j", orders_df)
    job.catch_up(source.deliver(make_update(2, "2030-01-03", 40)))
    daily_df = job.catch_up(source.deliver(make_update(1, "2030-01-02", 500)))
    assert [(str(day), *metrics) for day, *metrics in rows(daily_df)] == [
        ("2030-01-03", 1, 40.0, 0)
    ]


def test_request_receipt_join_handles_out_of_order_input_and_restarts(
    spark, tmp_path, data_dir
):
    sources, batches = [], []
    for name in ("api_logs", "api_log_receipts"):
        (tmp_path / name).mkdir()
        sources.append(FileStreamSource(spark, tmp_path / name, TABLES[name]))
        table = pq.read_table(table_path(data_dir, name))
        shuffled_indices = np.random.default_rng(2).permutation(table.num_rows)
        batches.append(
            [table.take(indices) for indices in np.array_split(shuffled_indices, 2)]
        )

    def run_job(requests: list[pa.Table], receipts: list[pa.Table]) -> DataFrame:
        streams = sources[0].deliver(*requests), sources[1].deliver(*receipts)
        job = day_close.DayClose(spark, f"{tmp_path}/job", ids_per_block=5000)
        return job.catch_up(day_close.union_requests_and_receipts(*streams))

    run_job([], batches[1][:1])
    with stop_during_write(1):
        run_job(batches[0], [])
    with stop_during_write(2):
        run_job([], [])
    assert_matches_sql(run_job([], batches[1][1:]), sql.STREAM_LOG_DAY_CLOSE, data_dir)


def test_earlier_receipt_reclassifies_late_request_as_on_time(spark, tmp_path):
    job = day_close.DayClose(spark, str(tmp_path))
    request = (
        7,
        "2030-01-01",
        "/a",
        "GET",
        "500",
        "-2",
    )
    expected_states = {
        "soon": "unconfirmed",
        "2030/01/02 06:00:00": "late",
        "01/02/2030 05:59:59 AM": "on_time",
    }
    for batch_id, (received_at, state) in enumerate(expected_states.items()):
        input_dfs = make_df(spark, API_LOGS, [request]), make_df(
            spark, LOG_RECEIPTS, [(0, 7, "", received_at)]
        )
        job.take_in(day_close.union_requests_and_receipts(*input_dfs), batch_id)
        assert [row[1:] for row in rows(job.result())] == [(state, 1, 1, -2.0)]


def test_single_order_upsert_touches_one_bucket(spark, tmp_path):
    def make_order(n: int, amount: int) -> tuple:
        return (f"S{n}", "2030-01-01", "K1", "Home", "card", "Nord", amount)

    job = sales.OrderUpserts(
        spark,
        str(tmp_path),
        make_df(spark, SALES_ORDERS, [make_order(n, 1) for n in range(99)]),
    )
    for batch_id in range(3):
        job.take_in(
            make_df(
                spark,
                ORDER_FEED,
                [(n, *make_order(n, 2)) for n in range(batch_id, 99, 3)],
            ),
            batch_id,
        )
    with touched_folders(tmp_path / "orders") as touched_buckets:
        job.take_in(make_df(spark, ORDER_FEED, [(100, *make_order(5, 4))]), 3)
    assert len(touched_buckets) == 1 and rows(job.result())[0][1:3] == (99, 200.0)


def test_single_order_line_touches_one_buyer_bucket(spark, tmp_path):
    def make_order_lines(*customer_ids: int) -> DataFrame:
        return make_df(
            spark, ORDER_LINES, [("A", "", f"K{n}", "", 1, 1) for n in customer_ids]
        )

    job = sales.SegmentSales(
        spark, str(tmp_path), make_df(spark, CUSTOMERS, []), buckets=8
    )
    for batch_id in range(3):
        job.take_in(
            make_order_lines(*range(20 * batch_id, 20 * batch_id + 30)), batch_id
        )
    with touched_folders(tmp_path / "buyers") as touched_buckets:
        job.take_in(make_order_lines(5), 3)
    assert len(touched_buckets) == 1 and rows(job.result()) == [
        ("Unknown", 91.0, 91, 70, 91)
    ]


def test_late_errors_touch_one_time_partition_and_extend_multi_day_burst(
    spark, tmp_path
):
    def make_errors(year: int, *minutes: int) -> DataFrame:
        timestamps = (
            datetime(year, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)
            for minute in minutes
        )
        return make_df(
            spark,
            API_LOGS,
            [(0, ts.isoformat(), "/a", "GET", "500", "") for ts in timestamps],
        )

    job = logs.ErrorBursts(spark, str(tmp_path))
    with touched_folders(tmp_path / "runs") as other_year_partitions:
        for batch_id, year in enumerate((2031, 2032)):
            job.take_in(make_errors(year, 1, 2, 3), batch_id)
    job.take_in(make_errors(2030, *range(0, 9000, 5)), 2)
    with touched_folders(tmp_path / "runs") as touched_partitions:
        job.take_in(make_errors(2030, 4001, 9000), 3)
    assert len(touched_partitions) == 1 and touched_partitions.isdisjoint(
        other_year_partitions
    )
    assert [row[3] for row in rows(job.result(), "first_error_at")] == [1802, 3, 3]


def test_compaction_preserves_rows_recovers_from_failure_and_allows_further_ingest(
    spark, tmp_path
):
    def make_log_lines(*days: int) -> DataFrame:
        return make_df(
            spark,
            LOG_LINES,
            [(day, "f", f'{{"timestamp":"2030-01-0{day}"}}') for day in days],
        )

    job = logs.LogIngest(spark, str(tmp_path))
    for batch_id, days in enumerate([(1, 2), (1, 1), (1,)]):
        job.take_in(make_log_lines(*days), batch_id)
    rows_before = row_multiset(job.result())
    with stop_during_write(1):
        job.compact()
    assert row_multiset(job.result()) == rows_before

    untouched_files = {file for file in job.result().inputFiles() if "01-02" in file}
    assert [row[1:] for row in rows(job.compact(), "day")] == [
        (4, 0, 1, 1, 3, 1),
        (1, 0, 2, 2, 1, 1),
    ]
    files = set(job.result().inputFiles())
    job.compact()
    assert row_multiset(job.result()) == rows_before and untouched_files < files == set(
        job.result().inputFiles()
    )
    for batch_id in (2, 3):
        job.take_in(make_log_lines(1), batch_id)
    assert job.result().count() == 6
