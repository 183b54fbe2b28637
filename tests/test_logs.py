"""Tests for the log jobs using synthetic requests and some deliberately malformed lines."""

import json
import math
from datetime import UTC, date, datetime, timedelta

import pytest

from tallymill.plans.logs import arrivals, cleaning, drift, latency, queries, sql
from tallymill.plans.logs.requests import get_valid_requests
from tallymill.schemas import API_LOGS, LOG_FIELDS, LOG_LINES
from tests.compare import connect
from tests.frames import make_df, read_json, rows, read_rows_in_file_order, write

RECORDS = [
    ("2030-01-01T09:00:05+09:00", "/a", "GET", "200", "20"),
    ("2030-01-01T00:00:01.9Z", " ", None, 599.5, 30),
    ("2030-01-01T00:00:01.1Z", {"path": "/a"}, " get", "OK", None),
    ("2030-01-01 00:00:03", "/b", "PUT", 0, -2.675),
    ("2030-01-01T00:00:04Z", "/b", "PUT", 100, 40),
    ("2030-01-01", "/b", "PUT", 599, 900),
    ("soon", "/b", "PUT", 200, 1e6),
]


def _write_log_file(tmp_path) -> str:
    lines = [json.dumps(dict(zip(LOG_FIELDS, record))) for record in RECORDS]
    return write(tmp_path / "api.jsonl", "\n".join([*lines, "", "-- rotated --"]))


def _requests(spark, latencies):
    records = [
        (n, "2030-01-01", "/a", "GET", "200", str(ms)) for n, ms in enumerate(latencies)
    ]
    return get_valid_requests(make_df(spark, API_LOGS, records))


def test_cleaning_writes_three_datasets_and_summary(spark, tmp_path):
    output_dir = tmp_path / "out"
    cleaning.run_log_cleaning(
        spark, _write_log_file(tmp_path), str(output_dir), skip_malformed=True
    )
    cleaned = [
        ("2030-01-01T00:00:00Z", "/b", "PUT", 599, 900.0, False, True),
        ("2030-01-01T00:00:01Z", "/unknown", " get", 0, 30.0, False, False),
        ("2030-01-01T00:00:01Z", "/unknown", "UNKNOWN", 599, 30.0, True, False),
        ("2030-01-01T00:00:03Z", "/b", "PUT", 0, -2.67, True, True),
        ("2030-01-01T00:00:04Z", "/b", "PUT", 100, 40.0, False, False),
        ("2030-01-01T00:00:05Z", "/a", "GET", 200, 20.0, False, False),
    ]
    expected_outputs = {
        "cleaned_logs": cleaned,
        "anomalies": cleaned[2:4],
        "outliers": cleaned[0:4:3],
    }
    for name, expected in expected_outputs.items():
        assert [
            tuple(row.values()) for row in read_rows_in_file_order(output_dir / name)
        ] == expected
    assert read_json(output_dir / "summary.json") == {
        "summary": {
            "total_records": 6,
            "filled_response_time_count": 1,
            "filled_status_count": 1,
            "filled_endpoint_count": 2,
            "filled_method_count": 1,
            "anomaly_count": 2,
            "outlier_count": 2,
        },
        "response_time_bounds": {"lower": 0, "upper": 60},
    }


def test_cleaning_keeps_records_in_configured_time_formats(spark, tmp_path):
    timestamps = [
        "03/Nov/2030:17:15:00 +0900",
        "2030/11/03 08:16:00",
        "2030-11-03T08:17:00Z",
    ]
    path = write(
        tmp_path / "api.jsonl",
        "\n".join(json.dumps({"timestamp": ts}) for ts in timestamps),
    )
    formats = [arrivals.GATEWAY_FORMATS["access_log"]]
    cleaned_df = cleaning.run_log_cleaning(
        spark, path, f"{tmp_path}/out", time_formats=formats
    )
    assert [row[0] for row in rows(cleaned_df, "timestamp")] == [
        "2030-11-03T08:15:00Z",
        timestamps[2],
    ]


def test_parse_receipt_times_requires_full_format_match(spark):
    samples_by_format = {
        "iso": ["2030-03-10T02:15:00"],
        "access_log": [
            "10/Mar/2030:11:15:00 +0900",
            "\u300009/MAR/2030:23:45:00 -0230 ",
        ],
        "slashed": ["2030/03/10 02:15:00"],
        "twelve_hour": ["03/10/2030 02:15:00 am"],
        "missing": [None, " "],
        "unreadable": [
            *(
                "2030/3/10 02:15:00",
                "2030/02/30 02:15:00",
                "2030/03/10 24:00:00",
                "-2030/03/10 02:15:00",
            ),
            *(
                "13/10/2030 02:15:00 PM",
                "03/10/2030 00:15:00 AM",
                "03/10/2030 14:15:00 PM",
            ),
            *(
                "10/March/2030:11:15:00 +0900",
                "10/Mar/2030:11:15:00 Z",
                "2030/03/10 02:15:00 UTC",
            ),
        ],
    }
    receipts_df = make_df(
        spark,
        "received_at string",
        [(text,) for texts in samples_by_format.values() for text in texts],
    )
    expected_timestamp = datetime(2030, 3, 10, 2, 15, tzinfo=UTC)
    assert rows(
        arrivals.parse_receipt_times(receipts_df, arrivals.GATEWAY_FORMATS)
    ) == [
        (text, name, None if name in ("missing", "unreadable") else expected_timestamp)
        for name, texts in samples_by_format.items()
        for text in texts
    ]


def test_computes_daily_arrival_delays_and_finalization_time(spark):
    def at_hour(hours: float) -> datetime:
        return datetime(2030, 1, 1, tzinfo=UTC) + timedelta(hours=hours)

    receipt_rows = [
        (0, at_hour(-1)),
        (0, at_hour(90)),
        (1, at_hour(24)),
        (2, at_hour(30)),
        (9, at_hour(99)),
    ]
    receipts_df = make_df(spark, "log_id long, arrival timestamp", receipt_rows)
    [daily_stats] = rows(
        arrivals.compute_arrival_delays(
            _requests(spark, [1, 2, 3, 4]), receipts_df, final_share=0.5
        )
    )
    assert daily_stats == (
        date(2030, 1, 1),
        4,
        3,
        86400,
        107568,
        108000,
        2,
        at_hour(24),
        at_hour(30),
    )


def test_cleaning_fails_on_malformed_line_before_writing(spark, tmp_path):
    with pytest.raises(Exception, match="no JSON object: -- rotated --"):
        cleaning.run_log_cleaning(spark, _write_log_file(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("latencies", "expected"),
    [
        ([-1, 2, 3, 4, 7], (1, 0, 3.0, -1.0, 7.0)),
        ([5, 5, 5, 5, 5.001], (0, 1, 5.0, 5.0, 5.0)),
        ([-3, None], (2, 0, -3.0, -3.0, -3.0)),
        ([None, "slow"], (0, 0, None, None, None)),
        ([], (0, 0, None, None, None)),
    ],
    ids=["on the fences", "no spread", "negative fill", "no latency", "no rows"],
)
def test_log_quality_reports_flag_counts_and_iqr_bounds(spark, latencies, expected):
    assert (
        rows(cleaning.compute_log_quality(_requests(spark, latencies)))[0][-5:]
        == expected
    )


def test_invalid_lines_are_quarantined_and_partitioned_by_reason(spark, tmp_path):
    texts = [
        '{"timestamp":"2030-01-01","status":[]}',
        " ",
        " {",
        "[]",
        '{"timestamp":20300101}',
    ]
    lines_df = make_df(
        spark, LOG_LINES, [(n, "api.jsonl", text) for n, text in enumerate(texts)]
    )
    quarantined_df = cleaning.quarantine_lines(lines_df, str(tmp_path))
    expected = dict(
        zip(["malformed_json", "not_an_object", "bad_timestamp"], texts[2:])
    )
    assert dict(rows(quarantined_df.select("reason", "line"))) == expected
    assert {partition.name for partition in tmp_path.glob("r*")} == {
        f"reason={r}" for r in expected
    }


def test_profiles_key_paths_at_any_depth(spark):
    texts = [
        '{"timestamp":"2030-01-02","a":{"b":{"c":{"d":{}}}},"A":[{"x":1}]}',
        '{"a":1,"a":{"b":null},"a.b":null,"":{"":1e9}}',
        '{"timestamp":"2030-01-01T01:00:00+02:00","a":"{}"}',
        '[{"z":1}]',
    ]
    first_day = date(2029, 12, 31)
    last_day = date(2030, 1, 2)
    assert set(
        rows(drift.profile_key_paths(make_df(spark, "line string", zip(texts))))
    ) == {
        ("timestamp", "string", 2, first_day, last_day),
        ("a", "object", 2, last_day, last_day),
        ("a", "string", 1, first_day, first_day),
        ("A", "array", 1, last_day, last_day),
        *(
            (path, "object", 1, last_day, last_day)
            for path in ("a.b", "a.b.c", "a.b.c.d")
        ),
        ("a.b", "null", 1, None, None),
        ("", "object", 1, None, None),
        (".", "number", 1, None, None),
    }


def test_iqr_bounds_iterate_until_no_outliers_remain(spark, either_path):
    history_df = latency.iterate_iqr_bounds(
        _requests(spark, [1, 2, 3, 4, 10, 1000, None])
    )
    assert rows(history_df, "round_no") == [
        (1, 6, -7.125, 17.875, 1),
        (2, 5, -1, 7, 1),
        (3, 4, -0.5, 5.5, 0),
    ]


def _is_within_rank_error(
    estimate: float, sorted_values: list[float], quantile: float, error: float
) -> bool:
    min_rank = max(math.floor((quantile - error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + error) * len(sorted_values)) + 1, len(sorted_values)
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_quantiles_are_within_rank_error(spark, large_data_dir):
    by_endpoint = connect(large_data_dir).sql(
        f"SELECT endpoint, list_sort(list(latency)) FROM ({sql.COLLECTED_REQUESTS})"
        " WHERE latency IS NOT NULL GROUP BY endpoint"
    )
    latencies = dict(by_endpoint.fetchall())
    actual = rows(queries.approx_latency_quantiles(spark, large_data_dir))
    assert {row[0]: row[1] for row in actual} == {
        k: len(v) for k, v in latencies.items()
    }
    for endpoint, _, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            assert _is_within_rank_error(estimate, latencies[endpoint], quantile, 0.002)


def test_approx_iqr_bounds_are_within_rank_error(spark, large_data_dir):
    latency_rows = (
        connect(large_data_dir)
        .sql(f"SELECT latency FROM ({sql.COLLECTED_REQUESTS})")
        .fetchall()
    )
    non_null = sorted(ms for (ms,) in latency_rows if ms is not None)
    [(total, null_count, fill_value, q1, q3, lower, upper, outlier_count)] = rows(
        queries.approx_latency_fences(spark, large_data_dir)
    )
    imputed = sorted(non_null + [fill_value] * null_count)
    assert total == len(imputed) == len(latency_rows)
    assert _is_within_rank_error(fill_value, non_null, 0.5, 0.001)
    assert _is_within_rank_error(q1, imputed, 0.25, 0.001) and _is_within_rank_error(
        q3, imputed, 0.75, 0.001
    )
    assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    assert outlier_count == sum(not lower <= ms <= upper for ms in imputed)
