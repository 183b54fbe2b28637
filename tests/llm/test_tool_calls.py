"""Tests for tool call linking. All chat turns are synthetic, and some are deliberately corrupt."""

import json

import pytest

from tallymill.llm.json_values import canonical_json, parse_json, iter_schema_violations
from tallymill.llm.tool_calls import link_tool_calls
from tests.frames import make_df, rows
from tests.llm.corpora import with_conflicting_columns

MESSAGE_SCHEMA = "conv_id int, turn int, role string, text string, tool_calls string, tool_call_id string"
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    }
}


def _make_tool_call(
    call_id: str, *dependencies: str, name: str = "add", n: object = 1
) -> dict:
    return {
        "name": name,
        "id": call_id,
        "depends_on": dependencies,
        "arguments": {"n": n},
    }


def _make_assistant_message(
    turn: int, *calls: object, conv_id: int | None = 1
) -> tuple:
    return (conv_id, turn, "assistant", None, json.dumps(calls), None)


def _make_tool_response(
    turn: int, call_id: str | None, conv_id: int | None = 1
) -> tuple:
    return (conv_id, turn, "tool", "done", None, call_id)


def _collect_linked_calls(spark, messages: list[tuple], *columns: str) -> list[tuple]:
    linked_df = link_tool_calls(
        with_conflicting_columns(make_df(spark, MESSAGE_SCHEMA, messages)), TOOL_SCHEMAS
    )
    return rows(linked_df.orderBy("conv_id", "position").select(*columns))


def test_orders_calls_after_dependencies_and_results_after_calls(spark, either_path):
    messages = [
        (1, 0, "user", "Add.", None, None),
        _make_assistant_message(
            1,
            _make_tool_call("c", "a", "b"),
            _make_tool_call("b", "a"),
            _make_tool_call("a"),
        ),
        *(_make_tool_response(turn, call_id) for turn, call_id in enumerate("cab", 2)),
        _make_assistant_message(5, _make_tool_call("d", "c")),
        _make_tool_response(6, "d"),
        _make_tool_response(0, "a", conv_id=2),
    ]
    expected = [
        ("message", None),
        *((kind, call_id) for call_id in "abcd" for kind in ("call", "result")),
    ]
    assert _collect_linked_calls(
        spark, messages, "position", "kind", "call_id", "status"
    ) == [
        *((position, *entry, "ok") for position, entry in enumerate(expected)),
        (0, "result", "a", "orphan"),
    ]


def test_reports_every_error_status_without_dropping_rows(spark):
    messages = [
        _make_assistant_message(
            0,
            _make_tool_call("x", "y"),
            _make_tool_call("y", "x"),
            _make_tool_call("u", name="other"),
            _make_tool_call("v", n="1"),
            7,
        ),
        _make_assistant_message(
            1,
            _make_tool_call("early", "a"),
            _make_tool_call("lost", "absent"),
            _make_tool_call("open"),
        ),
        _make_assistant_message(2, _make_tool_call("a")),
        _make_assistant_message(3, _make_tool_call("a")),
        *(
            _make_tool_response(4, "a"),
            _make_tool_response(5, "a"),
            _make_tool_response(6, None),
        ),
        (1, 7, "assistant", None, '[{"id": "cut', None),
    ]
    assert _collect_linked_calls(spark, messages, "call_id", "status", "detail") == [
        ("u", "unknown_tool", None),
        ("v", "invalid_arguments", "$.n: type"),
        ("x", "cyclic", None),
        ("y", "cyclic", None),
        (None, "malformed", None),
        ("early", "unmet_dependency", None),
        ("lost", "unmet_dependency", None),
        ("open", "unanswered", None),
        *(("a", status, None) for status in ("ok", "ok", "duplicate", "duplicate")),
        (None, "orphan", None),
        (None, "malformed", None),
    ]


def test_equivalent_calls_serialize_to_same_canonical_json(spark):
    json_variants = [
        '{"id":"a","name":"add","arguments":{"z":"é","n":2}}',
        '[{"arguments": "{\\"n\\": 2.0, \\"z\\": \\"\\\\u00e9\\"}", "name": "add", "id": "a"}]',
    ]
    messages = [
        (n, 0, "assistant", "", text, None) for n, text in enumerate(json_variants)
    ]
    expected_call = (
        '{"arguments":{"n":2,"z":"é"},"depends_on":[],"id":"a","name":"add"}'
    )
    assert (
        _collect_linked_calls(spark, messages, "json")
        == [(f'{{"role":"assistant","tool_call":{expected_call}}}',)] * 2
    )


def test_handles_edge_case_rows(spark):
    long_text = "word\n" * 200_000
    messages = [
        (None, None, None, None, None, None),
        *[(None, 0, "user", long_text, "null", None)] * 2,
        _make_assistant_message(1, _make_tool_call("a"), conv_id=None),
        _make_tool_response(1, "a", conv_id=None),
    ]
    actual = _collect_linked_calls(spark, messages, "position", "status", "json")
    assert [row[:2] for row in actual] == [(position, "ok") for position in range(5)]
    assert [json.loads(row[2]).get("content") for row in actual] == [
        long_text,
        long_text,
        None,
        "done",
        None,
    ]


def test_assigns_positions_across_tasks_for_long_conversation_without_tool_columns(
    spark, as_if_large
):
    turns = spark.range(500).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "'' AS text"
    )
    assert rows(link_tool_calls(turns, {}).select("position", "turn"), "turn") == [
        (n, n) for n in range(500)
    ]


def test_empty_input_returns_no_rows(spark):
    assert _collect_linked_calls(spark, [], "json") == []


@pytest.mark.parametrize("text", ["NaN", "1e999", '"\\ud800"', "[" * 100_000], ids=len)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        canonical_json(parse_json(text))


def test_schema_violations_report_json_path_and_keyword():
    schema = {
        "required": ["id"],
        "additionalProperties": False,
        "properties": {
            "sizes": {
                "items": {"type": ["integer", "null"], "minimum": 0, "maximum": 9}
            },
            "mode": {"enum": [1, "on"]},
            "name": {"minLength": 1},
        },
    }
    value = parse_json(
        '{"sizes": [0, 9.0, null, true, 1.5, -1, 10], "mode": true, "name": "", "x": 0}'
    )
    assert list(iter_schema_violations(value, schema)) == [
        *("$.id: required", "$.mode: enum", "$.name: minLength", "$.sizes[3]: type"),
        *(
            "$.sizes[4]: type",
            "$.sizes[5]: minimum",
            "$.sizes[6]: maximum",
            "$.x: not allowed",
        ),
    ]
