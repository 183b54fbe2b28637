"""Convert tool-use conversations into ordered, validated, canonical JSON entries.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, a JSON array
of objects with ``id``, ``name``, ``arguments`` and an optional ``depends_on`` list of call ids. A
message with the ``tool`` role is the result of the call in its ``tool_call_id``. No step collects a
whole conversation, so conversations can be of any length.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tallymill.llm.json_values import canonical_json, parse_json, iter_schema_violations
from tallymill.llm.steps import Store, stored_steps
from tallymill.operators.ranking import with_running_totals
from tallymill.sources.tables import ensure_min_partitions
from tallymill.workspace import materialize

ToolSchemas = Mapping[str, Mapping]

_CONTENT_COLUMNS = ("role", "text", "tool_calls", "tool_call_id")
_ENTRY_SCHEMA = "kind string, call_id string, needs array<string>, fault string, detail string, json string"


def link_tool_calls(messages: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Return one row per message, call and result. ``tools`` maps tool names to argument schemas.

    The columns are ``conv_id``, a zero-based ``position``, ``turn``, ``kind``, ``call_id``,
    ``status``, ``detail`` and ``json``. Turn order is preserved, a call follows its dependencies,
    and a result directly follows its call. Nothing is dropped; the status is ``ok`` or the first
    of these that applies:

    - calls: ``malformed``, ``cyclic``, ``unknown_tool``, ``invalid_arguments`` (see ``detail``),
      ``duplicate`` (the id was already used), ``unmet_dependency`` and ``unanswered``;
    - results: ``orphan`` (no call has the id) and ``duplicate``.

    A null conversation id is treated like any other, null turns sort last, and a null role or text
    becomes JSON null. Ties on turn are broken deterministically by content, and duplicate rows are
    kept. Texts are never truncated. The two tool columns are optional, extra columns are ignored,
    and empty input produces empty output.
    """
    with stored_steps(messages.sparkSession) as store:
        entries = store(_explode_entries(messages, tools))
        sort_key = "struct(turn IS NULL AS undated, turn, origin, rank, serial) AS spot"
        metadata = entries.selectExpr(
            "conv_id", "call_id", "kind", "needs", "fault", sort_key
        )
        numbered = with_running_totals(
            _resolve_links(metadata, store),
            ["conv_id"],
            ["anchor", "follows"],
            {"entries": lit(1)},
        )
        positions = numbered.selectExpr(
            "serial", "entries_before AS position", "status"
        )
        return materialize(
            entries.join(positions, "serial").select(
                "conv_id",
                "position",
                "turn",
                "kind",
                "call_id",
                "status",
                "detail",
                "json",
            )
        )


def _resolve_links(metadata: DataFrame, store: Store) -> DataFrame:
    """Match results to calls and compute each entry's ``status`` and ``anchor``.

    The anchor is the entry's own sort key, or that of the call it ``follows``.
    """

    def join_key(id_col: str) -> Column:
        # Entries without a call id get unique keys, so they match nothing and cause no skew.
        return expr(
            f"struct(conv_id, {id_col} AS id, nvl2({id_col}, -1, spot.serial) AS lone)"
        )

    keyed = metadata.withColumns(
        {"key": join_key("call_id"), "serial": col("spot.serial")}
    )
    calls = (
        keyed.where("kind = 'call'").groupBy("key").agg(F.min("spot").alias("called"))
    )
    results = (
        keyed.where("kind = 'result'")
        .groupBy("key")
        .agg(F.min("spot").alias("answered"))
    )
    links = store(calls.join(results.hint("shuffle_hash"), "key", "left"))
    unmet_dependencies = (
        keyed.withColumn("needed", explode("needs"))
        .withColumn("key", join_key("needed"))
        .join(links, "key", "left")
        .where("called IS NULL OR called > spot")
        .selectExpr("serial", "true AS unmet")
        .distinct()
    )
    status = """CASE
        WHEN kind = 'message' THEN 'ok'
        WHEN fault IS NOT NULL THEN fault
        WHEN called IS NULL THEN 'orphan'
        WHEN serial <> if(kind = 'call', called.serial, answered.serial) THEN 'duplicate'
        WHEN unmet THEN 'unmet_dependency'
        WHEN answered IS NULL THEN 'unanswered'
        ELSE 'ok' END AS status"""
    return (
        keyed.join(links, "key", "left")
        .join(unmet_dependencies, "serial", "left")
        .withColumn("follows", expr("serial <=> answered.serial"))
        .selectExpr(
            "conv_id",
            "serial",
            "follows",
            "if(follows, called, spot) AS anchor",
            status,
        )
    )


def _explode_entries(messages: DataFrame, tools: ToolSchemas) -> DataFrame:
    return_type = ArrayType(StructType.fromDDL(_ENTRY_SCHEMA))
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def parse_entries(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(_split_message(tools, **row)) for row in batch.to_pylist()],
            arrow_type,
        )

    columns = (
        col(name) if name in messages.columns else lit(None)
        for name in _CONTENT_COLUMNS
    )
    sanitized = (make_valid_utf8(column.cast("string")) for column in columns)
    content = struct(
        *(column.alias(name) for column, name in zip(sanitized, _CONTENT_COLUMNS))
    )
    return (
        ensure_min_partitions(
            messages.select("conv_id", "turn", content.alias("content"))
        )
        .select(
            "conv_id",
            "turn",
            xxhash64("content").alias("origin"),
            posexplode(parse_entries("content")).alias("rank", "entry"),
        )
        .select("conv_id", "turn", "origin", "rank", "entry.*")
        .withColumn("serial", monotonically_increasing_id())
    )


def _split_message(
    tools: ToolSchemas,
    role: str | None,
    text: str | None,
    tool_calls: str | None,
    tool_call_id: str | None,
) -> Iterator[dict]:
    """Yield a message's text entry, unless it has only tool calls, followed by its call entries."""
    payload = {"role": role, "content": text}
    if role == "tool":
        result_json = canonical_json({**payload, "tool_call_id": tool_call_id})
        yield {"kind": "result", "call_id": tool_call_id, "json": result_json}
    calls = list(_iter_call_entries(tools, role, tool_calls)) if tool_calls else []
    if role != "tool" and (text or not calls):
        yield {"kind": "message", "json": canonical_json(payload)}
    yield from calls


def _iter_call_entries(
    tools: ToolSchemas, role: str | None, tool_calls: str
) -> Iterator[dict]:
    parsed = _try_parse_json(tool_calls)
    items = parsed if isinstance(parsed, list) else [] if parsed is None else [parsed]
    calls = [_normalize_call(item) for item in items if _is_valid_call(item)]
    local_ids = {call["id"] for call in calls}
    for call, is_cyclic in _topological_sort(calls):
        violations = "; ".join(
            iter_schema_violations(call["arguments"], tools.get(call["name"], True))
        )
        errors = {
            "cyclic": is_cyclic,
            "unknown_tool": call["name"] not in tools,
            "invalid_arguments": violations,
        }
        yield {
            "kind": "call",
            "call_id": call["id"],
            "needs": [
                dep_id for dep_id in call["depends_on"] if dep_id not in local_ids
            ],
            "fault": next(
                (error for error, applies in errors.items() if applies), None
            ),
            "detail": violations or None,
            "json": canonical_json({"role": role, "tool_call": call}),
        }
    for item in items:
        if not _is_valid_call(item):
            malformed_json = canonical_json({"role": role, "tool_call": item})
            yield {"kind": "call", "fault": "malformed", "json": malformed_json}


def _try_parse_json(value: Any) -> Any:
    try:
        return parse_json(value) if isinstance(value, str) else value
    except ValueError:
        return value


def _is_valid_call(item: Any) -> bool:
    if not isinstance(item, dict) or not isinstance(
        deps := item.get("depends_on") or [], list
    ):
        return False
    return all(
        isinstance(value, str) for value in (item.get("id"), item.get("name"), *deps)
    )


def _normalize_call(call: dict) -> dict:
    """Parse ``arguments``, which is often a JSON string; deduplicate and sort ``depends_on``."""
    arguments = _try_parse_json(call.get("arguments", {}))
    return {
        **call,
        "arguments": arguments,
        "depends_on": sorted(set(call.get("depends_on") or [])),
    }


def _topological_sort(calls: list[dict]) -> Iterator[tuple[dict, bool]]:
    """Yield ``(call, is_cyclic)`` pairs using Kahn's algorithm, breaking ties by input order.

    Calls in a cycle or downstream of one come last and are flagged as cyclic.
    """
    local_ids = {call["id"] for call in calls}
    pending_deps = [local_ids.intersection(call["depends_on"]) for call in calls]
    dependents = defaultdict(list)
    for index, deps in enumerate(pending_deps):
        for dep_id in deps:
            dependents[dep_id].append(index)
    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    while ready:
        call = calls[heapq.heappop(ready)]
        yield call, False
        for index in dependents.pop(call["id"], ()):
            pending_deps[index].discard(call["id"])
            if not pending_deps[index]:
                heapq.heappush(ready, index)
    yield from ((call, True) for call, deps in zip(calls, pending_deps) if deps)
