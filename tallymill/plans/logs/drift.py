"""Schema drift in JSON logs: key paths, value types and when each was first and last seen."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallymill.functions.text import trim_whitespace
from tallymill.functions.times import parse_timestamp_utc, utc_day
from tallymill.operators.columns import union_all
from tallymill.session import session_settings
from tallymill.sources.json_lines import classify_json_lines
from tallymill.workspace import materialize_and_measure

_VALUE_TYPE = """
    CASE substring_index(schema_of_variant(member), '<', 1)
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VOID' THEN 'null'
        ELSE 'number'
    END"""
_SHAPE_STATS_COLUMNS = ("shape", "record_count", "first_day", "last_day")


def profile_key_paths(lines: DataFrame) -> DataFrame:
    """Return the record count and first and last day per dotted ``key_path`` and ``value_type``.

    Objects are traversed recursively; arrays are not. Records with the same schema have the same
    paths, so they are counted by schema first and only one record per schema is flattened.
    """
    with session_settings(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        objects = _group_by_schema(lines).selectExpr(
            *_SHAPE_STATS_COLUMNS, "string(NULL) AS key_path", "member"
        )
        levels, has_objects = [], True
        while has_objects:
            level, metrics = materialize_and_measure(
                _members(objects), objects=expr("count_if(value_type = 'object')")
            )
            levels.append(level.drop("member"))
            objects, has_objects = (
                level.filter("value_type = 'object'"),
                metrics["objects"] > 0,
            )

    # A key "a.b" and a key "b" nested in "a" share a path; deduplicate to count each record once.
    return (
        union_all(levels)
        .distinct()
        .groupBy("key_path", "value_type")
        .agg(
            expr("sum(record_count) AS record_count"),
            expr("min(first_day) AS first_day"),
            expr("max(last_day) AS last_day"),
        )
    )


def _group_by_schema(lines: DataFrame) -> DataFrame:
    records = classify_json_lines(lines, ["timestamp"]).filter("line_kind = 'record'")
    with_day = records.select(
        trim_whitespace(col("line")).alias("text"),
        utc_day(parse_timestamp_utc(col("timestamp"))).alias("day"),
    )
    return with_day.groupBy(
        expr("md5(schema_of_variant(try_parse_json(text))) AS shape")
    ).agg(
        expr("count(*) AS record_count"),
        expr("min(day) AS first_day"),
        expr("max(day) AS last_day"),
        expr("try_parse_json(min(text)) AS member"),
    )


def _members(objects: DataFrame) -> DataFrame:
    exploded = objects.selectExpr(
        *_SHAPE_STATS_COLUMNS,
        "key_path",
        "explode(CAST(member AS map<string, variant>)) AS (key, member)",
    )
    return exploded.selectExpr(
        *_SHAPE_STATS_COLUMNS,
        "concat_ws('.', key_path, key) AS key_path",
        f"{_VALUE_TYPE} value_type",
        "member",
    )
