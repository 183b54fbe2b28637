"""Split CSV text into records and cells, allowing delimiters and newlines in quoted cells.

A quote starts a quoted section only at the beginning of a cell and is a literal elsewhere. Records
end with LF or CRLF, and empty lines are skipped. All readers use this grammar for any file size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tallymill.operators.ranking import PRECEDING_ROWS_FRAME
from tallymill.session import get_conf_bytes
from tallymill.sources.csv_blocks import (
    FRAGMENT_SCHEMA,
    BlockStart,
    iter_boundary_fragments,
    iter_record_fragments,
)
from tallymill.workspace import materialize

# A quoted section longer than this limit is treated as an unclosed quote.
MAX_RECORD_BYTES = "spark.tallymill.maxRecordBytes"

# A cell is an optional quoted section followed by any text up to a comma or line ending.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)\r?+(?:\n|\z)"
_CELL_IN_RECORD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,]*+'
_UNCLOSED_QUOTE_PATTERN = r'"(?:[^"]++|"")*+\z'
_ENDS_IN_QUOTES_PATTERN = (
    rf"\A(?:(?!{_UNCLOSED_QUOTE_PATTERN}){_CELL_PATTERN},)*+{_UNCLOSED_QUOTE_PATTERN}"
)

_POSITION_COLUMNS = ("file", "block", "number")


def split_records(text: Column) -> Column:
    """Split a file's text into records, dropping line endings, empty lines and any leading BOM."""
    pattern = rf"(?:\A\x{{FEFF}})?+{_RECORD_PATTERN}"
    return array_remove(regexp_extract_all(text, lit(pattern), 1), "")


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    quote_aware_cells = regexp_extract_all(
        concat(lit(","), record), lit(f",({_CELL_IN_RECORD_PATTERN})"), 1
    )
    return when(record.contains('"'), quote_aware_cells).otherwise(split(record, ","))


def unquoted(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape the doubled quotes inside them."""
    quoted_text, suffix = (
        regexp_extract(cell, r'(?s)\A"((?:[^"]++|"")*+)"?(.*)', group)
        for group in (1, 2)
    )
    text = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(cell.startswith('"'), text).otherwise(cell)


def scan_records(
    spark: SparkSession, path: str, *, multiline: bool = True
) -> DataFrame:
    """Read CSV files of any size in parallel as ``record``, ``is_header`` and sort key ``place``.

    A task reading from the middle of a file cannot tell whether its block starts inside a quoted
    cell. A first pass therefore parses each block's boundaries under both assumptions and selects
    the states that are consistent across blocks. Only records that span a block boundary are
    shuffled. An unclosed quote fails the read.

    ``multiline=False`` skips the first pass by assuming that each file starts with its header and
    that no cell contains a line break. A line break in a cell then fails the read.
    """
    text_df = spark.read.text(path, lineSep="\n")
    max_bytes = get_conf_bytes(spark, MAX_RECORD_BYTES, "32m") if multiline else 0
    conf_keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    may_be_split = col("_metadata.file_size") > min(
        get_conf_bytes(spark, key) for key in conf_keys
    )

    lines_df = _lines(text_df)
    start_overrides = {}
    cross_block_df = None
    if multiline and not text_df.filter(may_be_split).isEmpty():
        large_file_lines_df = _pin_scan_partitions(_lines(text_df.filter(may_be_split)))
        start_overrides, cross_block_df = _resolve_block_boundaries(
            large_file_lines_df, max_bytes
        )
        lines_df = _lines(text_df.filter(~may_be_split))
    broadcast_overrides = spark.sparkContext.broadcast(start_overrides)

    def get_start_states(file: str, block: int) -> list[BlockStart]:
        return [broadcast_overrides.value.get((file, block), (False, int(block > 0)))]

    def extract_fragments(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: iter_record_fragments(batches, get_start_states, max_bytes),
            FRAGMENT_SCHEMA,
        )

    records_df = extract_fragments(lines_df).selectExpr(
        *_POSITION_COLUMNS, "if(is_ended, string(text), NULL) AS text"
    )
    if cross_block_df is not None:
        within_block_df = extract_fragments(large_file_lines_df).filter(
            "is_begun AND is_ended"
        )
        records_df = records_df.union(
            within_block_df.selectExpr(*_POSITION_COLUMNS, "string(text)")
        ).union(cross_block_df)
    error_reason = (
        "a quote that is not closed" if multiline else "a line break in a cell"
    )
    error_expr = f"raise_error(concat('A record of ', file, ' has {error_reason}.'))"
    strip_cr_expr = "if(endswith(text, '\\r'), left(text, length(text) - 1), text)"
    return records_df.selectExpr(
        f"coalesce({strip_cr_expr}, {error_expr}) AS record",
        "number = 0 AS is_header",
        f"struct({', '.join(_POSITION_COLUMNS)}) AS place",
    )


def read_header(records_df: DataFrame, path: str) -> list[str]:
    """Return the header cells of any one file read by `scan_records`, or [] if all are empty."""
    text_df = records_df.sparkSession.read.text(path, lineSep="\n")
    # Fast path: most headers are a single line, which can be read without a Python worker.
    first_block_df = text_df.filter(
        "_metadata.file_block_start = 0 AND value NOT IN ('', '\\r')"
    )
    line = when(
        ~col("value").rlike(_ENDS_IN_QUOTES_PATTERN),
        regexp_replace("value", r"\r\z", ""),
    )
    for source_df, record in (
        (first_block_df, line),
        (records_df.filter("is_header"), col("record")),
    ):
        first_row = source_df.select(transform(split_cells(record), unquoted)).first()
        if first_row and first_row[0]:
            return first_row[0]
    return []


def _lines(text_df: DataFrame) -> DataFrame:
    line = col("value")
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        line.cast("binary").alias("line"),
        (line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN)).alias("opens"),
        (
            ~line.contains('"') | concat(lit('"'), line).rlike(_ENDS_IN_QUOTES_PATTERN)
        ).alias("stays"),
    )


def _pin_scan_partitions(lines_df: DataFrame) -> DataFrame:
    """Pin the file splits, which Spark would otherwise replan per pass from the available cores."""
    spark = lines_df.sparkSession
    java_df = lines_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(java_df.rdd(), java_df.schema()), spark
    )


def _resolve_block_boundaries(
    lines_df: DataFrame, max_bytes: int
) -> tuple[dict[tuple[str, int], BlockStart], DataFrame]:
    """Return start state overrides and the reassembled records that span block boundaries.

    A block needs an override if it starts inside a quoted cell, or if it is not the file's first
    block but may contain the header.
    """
    fragments_df = materialize(
        lines_df.mapInArrow(
            lambda batches: iter_boundary_fragments(batches, max_bytes), FRAGMENT_SCHEMA
        )
    )
    blocks_df = materialize(_resolve_start_states(fragments_df))
    override_rows = blocks_df.filter(
        "starts_open OR (block > 0 AND shift = 0)"
    ).collect()
    partial_records_df = (
        fragments_df.filter("NOT (is_begun AND is_ended)")
        .join(blocks_df, ["file", "block", "starts_open"])
        .withColumn("owner", expr("if(is_begun, block, last_opener)"))
    )
    is_within_limit = (
        f"every(text IS NOT NULL) AND sum(length(text) + 1L) - 1 <= {max_bytes}"
    )
    validity_df = partial_records_df.groupBy("file", "owner").agg(
        expr(f"any(is_ended) AND {is_within_limit} AS is_sound")
    )
    sorted_fragments = (
        "sort_array(collect_list(if(is_sound, (block, string(text) AS it), NULL))).it"
    )
    cross_block_df = (
        partial_records_df.join(validity_df, ["file", "owner"])
        .groupBy("file", "owner")
        .agg(
            expr("max(if(is_begun, number + shift, NULL)) AS number"),
            expr(
                f"if(any(is_sound), array_join({sorted_fragments}, '\\n'), NULL) AS text"
            ),
        )
    )
    start_overrides = {
        (row.file, row.block): (row.starts_open, row.shift) for row in override_rows
    }
    return start_overrides, materialize(cross_block_df)


def _resolve_start_states(fragments_df: DataFrame) -> DataFrame:
    """Resolve each block's start state by propagating the quote state through its file.

    Like a single line, a block either preserves, toggles or overwrites the quote state.
    """
    blocks_df = fragments_df.groupBy("file", "block").agg(
        expr("any(NOT starts_open) AS has_text"),
        expr("any(NOT starts_open AND NOT is_ended) AS opens"),
        expr("any(starts_open AND NOT is_ended) AS stays"),
        expr("any(starts_open AND is_begun AND NOT is_ended) AS reopens"),
    )
    preceding_window = f"OVER (PARTITION BY file ORDER BY block {PRECEDING_ROWS_FRAME})"
    last_set_state = (
        f"last(if(opens = stays, opens <> flipped, NULL), true) {preceding_window}"
    )
    return (
        blocks_df.selectExpr(
            "*", f"count_if(opens AND NOT stays) {preceding_window} % 2 = 1 AS flipped"
        )
        .selectExpr("*", f"coalesce({last_set_state}, false) <> flipped AS starts_open")
        .selectExpr(
            "file",
            "block",
            "starts_open",
            f"int(count_if(has_text) {preceding_window} > 0) AS shift",
            f"max(if(if(starts_open, reopens, opens), block, NULL)) {preceding_window} AS last_opener",
        )
    )
