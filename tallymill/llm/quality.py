"""Line-level cleaning: remove non-prose lines, then filter documents by how much was removed."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
)

from tallymill.llm.words import (
    WORD_PATTERN,
    map_slices,
    hash_words,
    mix64,
    utf8_bytes,
    hash_word_windows,
)

# Phrases found in legal notices, consent banners and other site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)

# Link labels that appear on their own line on web pages.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "log in",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)

_SYMBOLS = b"#*$%&|<>"
_SENTENCE_END = r"[.!?…؟।][\p{Pf}\p{Pe}\"']*+(?:\s|\z)|[。！？]"
_PUNCTUATION_RUN = r"[!?#*$%&<>=~^]{2,}+"
_MENU_SEPARATOR = r"[|•·›]| [>»/] "
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    A line fails on *punctuation* if it has no sentence terminator, or if runs such as ``!!`` and
    ``###`` occur more than once per ``chars_per_stray_run`` characters. It is *navigation* if it is
    a link label, or if separators split it into items shorter than ``chars_per_menu_item`` on
    average. It is *boilerplate* if it contains a boilerplate phrase and has at most
    ``notice_chars`` characters.
    """

    chars_per_stray_run: int = 40
    chars_per_menu_item: int = 30
    notice_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_percent: int = 40


def line_fault(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Flag a line as ``navigation``, ``boilerplate`` or ``punctuation``; null if valid or blank."""

    def exceeds_density(pattern: str, chars_per_match: int) -> Column:
        max_matches = greatest(lit(1), length(line) / chars_per_match)
        return regexp_count(line, lit(pattern)) > max_matches

    def is_short_phrase_match(pattern: str, phrases: tuple[str, ...]) -> Column:
        any_phrase = "|".join(map(re.escape, phrases)) or "(?!)"
        return (length(line) <= rules.notice_chars) & line.rlike(
            pattern.format(any_phrase)
        )

    is_menu = exceeds_density(_MENU_SEPARATOR, rules.chars_per_menu_item)
    is_noisy = exceeds_density(_PUNCTUATION_RUN, rules.chars_per_stray_run)
    return (
        when(~line.rlike(r"\S"), None)
        .when(
            is_menu
            | is_short_phrase_match(r"(?iU)\A\W*(?:{})\W*\z", rules.navigation_labels),
            "navigation",
        )
        .when(
            is_short_phrase_match("(?iu){}", rules.boilerplate_phrases), "boilerplate"
        )
        .when(is_noisy | ~line.rlike(_SENTENCE_END), "punctuation")
    )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add cleaned text, quality metrics and filter flags to each row, without a shuffle.

    - Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
      (lines that contain a word and duplicate an earlier line) and ``n_repeat_words`` (words in
      repeated trigrams).
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``clean_text``: the text without failing lines. ``n_removed_lines`` and ``lost_chars`` count
      the removed lines and their characters.
    - ``kept``: the text passes the base checks and lost at most the allowed share of characters.

    Null and empty texts get zero metrics, are left unchanged and are not kept. Texts are never
    truncated, and each row is evaluated independently, including duplicates. Input columns with
    these names are replaced.
    """

    @arrow_udf(_METRICS_SCHEMA)
    def metrics_udf(text: pa.Array) -> pa.Array:
        return map_slices(_compute_word_metrics, text)

    def check_line(line: Column) -> Column:
        return struct(
            line.alias("line"), line_fault(line, rules).isNull().alias("passes")
        )

    lines = split(coalesce("text", lit("")), "\n")
    lines_with_words = F.filter("lines.line", lambda line: line.rlike(WORD_PATTERN))
    clean_text_sql = "array_join(filter(lines, it -> it.passes).line, '\\n')"
    lost_chars_sql = (
        "aggregate(lines, 0L, (sum, it) -> sum + if(it.passes, 0, length(it.line)))"
    )
    base_failed_sql = (
        f"n_words < {rules.min_words} "
        f"OR 100 * n_repeat_words > {rules.max_repeated_percent} * n_words"
    )
    within_loss_limit_sql = (
        f"100 * {lost_chars_sql} <= {rules.max_lost_percent}L * length(row.text)"
    )
    output_columns = {
        **{name: col(name) for name in ("n_words", "word_chars", "n_symbols")},
        "n_dup_lines": (
            size(lines_with_words) - size(array_distinct(lines_with_words))
        ).cast("long"),
        "n_repeat_words": col("n_repeat_words"),
        "base_failed": expr(base_failed_sql),
        "clean_text": expr(f"if(row.text IS NULL, NULL, {clean_text_sql})"),
        "n_removed_lines": expr("bigint(size(filter(lines, it -> NOT it.passes)))"),
        "lost_chars": expr(lost_chars_sql),
        "kept": expr(
            f"n_words > 0 AND NOT ({base_failed_sql}) AND {within_loss_limit_sql}"
        ),
    }
    # Emit the results through a generator so they are computed once, however often they are used.
    assessment = struct(
        metrics_udf("text").alias("measures"),
        transform(lines, check_line).alias("lines"),
    )
    return (
        documents.drop(*output_columns)
        .select(struct("*").alias("row"), inline(array(assessment)))
        .select("row", "lines", "measures.*")
        .select(
            "row.*", *(column.alias(name) for name, column in output_columns.items())
        )
    )


def clean_and_filter_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass `assess_quality`, with their original columns and cleaned ``text``."""
    wrapped_df = documents.select("text", struct("*").alias("original"))
    passing_df = assess_quality(wrapped_df, rules).filter("kept")
    cleaned_row = col("original").withField("text", col("clean_text"))
    return passing_df.select(cleaned_row.alias("cleaned")).select("cleaned.*")


def _compute_word_metrics(texts: pa.Array) -> pa.Array:
    text_bytes, offsets = utf8_bytes(texts)
    row_indices, word_hashes = hash_words(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    window_hashes, is_full_window = hash_word_windows(row_indices, word_hashes, 3)
    starts = np.flatnonzero(is_full_window)
    row_trigram_keys = mix64(window_hashes[starts]) + row_indices[starts].astype(
        np.uint64
    )
    codes = pc.dictionary_encode(pa.array(row_trigram_keys)).indices.to_numpy()
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[starts[np.bincount(codes)[codes] > 1, None] + np.arange(3)] = True

    is_space = (text_bytes == 0x20) | ((text_bytes >= 0x09) & (text_bytes <= 0x0D))
    metrics = {
        "n_words": np.bincount(row_indices, minlength=len(texts)),
        "word_chars": np.diff(offsets)
        - count_bytes(is_space | (text_bytes >> 6 == 0b10)),
        "n_symbols": count_bytes(np.isin(np.arange(256), list(_SYMBOLS))[text_bytes]),
        "n_repeat_words": np.bincount(row_indices[is_repeated], minlength=len(texts)),
    }
    return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))
