"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "to", "mi", "no", "ra", "shi"],
    "ör": ["ör", "sch", "ung", "ein", "pf", "ach", "ber", "tz"],
    "ду": ["ду", "ра", "мо", "ни", "ст", "ве", "ло", "жи"],
}

# Names that collide with the operators' output and intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "bucket",
        "draw",
        "shard",
        "slot",
        "position",
        "size",
        "count",
        "key",
        "node",
        "digest",
    ),
    *(
        "score",
        "kept",
        "start",
        "length",
        "ids",
        "offset",
        "serial",
        "lines",
        "label",
        "n_words",
    ),
    *("target", "group", "rank", "json", "status", "a.b", "two words"),
)


def generate_text(seed: object, num_words: int, lang: str = "ka") -> str:
    """Generate deterministic synthetic text in ten-word sentences."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 80), "ka", "web"),
    (1, generate_text(1, 80), "ka", "web"),
    (2, generate_text(1, 80), None, None),
    (None, generate_text(3, 60), "ka", "web"),
    (4, None, None, "books"),
    (5, "", "ka", "books"),
    (6, " \t\n\v\f\r", "ör", "empty"),
    (-7, "Ünï 🪁\xa0one\x1cword", "ör", "Books"),
    (2**63 - 1, generate_text(8, 100_000, "ör"), "ör", "books"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, empty and very long texts, duplicates and conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a document DataFrame from the texts, with sequential ids starting at 0."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
