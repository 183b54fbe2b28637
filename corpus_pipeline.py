"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but
the last preserve the ``documents`` schema and pass extra columns through. Every stage processes
the full text of each document and returns an empty DataFrame for empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    struct,
)

from tallymill.llm import mixing, recipe
from tallymill.llm.language import fit_language_model, filter_by_language_score
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.packing import pack_chunks
from tallymill.llm.quality import clean_and_filter_documents
from tallymill.sources.tables import ensure_min_partitions
from tallymill.workspace import stage_table, staged


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop those in no known language.

    Documents with null text or no letters are dropped. A null ``lang`` only excludes a row from
    model fitting.
    """
    return filter_by_language_score(
        ensure_min_partitions(docs), fit_language_model(docs)
    )


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate (menus, notices) and noise, and drop documents dominated by them.

    Null, short and repetitive texts are also dropped. ``n_chars`` is recomputed after cleaning.
    """
    cleaned_df = clean_and_filter_documents(ensure_min_partitions(docs))
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the first of each group.

    Duplicate rows are kept once and rows without an ID are dropped. Documents with no words are
    all kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight and arrange them in training order.

    A null source is treated as its own source. Documents with no words are dropped.
    """
    doc_sizes = mixing.compute_document_sizes(docs)
    training_order = mixing.build_training_order(
        doc_sizes, recipe.compute_curriculum_targets(doc_sizes)
    )
    return mixing.apply_training_order(docs, training_order)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences, pooling them in storage order.

    Each occurrence of a repeated document is packed separately. Null text yields one end token.
    """
    file_name = input_file_name()
    storage_position = struct(
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    )
    chunks_df = recipe.build_checksummed_chunks(
        docs.select("doc_id", "text", storage_position.alias("stored_at"))
    )
    packed_df = pack_chunks(chunks_df, recipe.WINDOW, order=[col("stored_at")])
    return packed_df.select(*recipe.CHUNK_COLUMNS, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", clean_lines),
    ("near_duplicates", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = recipe.load_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in upstream_stages:
            docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return stage_table(final_stage(spark, docs, sf_dir))
