"""Queries that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, expr

from tallymill.llm import mixing, recipe
from tallymill.llm.cross_entropy import cross_entropy_difference
from tallymill.llm.language import fit_language_model, identify_languages
from tallymill.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tallymill.llm.neighbours import quantize, top_inner_products
from tallymill.llm.packing import pack_chunks
from tallymill.llm.quality import assess_quality
from tallymill.llm.recipe import load_corpus_table
from tallymill.llm.sharding import write_shards
from tallymill.llm.toxicity import fit_toxicity_model, score_toxicity
from tallymill.operators.joins import join_inner
from tallymill.sources.tables import ensure_min_partitions
from tallymill.workspace import resolve_output_folder


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of two-word shingles."""
    documents = load_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, SimilarityConfig(shingle_words=2))


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write shuffled shards and return each written document's location and checksum."""
    documents = load_corpus_table(spark, data_dir, "documents")
    sharded = write_shards(
        documents, f"{resolve_output_folder(spark, output_dir)}/shards", recipe.SHARDS
    )
    return sharded.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "coalesce(crc32(binary(text)), 0) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first training position in the curriculum."""
    sizes = mixing.compute_document_sizes(
        load_corpus_table(spark, data_dir, "documents")
    )
    targets = recipe.compute_curriculum_targets(sizes)
    training_order = mixing.build_training_order(sizes, targets).select(
        *sizes.columns, "position"
    )
    per_document = (
        join_inner(
            training_order.unionByName(sizes, allowMissingColumns=True),
            targets,
            ["source"],
        )
        .groupBy("doc_id", "source", "size", "source_size", "target")
        .agg(count("position").alias("uses"), F.min("position").alias("first_position"))
    )
    return per_document.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "uses * size AS taken",
        "first_position",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document chunk in the packed training sequences."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    packed_chunks = pack_chunks(
        recipe.build_checksummed_chunks(documents).drop("ids"), recipe.WINDOW
    )
    return packed_chunks.select(*recipe.CHUNK_COLUMNS)


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, with those labelled high quality as the target."""
    documents = load_corpus_table(spark, data_dir, "documents")
    target_ids = (
        load_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    return cross_entropy_difference(
        documents, documents.join(target_ids, "doc_id", "left_semi")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    documents = load_corpus_table(spark, data_dir, "documents")
    split_df = documents.select(
        "doc_id", "text", "lang", _in_fold(0, of=5).alias("held_out")
    )
    model = fit_language_model(split_df.filter("NOT held_out"))
    predictions = identify_languages(ensure_min_partitions(split_df), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal counts and whether it is kept."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return assess_quality(ensure_min_partitions(documents)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "lost_chars",
        "crc32(binary(clean_text)) AS clean_crc32",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantized inner product."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        documents, load_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(ensure_min_partitions(documents), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.7) AS predicted"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
