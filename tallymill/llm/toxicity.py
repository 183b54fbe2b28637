"""Toxicity scoring with sparse logistic regression over hashed words, bigrams and skip-grams.

A few words make a text toxic regardless of its length, so features indicate presence and are not
length-normalized. Hashes keep all 64 bits so that harmless phrases do not collide with insults. The
model stays small through L1 sparsity rather than weight sharing. Word stems are also features, so
the model recognizes inflections and compounds of an insult that are not in the training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, lit, log, make_valid_utf8, sqrt

from tallymill.llm.buckets import get_num_buckets, count_keys
from tallymill.llm.ftrl import FtrlConfig, fit_weights, sample_labelled_documents
from tallymill.llm.steps import stored_steps
from tallymill.llm.words import (
    to_list_array,
    map_slices,
    distinct_per_row,
    lookup_indices,
    hash_stems,
    hash_words,
    mix64,
    normalize_texts,
    iter_sliced_batches,
)
from tallymill.sources.tables import ensure_min_partitions

MAX_EXAMPLES = 20_000
TRAINING_CONFIG = FtrlConfig(alpha=1.0, beta=1.0, l1=0.5, l2=0.1, epochs=4)

# Distances between paired words: bigrams, and skip-grams that skip one or two words.
_DISTANCES = (1, 2, 3)
# Stems are word prefixes of these lengths, so no language-specific rules are needed.
_STEM_LENGTHS = range(4, 9)
# The z-score for a one-sided 99% confidence bound.
_CONFIDENCE_Z_SCORE = 2.326
_COUNT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the ``features`` with non-zero weight, and their log-odds weights."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    training: FtrlConfig = TRAINING_CONFIG,
) -> ToxicityModel:
    """Fit ``labels.toxic`` on the full texts of at most ``max_examples`` labelled documents.

    Every feature shared by toxic examples is a candidate, with no cap on the number of features.
    Each is scaled by the lower confidence bound of its toxic-to-clean log odds ratio (after Wang
    and Manning, "Baselines and bigrams", 2012). Labels other than 0 and 1, and labels without a
    matching document, are ignored.
    """
    valid_labels = labels.filter("toxic IN (0, 1)").selectExpr("doc_id", "int(toxic)")
    with stored_steps(documents.sparkSession) as store:
        sample = store(sample_labelled_documents(documents, valid_labels, max_examples))
        features, lower_bounds = _select_features(sample)
        scales = np.append(lower_bounds, 1).astype(np.float32)
        coefs = fit_weights(
            store(_build_examples(sample, features, scales)), len(scales), 2, training
        )
    weights = ((coefs[:, 1] - coefs[:, 0]) * scales).astype(np.float64)
    is_nonzero = weights[:-1] != 0
    return ToxicityModel(
        features[is_nonzero], weights[:-1][is_nonzero], float(weights[-1])
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full text is toxic, without a shuffle.

    A null or empty text scores the same as one with no known features. Identical texts get
    identical scores, and a model trained on no examples always returns 0.5.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )

    def sum_weights(texts: pa.Array) -> pa.Array:
        features, weights = broadcast.value
        rows, indices = _match_known_features(texts, features)
        return pa.array(np.bincount(rows, weights[indices], len(texts)), pa.float64())

    @arrow_udf("double")
    def log_odds(text: pa.Array) -> pa.Array:
        return map_slices(sum_weights, text)

    inverse_odds = exp(-log_odds(make_valid_utf8("text")) - model.intercept)
    return documents.withColumn("score", 1 / (1 + inverse_odds))


def _select_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Select the features whose log odds ratio has a positive lower confidence bound.

    Returns their sorted hashes and the corresponding bounds.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in iter_sliced_batches(batches, _COUNT_BATCH_SIZE):
            groups = _iter_hashed_features(batch["text"])
            yield np.concatenate(
                [distinct_per_row(rows, hashes)[1] for rows, hashes in groups]
            )

    stats = sample.selectExpr(
        "count_if(label = 0) AS clean",
        "count_if(label = 1) AS toxic",
        "coalesce(sum(octet_length(text)), 0) AS text_bytes",
    ).first()
    class_texts = {
        name: ensure_min_partitions(sample.filter(f"label = {label}").select("text"))
        for label, name in enumerate(["clean", "toxic"])
    }
    # A text has about as many features as bytes.
    doc_freqs = count_keys(
        class_texts,
        extract_features,
        get_num_buckets(sample.sparkSession, stats.text_bytes),
    )
    log_odds, variance = {}, lit(0)
    for name in class_texts:
        present = col(name) + 0.5
        absent = stats[name] - col(name) + 0.5
        log_odds[name], variance = (
            log(present / absent),
            variance + 1 / present + 1 / absent,
        )
    lower_bound = (
        log_odds["toxic"] - log_odds["clean"] - _CONFIDENCE_Z_SCORE * sqrt(variance)
    )
    scored = doc_freqs.filter("toxic > 1").select("key", lower_bound.alias("evidence"))
    selected = scored.filter("evidence > 0").toArrow().sort_by("key")
    return selected["key"].to_numpy(), selected["evidence"].to_numpy()


def _build_examples(
    sample: DataFrame, features: np.ndarray, scales: np.ndarray
) -> DataFrame:
    """Build each example's sparse vector of scaled features, with the intercept appended last."""
    broadcast = sample.sparkSession.sparkContext.broadcast((features, scales))

    def vectorize_slice(texts: pa.Array) -> pa.Array:
        vocabulary, values = broadcast.value
        rows, indices = _match_known_features(texts, vocabulary)
        lists = [
            to_list_array(rows, field, len(texts))
            for field in (indices, values[indices])
        ]
        return pa.StructArray.from_arrays(lists, ["features", "values"])

    @arrow_udf("features array<int>, values array<float>")
    def vectorize(text: pa.Array) -> pa.Array:
        return map_slices(vectorize_slice, text)

    vectorized = ensure_min_partitions(sample).select(
        "draw", "label", vectorize("text").alias("vector")
    )
    return vectorized.selectExpr(
        "draw",
        "label",
        f"array_append(vector.features, {len(features)}) AS features",
        "array_append(vector.values, 1F) AS values",
    )


def _match_known_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and vocabulary indices of the distinct known features in each text."""
    packed_pairs = []
    for rows, hashes in _iter_hashed_features(texts):
        indices = lookup_indices(vocabulary, hashes)
        packed_pairs.append((rows << 32 | indices)[indices >= 0])
    distinct, _ = np.unique(np.concatenate(packed_pairs), return_counts=True)
    return distinct >> 32, distinct.astype(np.int32)


def _iter_hashed_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for each feature type: stems, words, then word pairs."""
    normalized = normalize_texts(texts)
    yield from (
        (rows, stems.view(np.int64))
        for rows, stems in hash_stems(normalized, _STEM_LENGTHS)
    )
    rows, word_hashes = hash_words(normalized)
    yield rows, word_hashes.view(np.int64)
    for distance in _DISTANCES:
        same_row = rows[:-distance] == rows[distance:]
        pair_hashes = mix64(word_hashes[:-distance] + distance) + word_hashes[distance:]
        yield rows[distance:][same_row], pair_hashes[same_row].view(np.int64)
