"""Language identification by calibrated logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.ftrl import (
    FtrlConfig,
    SparseWeightIndex,
    fit_sparse_weights,
    sample_labelled_documents,
    softmax,
)
from tallymill.llm.steps import stored_steps
from tallymill.llm.words import (
    to_list_array,
    map_slices,
    normalize_texts,
    iter_sliced_batches,
    utf8_bytes,
)
from tallymill.operators.columns import with_computed
from tallymill.sources.tables import ensure_min_partitions

UNDETERMINED = "und"
MAX_EXAMPLES = 20_000
TRAINING_CONFIG = FtrlConfig(alpha=0.5, beta=1.0, l1=0.1, l2=0.1, epochs=2)

_MAX_NGRAM_LENGTH = 3
_HASH_BITS = 20
_CALIBRATION_PARTS = 5
_TEMPERATURES = np.geomspace(0.02, 50, 161)
# The golden ratio as a 32-bit fraction, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier over 2^20 hashed n-gram features.

    ``idf`` has one entry per feature, and ``slots`` indexes ``weights`` by feature and language.
    """

    languages: list[str]
    idf: np.ndarray
    slots: SparseWeightIndex
    weights: np.ndarray
    temperature: float = 1.0


def fit_language_model(
    documents: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    training: FtrlConfig = TRAINING_CONFIG,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Rows without an id, a language or a letter are ignored. Document frequencies are counted over
    all remaining rows. The weights are fitted on 80% of a sample of at most ``max_examples`` full
    texts, and the temperature is calibrated on the held-out 20%. If the holdout is empty, the whole
    sample is used for both. Every n-gram in a language's examples can get a weight for that
    language, regardless of the number of languages; only the L1 penalty prunes them.
    """
    valid_docs = (
        documents.select("doc_id", "lang", "text").dropna().filter(_has_letter())
    )
    with stored_steps(documents.sparkSession) as store:
        sample = store(
            sample_labelled_documents(
                valid_docs, valid_docs.select("doc_id", "lang"), max_examples
            )
        )
        min_draw_by_label = dict(
            sorted(sample.groupBy("label").agg(F.min("draw")).collect())
        )
        if not min_draw_by_label:
            idf = np.ones(1 << _HASH_BITS, np.float32)
            weight_index = SparseWeightIndex(
                np.zeros(len(idf) + 1, int), np.zeros(0, np.int32)
            )
            return LanguageModel([], idf, weight_index, np.zeros(0, np.float32))
        languages = list(min_draw_by_label)
        idf = _compute_idf(valid_docs)

        encoded = sample.withColumn(
            "label", array_position(lit(languages), col("label")) - 1
        )
        # Keep at least the first example of each language in the training set.
        is_first = col("draw").isin(*min_draw_by_label.values())
        is_holdout = (xxhash64("draw") % _CALIBRATION_PARTS == 0) & ~is_first
        examples = store(_build_examples(encoded.filter(~is_holdout), idf))
        weight_index, weights = fit_sparse_weights(
            examples, len(idf), len(languages), training
        )
        model = LanguageModel(languages, idf, weight_index, weights)
        holdout = encoded.filter(is_holdout)
        temperature = _calibrate_temperature(
            encoded if holdout.isEmpty() else holdout, model
        )
        return replace(model, temperature=temperature)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability, ``score``, based only on the full text.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model had no
    training examples. Ties go to the first language in code point order. Identical texts get
    identical predictions.
    """

    @arrow_udf("best int, score double")
    def predict_udf(logits: pa.Array) -> pa.Array:
        probs = softmax(
            logits.flatten().to_numpy().reshape(-1, num_classes) / temperature
        )
        fields = [probs.argmax(axis=1).astype(np.int32), probs.max(axis=1)]
        return pa.StructArray.from_arrays(fields, ["best", "score"])

    num_classes = max(len(model.languages), 1)
    temperature = model.temperature
    prediction = predict_udf(_compute_logits(documents, model))
    can_predict = _has_letter() & lit(bool(model.languages))
    language = lit(model.languages or [UNDETERMINED])[prediction.best]
    return documents.withColumns(
        {
            "lang_pred": when(can_predict, language).otherwise(UNDETERMINED),
            "score": when(can_predict, prediction.score).otherwise(0.0),
        }
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows in a known language with probability at least ``min_score``.

    If the model had no training examples, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(_has_letter())
    predictions = identify_languages(
        documents.select("text", struct("*").alias("row")), model
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return (
        with_computed(predictions, is_sure=is_confident)
        .filter("is_sure")
        .select("row.*")
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _compute_idf(documents: DataFrame) -> np.ndarray:
    """Compute the inverse document frequency of every hashed feature."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(1 << _HASH_BITS, np.int64)
        for batch in iter_sliced_batches(batches):
            np.add.at(doc_counts, _count_ngrams(batch["text"])[1], 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(doc_counts), "holders": doc_counts[doc_counts > 0]}
        )

    texts = ensure_min_partitions(
        documents.select(make_valid_utf8("text").alias("text"))
    )
    counts_df = (
        texts.mapInArrow(count_doc_freqs, "cell long, holders long")
        .groupBy("cell")
        .sum("holders")
    )
    features, counts = (
        column.to_numpy() for column in counts_df.toArrow().sort_by("cell").columns
    )
    doc_freqs = np.bincount(features, counts, 1 << _HASH_BITS)
    # Every text is padded with spaces, so the highest frequency equals the number of documents.
    idf = 1 + np.log((1 + counts.max()) / (1 + doc_freqs))
    return idf.astype(np.float32)


def _build_examples(sample: DataFrame, idf: np.ndarray) -> DataFrame:
    broadcast_idf = sample.sparkSession.sparkContext.broadcast(idf)

    def vectorize_slice(texts: pa.Array) -> pa.Array:
        rows, features, values = _compute_tf_idf(texts, broadcast_idf.value)
        lists = [
            to_list_array(rows, field, len(texts))
            for field in (features.astype(np.int32), values)
        ]
        return pa.StructArray.from_arrays(lists, ["features", "values"])

    @arrow_udf("features array<int>, values array<float>")
    def vectorize_udf(text: pa.Array) -> pa.Array:
        return map_slices(vectorize_slice, text)

    vectorized = ensure_min_partitions(sample).select(
        "draw", "label", vectorize_udf("text").alias("vector")
    )
    return vectorized.select("draw", "label", "vector.*")


def _compute_logits(documents: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.idf, model.slots, model.weights)
    )
    num_classes = max(len(model.languages), 1)

    def score_slice(texts: pa.Array) -> pa.Array:
        idf, weight_index, weights = broadcast_model.value
        rows, features, values = _compute_tf_idf(texts, idf)
        indices, sizes = weight_index.of(features)
        logit_indices = (rows * num_classes).repeat(sizes) + weight_index.owners[
            indices
        ]
        sums = np.bincount(
            logit_indices,
            weights[indices] * values.repeat(sizes),
            len(texts) * num_classes,
        )
        return pa.array(
            list(sums.astype(np.float64).reshape(-1, num_classes)),
            pa.list_(pa.float64()),
        )

    @arrow_udf("array<double>")
    def logits_udf(text: pa.Array) -> pa.Array:
        return map_slices(score_slice, text)

    return logits_udf(make_valid_utf8("text"))


def _calibrate_temperature(sample: DataFrame, model: LanguageModel) -> float:
    scored = sample.select(
        "draw", "label", _compute_logits(sample, model).alias("logits")
    ).toArrow()
    _, labels, logits = (column.to_numpy() for column in scored.sort_by("draw").columns)
    logits, num_classes = np.stack(logits), len(model.languages)
    # Label smoothing keeps a perfectly classified sample from driving the temperature to zero.
    smoothing = 1 / (len(labels) + 2)
    targets = (np.arange(num_classes) == labels[:, None]) * (
        1 - smoothing
    ) + smoothing / num_classes

    def compute_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(_TEMPERATURES, key=compute_loss))


def _compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return row indices, feature indices and L2-normalized TF-IDF values.

    Unseen n-grams contribute to a text's norm, and so scale down its other values.
    """
    rows, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    values /= np.sqrt(np.bincount(rows, values**2)).astype(np.float32)[rows]
    return rows, features, values


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return row indices, feature indices and counts of the n-grams in one slice of texts.

    The row and feature index must fit together in a 32-bit key.
    """
    padded = pc.binary_join_element_wise(
        " ", normalize_texts(texts).cast(pa.string()), " ", ""
    )
    code_points = np.frombuffer(
        utf8_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    row_keys = np.arange(len(texts), dtype=np.uint32) << _HASH_BITS
    rows = np.repeat(row_keys, pc.utf8_length(padded).to_numpy())
    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + code_points[offset:]
        ) * _HASH_MULTIPLIER
        keys.append(
            (rows[offset:] | hashes >> (32 - _HASH_BITS))[
                rows[offset:] == rows[: len(hashes)]
            ]
        )
    distinct, counts = np.unique(np.concatenate(keys), return_counts=True)
    distinct = distinct.astype(np.intp)
    return distinct >> _HASH_BITS, distinct & ((1 << _HASH_BITS) - 1), counts
