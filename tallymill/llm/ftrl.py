"""Logistic regression with FTRL-proximal (McMahan et al., "Ad click prediction", 2013).

Examples are partitioned into shards of bounded size. In each epoch, every shard trains online from
the same state, and the resulting states are averaged (McDonald, Hall and Mann, "Distributed
training strategies for the structured perceptron", 2010). Only optimizer state is transferred
between epochs, and its size is bounded by the number of features.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from tallymill.llm.words import lengths_to_offsets
from tallymill.operators.joins import join_inner
from tallymill.operators.ranking import get_top_per_group
from tallymill.workspace import cached


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-proximal hyperparameters and update rule.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    ``l1`` and ``l2`` are the elastic-net penalties; ``l1`` keeps most weights at exactly zero.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int
    shard_examples: int = 2500

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the linear (``z``) and squared-gradient (``n``) accumulators."""
        thresholded = z.clip(-self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def step(
        self, z: np.ndarray, n: np.ndarray, weights: np.ndarray, gradient: np.ndarray
    ) -> np.ndarray:
        """Return the ``z`` and ``n`` accumulators updated with one example's gradient."""
        new_n = n + gradient**2
        z_delta = gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        return np.stack([z + z_delta, new_n])


@dataclass(frozen=True)
class SparseWeightIndex:
    """CSR-style index: ``bounds`` holds per-feature offsets and ``owners`` each weight's class."""

    bounds: np.ndarray
    owners: np.ndarray

    def of(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated weight indices of ``features`` and the count per feature."""
        starts = self.bounds[features]
        sizes = self.bounds[features + 1] - starts
        offsets = lengths_to_offsets(sizes)
        return (starts - offsets[:-1]).repeat(sizes) + np.arange(offsets[-1]), sizes


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct (``label``, ``text``) pairs, stratified by label.

    Each pair gets a deterministic pseudorandom sort key, ``draw``. ``labels`` has an id and a label
    column; rows with a null in either are dropped. Rare labels are kept in full, and the others are
    sampled in roughly equal numbers. Rows sharing an id are deduplicated to one text.
    """
    valid_labels = labels.toDF("doc_id", "label").dropna()
    with_counts = join_inner(
        valid_labels, valid_labels.groupBy("label").count(), ["label"]
    )
    sample_key = expr("shiftrightunsigned(xxhash64(doc_id), 11) * double(count)")
    sampled = (
        with_counts.orderBy(sample_key, "doc_id", "label")
        .limit(max_examples)
        .drop("count")
    )
    texts = (
        documents.select("doc_id", make_valid_utf8("text").alias("text"))
        .join(broadcast(sampled), "doc_id")
        .withColumn("draw", xxhash64("label", "text"))
    )
    deduplicated = get_top_per_group(texts, ["doc_id", "label"], ["draw"], 1)
    return deduplicated.select("label", "text", "draw").distinct()


def fit_weights(
    examples: DataFrame, num_features: int, num_classes: int, config: FtrlConfig
) -> np.ndarray:
    """Fit a dense matrix with one weight per feature and class.

    Each example has a ``draw`` sort key, a zero-based ``label``, and distinct ``features`` with
    their ``values``. The result does not depend on how the examples are partitioned.
    """
    state = np.zeros((num_features, 2, num_classes), np.float32)
    return _fit(
        examples,
        state,
        lambda shard, shard_state: _train_dense_shard(shard, shard_state, config),
        config,
    )


def fit_sparse_weights(
    examples: DataFrame, num_features: int, num_classes: int, config: FtrlConfig
) -> tuple[SparseWeightIndex, np.ndarray]:
    """Fit weights like `fit_weights`, but only for observed (feature, class) pairs.

    The state therefore grows with the examples rather than with features times classes. Zero
    weights are pruned from the result.
    """
    observed = examples.select(
        explode("features").alias("feature"), col("label").cast("int")
    )
    pairs = (
        observed.distinct()
        .toArrow()
        .sort_by([(name, "ascending") for name in observed.columns])
    )
    feature_ids, class_ids = (column.to_numpy() for column in pairs.columns)

    def build_index(selection: np.ndarray | slice) -> SparseWeightIndex:
        return SparseWeightIndex(
            lengths_to_offsets(
                np.bincount(feature_ids[selection], minlength=num_features)
            ),
            class_ids[selection],
        )

    def train_shard(shard: pa.Table, state: np.ndarray) -> np.ndarray:
        return _train_sparse_shard(
            shard, state, broadcast_index.value, num_classes, config
        )

    broadcast_index = examples.sparkSession.sparkContext.broadcast(
        build_index(slice(None))
    )
    weights = _fit(
        examples, np.zeros((len(class_ids), 2), np.float32), train_shard, config
    )
    broadcast_index.unpersist()
    return build_index(weights != 0), weights[weights != 0]


def _fit(
    examples: DataFrame,
    state: np.ndarray,
    train_shard: Callable[[pa.Table, np.ndarray], np.ndarray],
    config: FtrlConfig,
) -> np.ndarray:
    sc = examples.sparkSession.sparkContext
    num_shards = examples.count() // config.shard_examples + 1

    def run_shard_epoch(key: tuple, shard: pa.Table) -> pa.Table:
        shard_state = train_shard(shard.sort_by("draw"), broadcast_state.value.copy())
        return pa.table({"shard": [key[0]], "state": [shard_state.tobytes()]})

    sharded = examples.withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))
    with cached(sharded.repartitionById(num_shards, "shard")) as partitioned:
        for _ in range(config.epochs):
            broadcast_state = sc.broadcast(state)
            states_df = partitioned.groupBy("shard").applyInArrow(
                run_shard_epoch, "shard int, state binary"
            )
            states = [
                np.frombuffer(row.state, np.float32)
                for row in sorted(states_df.collect())
            ]
            state = (
                (sum(states) / len(states)).reshape(state.shape) if states else state
            )
            broadcast_state.unpersist()
    return config.weights(state[:, 0], state[:, 1])


def _train_dense_shard(
    shard: pa.Table, state: np.ndarray, config: FtrlConfig
) -> np.ndarray:
    columns = (shard[name].to_numpy() for name in ("label", "features", "values"))
    for label, features, values in zip(*columns):
        z, n = state[features].transpose(1, 2, 0).copy()
        weights = config.weights(z, n)
        errors = softmax(weights @ values)
        errors[label] -= 1
        gradient = errors[:, None] * values
        state[features] = config.step(z, n, weights, gradient).transpose(2, 0, 1)
    return state


def _train_sparse_shard(
    shard: pa.Table,
    state: np.ndarray,
    weight_index: SparseWeightIndex,
    num_classes: int,
    config: FtrlConfig,
) -> np.ndarray:
    columns = (shard[name].to_numpy() for name in ("label", "features", "values"))
    for label, features, feature_values in zip(*columns):
        indices, sizes = weight_index.of(features)
        class_ids = weight_index.owners[indices]
        values = feature_values.repeat(sizes)
        z, n = state[indices].T.copy()
        weights = config.weights(z, n)
        errors = softmax(np.bincount(class_ids, weights * values, num_classes)).astype(
            np.float32
        )
        errors[label] -= 1
        state[indices] = config.step(z, n, weights, errors[class_ids] * values).T
    return state
