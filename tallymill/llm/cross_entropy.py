"""Score documents by their cross-entropy under a target model relative to a background model.

This is the cross-entropy difference of Moore and Lewis, "Intelligent selection of language model
training data", 2010. The background model is fitted on the whole corpus. Both are bigram models
with interpolated absolute discounting, sharing a vocabulary built from the target corpus.
Out-of-vocabulary words map to a single unknown token.

The vocabulary, unigram and backoff statistics, and bigrams grow with the input, so they remain
DataFrames. Only their most frequent rows are broadcast, which removes the hot keys from the joins
on the rest. Words are encoded as token ids first, as ids are far smaller than hashes in a shuffle.
Counting records which documents contain each rare bigram, so its loss needs no join back to them.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    log1p,
    make_valid_utf8,
    octet_length,
    struct,
)

from tallymill.errors import DataError
from tallymill.llm.buckets import (
    get_num_buckets,
    count_keys,
    partition_into_buckets,
    flatten_list_column,
)
from tallymill.llm.steps import stored_steps
from tallymill.llm.words import (
    to_list_array,
    lengths_to_offsets,
    map_slices,
    lookup_indices,
    hash_words,
    normalize_texts,
    iter_sliced_batches,
    split_into_slices,
    utf8_bytes,
)
from tallymill.operators.ranking import ranking_order, with_position
from tallymill.session import session_settings, get_conf_bytes
from tallymill.sources.tables import ensure_min_partitions
from tallymill.workspace import materialize, staged

BROADCAST_WORDS = 100_000
BROADCAST_BIGRAMS = 500_000
DISCOUNT = 0.75

_UNKNOWN, _START, _FIRST_WORD = 0, 1, 2
# A bigram is packed into 64 bits: the previous token in the high half, the current in the low half.
_TOKEN_BITS = 32
_PREV_TOKEN_EXPR = f"shiftrightunsigned(bigram, {_TOKEN_BITS})"
_TOKEN_EXPR = f"(bigram & {2**_TOKEN_BITS - 1})"
_MODELS = ("target", "background")
_COUNT_BATCH_SIZE = 4 << 20
_SUM_BATCH_SIZE = 16 << 20
# A bigram must occur at least this often in one slice of the corpus to be a broadcast candidate.
_MIN_REPEATS = 3
# Bigrams are counted and scored in passes, so that only one pass's shuffle files are on disk.
_NUM_PASSES = 2
# Losses are summed as integer millionths of a bit, so the result is independent of summation order.
_LOSS_SCALE = 1_000_000

# The target is often selected from the corpus by a join. A Bloom filter on the join keys, whose
# size Spark bounds, drops non-matching texts before that join's shuffle.
_BLOOM_FILTER_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
}
_COMPACT_STEP_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # Token ids are mostly small but rarely repeat in runs, so they need entropy coding.
    "spark.sql.parquet.compression.codec": "zstd",
}


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    *,
    broadcast_words: int = BROADCAST_WORDS,
    broadcast_bigrams: int = BROADCAST_BIGRAMS,
) -> DataFrame:
    """Score each document by the difference between its target and background cross-entropy.

    Returns ``doc_id``, ``n_tokens``, ``target_bits``, ``background_bits`` and ``difference``.
    Bits are per token, and a lower difference means closer to the target. Tokens are lowercase
    words without punctuation. The vocabulary is every word occurring at least twice in the target.
    Both corpora are counted in full; the two ``broadcast_`` settings affect only the query plan.

    A null or wordless text has no tokens and null scores. Duplicate rows are each counted and get
    the same score, null ids stay null, and other columns are ignored. With an empty target all
    differences are 0. Empty ``documents`` produce an empty result.
    """
    spark = documents.sparkSession
    text = make_valid_utf8("text").alias("text")
    head_end = _FIRST_WORD + broadcast_words
    with session_settings(spark, _COMPACT_STEP_SETTINGS), stored_steps(spark) as store:
        with ExitStack() as stack:
            with (
                session_settings(spark, _BLOOM_FILTER_SETTINGS),
                staged(target.select(text)) as target_texts,
            ):
                vocabulary, vocab_size = _build_vocabulary(
                    store(_count_repeated_words(target_texts))
                )
                head = _broadcast_lookup(vocabulary.filter(f"token < {head_end}"))
                target_tokens = stack.enter_context(
                    _tokenize(target_texts, vocabulary, head)
                )
            texts = documents.select("doc_id", text)
            corpus_tokens = stack.enter_context(_tokenize(texts, vocabulary, head))
            num_tokens = _count_tokens(
                target_tokens.select("tokens").union(corpus_tokens.select("tokens"))
            )
            candidates = store(_find_repeated_bigrams(corpus_tokens, num_tokens))
            common_bigrams = _broadcast_lookup(
                _select_top_bigrams(candidates, broadcast_bigrams).select("bigram")
            )
            counts_by_pass = [
                store(
                    _count_bigrams(
                        target_tokens,
                        corpus_tokens,
                        common_bigrams,
                        num_tokens,
                        pass_index,
                    )
                )
                for pass_index in range(_NUM_PASSES)
            ]
            counts = reduce(DataFrame.union, counts_by_pass)
            with session_settings(spark, _get_aggregation_scan_settings(spark)):
                marginals = store(_compute_marginals(counts, vocab_size))
            losses = _compute_losses(
                store(counts.filter("is_common").drop("serials")), marginals, head_end
            )
            common_totals = store(
                _compute_common_losses(
                    corpus_tokens, _broadcast_lookup(losses.select("bigram", *_MODELS))
                )
            )
        with session_settings(spark, _get_aggregation_scan_settings(spark)):
            rare_losses = [
                store(_compute_rare_losses(pass_counts, marginals, head_end))
                for pass_counts in counts_by_pass
            ]
        rare_totals = _sum_by_key(reduce(DataFrame.union, rare_losses), "serial")
        bits_exprs = (
            f"try_divide({model} + coalesce(rare_{model}, 0), n_tokens * {_LOSS_SCALE}) AS {model}_bits"
            for model in _MODELS
        )
        scores = common_totals.join(rare_totals, "serial", "left").selectExpr(
            "doc_id", "n_tokens", *bits_exprs
        )
        return materialize(
            scores.selectExpr("*", "target_bits - background_bits AS difference")
        )


def _count_repeated_words(target: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, _COUNT_BATCH_SIZE):
            word_hashes = hash_words(normalize_texts(batch["text"]))[1].view(np.int64)
            yield pa.record_batch(
                list(np.unique(word_hashes, return_counts=True)), ["word", "uses"]
            )

    partial_counts = ensure_min_partitions(target).mapInArrow(
        count_words, "word long, uses long"
    )
    return _sum_by_key(partial_counts, "word").filter("uses > 1")


def _build_vocabulary(word_counts: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``word`` to ``token`` mapping, numbered by descending frequency, and its size."""
    vocab_size = word_counts.count()
    if vocab_size + _FIRST_WORD > 2**_TOKEN_BITS:
        raise DataError(
            f"The target's {vocab_size} words cannot be numbered in {_TOKEN_BITS} bits."
        )
    ranked = with_position(word_counts, ranking_order("uses", "word"))
    return ranked.selectExpr("word", f"position + {_FIRST_WORD} AS token"), vocab_size


@contextmanager
def _tokenize(
    texts: DataFrame, vocabulary: DataFrame, head: Broadcast
) -> Iterator[DataFrame]:
    """Yield rows with a ``serial`` id and ``tokens`` instead of text, staged until the block exits.

    Words missing from the broadcast ``head`` of the vocabulary are first marked unknown, then
    resolved where possible by a join with the rest of the vocabulary.
    """

    def tokenize_slice(text_slice: pa.Array) -> pa.Array:
        head_words, (token_ids,) = head.value
        rows, word_hashes = hash_words(normalize_texts(text_slice))
        encoded = pa.array(word_hashes.view(np.int64)).dictionary_encode()
        indices = lookup_indices(head_words, encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]
        tokens = np.full(len(word_hashes), _UNKNOWN, np.uint32)
        tokens[indices >= 0] = token_ids[indices[indices >= 0]]
        unmatched = to_list_array(
            rows[indices < 0], word_hashes.view(np.int64)[indices < 0], len(text_slice)
        )
        fields = [_pack_tokens(rows, tokens, len(text_slice)), unmatched]
        return pa.StructArray.from_arrays(fields, ["tokens", "others"])

    @arrow_udf("tokens binary, others array<long>")
    def tokenize_udf(text: pa.Array) -> pa.Array:
        return map_slices(tokenize_slice, text)

    @arrow_udf("binary")
    def patch_tokens_udf(tokens: pa.Array, patches: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _patch_unknown_tokens(tokens[part], patches[part])
                for part in split_into_slices(tokens)
            ]
        )

    head_tokens = (
        ensure_min_partitions(texts)
        .withColumn("words", tokenize_udf("text"))
        .drop("text")
    )
    with_ids = head_tokens.selectExpr(
        "monotonically_increasing_id() AS serial", "*", "words.*"
    )
    tail = vocabulary.filter(f"token >= {_FIRST_WORD + len(head.value[0])}")
    with ExitStack() as stack:
        with staged(with_ids.drop("words")) as unpatched:
            patches = (
                unpatched.selectExpr("serial", "posexplode(others) AS (place, word)")
                .join(tail.hint("merge"), "word")
                .groupBy("serial")
                .agg(collect_list(struct("place", "token")).alias("mends"))
            )
            joined = unpatched.drop("others").join(
                patches.hint("merge"), "serial", "left"
            )
            patched = joined.withColumn(
                "tokens", patch_tokens_udf("tokens", "mends")
            ).drop("mends")
            tokenized = stack.enter_context(staged(patched))
        yield tokenized


def _patch_unknown_tokens(packed: pa.Array, patches: pa.Array) -> pa.Array:
    """Apply (``place``, ``token``) patches, where ``place`` indexes the row's unknown tokens."""
    rows, tokens = _unpack_tokens(packed)
    positions, token_ids = (field.to_numpy() for field in patches.flatten().flatten())
    unknown = np.flatnonzero(tokens == _UNKNOWN)
    tokens = tokens.copy()
    row_starts = np.searchsorted(rows[unknown], np.arange(len(packed)))
    tokens[
        unknown[
            row_starts.repeat(patches.value_lengths().fill_null(0).to_numpy())
            + positions
        ]
    ] = token_ids
    return _pack_tokens(rows, tokens, len(packed))


def _pack_tokens(rows: np.ndarray, tokens: np.ndarray, num_rows: int) -> pa.Array:
    """Pack each row's tokens into bytes, so that Spark transfers them as a single value."""
    offsets = pa.array(
        np.searchsorted(rows, np.arange(num_rows + 1)) * tokens.itemsize, pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), num_rows, [*offsets.buffers(), pa.py_buffer(tokens)]
    )


def _unpack_tokens(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(packed)
    tokens = data.view(np.uint32)
    return np.arange(len(packed)).repeat(np.diff(offsets) // tokens.itemsize), tokens


def _extract_bigrams(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and packed 64-bit bigram for each token."""
    rows, tokens = _unpack_tokens(packed)
    prev_tokens = np.where(np.diff(rows, prepend=-1) > 0, _START, np.roll(tokens, 1))
    return rows, prev_tokens.astype(np.int64) << _TOKEN_BITS | tokens


def _count_tokens(texts: DataFrame) -> int:
    (num_bytes,) = texts.agg(F.sum(octet_length("tokens"))).first()
    return (num_bytes or 0) * 8 // _TOKEN_BITS


def _find_repeated_bigrams(corpus_tokens: DataFrame, num_tokens: int) -> DataFrame:
    """Return bigrams repeated within a corpus slice, with a lower bound on their ``background``.

    This is only used to select broadcast candidates. It undercounts by at most `_MIN_REPEATS` - 1
    occurrences per slice, so no hot bigram is missed.
    """

    def iter_repeated_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for packed in (batch["tokens"] for batch in batches):
            for part in split_into_slices(packed, _COUNT_BATCH_SIZE):
                distinct, occurrences = np.unique(
                    _extract_bigrams(packed[part])[1], return_counts=True
                )
                yield distinct.repeat(
                    np.where(occurrences >= _MIN_REPEATS, occurrences, 0)
                )

    num_buckets = get_num_buckets(
        corpus_tokens.sparkSession, num_tokens // _MIN_REPEATS
    )
    counts = count_keys(
        {"background": corpus_tokens.select("tokens")},
        iter_repeated_bigrams,
        num_buckets,
    )
    return counts.selectExpr("key AS bigram", "background")


def _count_bigrams(
    target_tokens: DataFrame,
    corpus_tokens: DataFrame,
    common_bigrams: Broadcast,
    num_tokens: int,
    pass_index: int,
) -> DataFrame:
    """Return each ``bigram`` in a pass with its exact count per model and an ``is_common`` flag.

    Rare bigrams also list the ``serials`` of the corpus texts containing them, one per occurrence.
    """
    num_buckets = get_num_buckets(corpus_tokens.sparkSession, num_tokens // _NUM_PASSES)

    def count_target(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bigrams in _iter_bigrams_in_pass(batches, pass_index):
            distinct, counts = np.unique(bigrams, return_counts=True)
            yield partition_into_buckets(
                num_buckets, distinct, target=counts.astype(np.int32)
            )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        bigrams, inverse = np.unique(
            flatten_list_column(bucket, "key"), return_inverse=True
        )
        lengths = pc.list_value_length(bucket["key"]).to_numpy()

        def get_bigram_indices(column: str) -> np.ndarray:
            return inverse[bucket[column].is_valid().to_numpy().repeat(lengths)]

        target_counts, common_counts = (
            np.bincount(
                get_bigram_indices(model),
                flatten_list_column(bucket, model),
                len(bigrams),
            ).astype(np.int64)
            for model in _MODELS
        )
        rare_indices = get_bigram_indices("serial")
        rare_counts = np.bincount(rare_indices, minlength=len(bigrams))
        serials = flatten_list_column(bucket, "serial")[np.argsort(rare_indices)]
        return pa.table(
            {
                "bigram": bigrams,
                "target": target_counts,
                "background": common_counts + rare_counts,
                "is_common": common_counts > 0,
                "serials": pa.ListArray.from_arrays(
                    lengths_to_offsets(rare_counts), serials
                ),
            }
        )

    target_schema = "bucket long, key array<long>, target array<int>"
    target_buckets = target_tokens.mapInArrow(count_target, target_schema)
    corpus_buckets = _bucket_rare_bigrams(
        corpus_tokens, common_bigrams, num_buckets, pass_index
    )
    combined = target_buckets.unionByName(corpus_buckets, allowMissingColumns=True)
    schema = "bigram long, target long, background long, is_common boolean, serials array<long>"
    return combined.groupBy("bucket").applyInArrow(aggregate_bucket, schema)


def _bucket_rare_bigrams(
    corpus_tokens: DataFrame,
    common_bigrams: Broadcast,
    num_buckets: int,
    pass_index: int,
) -> DataFrame:
    """Bucket each rare bigram occurrence with its ``serial``, and pre-aggregate common bigrams."""

    def bucket_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_keys = pa.array(common_bigrams.value[0])
        for serials, bigrams in _iter_bigrams_in_pass(batches, pass_index):
            is_common = np.asarray(pc.is_in(bigrams, common_keys))
            rare_batch = partition_into_buckets(
                num_buckets, bigrams[~is_common], serial=serials[~is_common]
            )
            yield rare_batch.append_column(
                "background", pa.nulls(len(rare_batch), pa.list_(pa.int32()))
            )
            distinct, counts = np.unique(bigrams[is_common], return_counts=True)
            common_batch = partition_into_buckets(
                num_buckets, distinct, background=counts.astype(np.int32)
            )
            yield common_batch.add_column(
                2, "serial", pa.nulls(len(common_batch), pa.list_(pa.int64()))
            )

    schema = "bucket long, key array<long>, serial array<long>, background array<int>"
    return corpus_tokens.select("serial", "tokens").mapInArrow(bucket_bigrams, schema)


def _iter_bigrams_in_pass(
    batches: Iterator[pa.RecordBatch], pass_index: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per slice, the text serial and bigram of each occurrence assigned to this pass."""
    for batch in batches:
        for part in split_into_slices(batch["tokens"], _COUNT_BATCH_SIZE):
            rows, bigrams = _extract_bigrams(batch["tokens"][part])
            selected = np.flatnonzero(bigrams % _NUM_PASSES == pass_index)
            yield batch["serial"][part].to_numpy()[rows[selected]], bigrams[selected]


def _get_aggregation_scan_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for scans whose tasks hold and emit a partial sum per token or text.

    Partition size is capped to bound task memory, and small files are packed together to keep the
    shuffle small.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    partition_bytes = min(get_conf_bytes(spark, conf_key), _SUM_BATCH_SIZE)
    return {conf_key: str(partition_bytes), "spark.sql.files.openCostInBytes": "64k"}


def _sum_by_key(df: DataFrame, key: str) -> DataFrame:
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in df.columns if name != key
    )
    return df.groupBy(key).agg(*sums)


def _compute_marginals(counts: DataFrame, vocab_size: int) -> DataFrame:
    """Compute unigram probability, context count and distinct successors per token and model."""
    totals = counts.agg(*(F.sum(model).alias(model) for model in _MODELS)).first()
    unigram_counts = counts.selectExpr(f"{_TOKEN_EXPR} AS token", *_MODELS)
    context_counts = counts.selectExpr(
        f"{_PREV_TOKEN_EXPR} AS token",
        *(f"{model} AS {model}_followed" for model in _MODELS),
        *(f"bigint({model} > 0) AS {model}_followers" for model in _MODELS),
    )
    sums = _sum_by_key(
        unigram_counts.unionByName(context_counts, allowMissingColumns=True), "token"
    )
    unigram_probs = {
        f"{m}_unigram": (col(m) + 1) / ((totals[m] or 0) + vocab_size + 1)
        for m in _MODELS
    }
    return sums.withColumns(unigram_probs).drop(*_MODELS)


def _select_top_bigrams(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` most frequent bigrams, using a histogram cutoff to avoid a sort."""
    count_bin = floor(8 * log1p("background"))
    min_bin = math.inf
    running_total = 0
    for bin_index, num_bigrams in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        running_total += num_bigrams
        min_bin = bin_index if running_total <= limit else min_bin
    return counts.filter(count_bin >= min_bin)


def _compute_losses(
    counts: DataFrame, marginals: DataFrame, head_end: int
) -> DataFrame:
    """Replace each model's count with its loss. Tokens >= ``head_end`` use a shuffle join."""

    def join_marginals(
        bigrams: DataFrame, token_expr: str, *stat_names: str
    ) -> DataFrame:
        stats = marginals.select(
            "token", *(f"{m}_{name}" for m in _MODELS for name in stat_names)
        )
        keyed = bigrams.withColumn("token", expr(token_expr))
        in_head = col("token") < head_end
        head = keyed.filter(in_head).join(broadcast(stats.filter(in_head)), "token")
        tail = keyed.filter(~in_head).join(
            stats.filter(~in_head).hint("merge"), "token"
        )
        return head.union(tail).drop("token")

    def build_loss_expr(model: str) -> str:
        backoff = f"{DISCOUNT}D * {model}_followers * {model}_unigram"
        bigram_prob = f"try_divide(greatest({model} - {DISCOUNT}D, 0) + {backoff}, {model}_followed)"
        return f"int(rint(-log2(coalesce({bigram_prob}, {model}_unigram)) * {_LOSS_SCALE})) AS {model}"

    with_marginals = join_marginals(
        join_marginals(counts, _PREV_TOKEN_EXPR, "followed", "followers"),
        _TOKEN_EXPR,
        "unigram",
    )
    return with_marginals.selectExpr(
        *counts.drop(*_MODELS).columns, *map(build_loss_expr, _MODELS)
    )


def _compute_common_losses(
    corpus_tokens: DataFrame, loss_lookup: Broadcast
) -> DataFrame:
    """Compute each text's token count and its total loss per model on common bigrams."""

    def score_slice(packed_slice: pa.Array) -> pa.Array:
        common_keys, losses = loss_lookup.value
        rows, bigrams = _extract_bigrams(packed_slice)
        distinct, inverse = np.unique(bigrams, return_inverse=True)
        indices = lookup_indices(common_keys, distinct)[inverse]
        is_common = indices >= 0
        lengths = np.bincount(rows, minlength=len(packed_slice))
        matched_losses = losses.take(indices[is_common], axis=1)
        sums = [
            np.bincount(rows[is_common], model_losses, len(packed_slice)).astype(
                np.int64
            )
            for model_losses in matched_losses
        ]
        return pa.StructArray.from_arrays([lengths, *sums], ["n_tokens", *_MODELS])

    @arrow_udf("n_tokens long, target long, background long")
    def common_losses_udf(packed: pa.Array) -> pa.Array:
        return map_slices(score_slice, packed)

    scored = corpus_tokens.select(
        "serial", "doc_id", common_losses_udf("tokens").alias("losses")
    )
    return scored.select("serial", "doc_id", "losses.*")


def _compute_rare_losses(
    counts: DataFrame, marginals: DataFrame, head_end: int
) -> DataFrame:
    """Sum each model's loss per ``serial`` over the rare bigrams in ``counts``."""
    losses = _compute_losses(
        counts.filter("background > 0 AND NOT is_common"), marginals, head_end
    )
    loss_exprs = (f"{model} AS rare_{model}" for model in _MODELS)
    return _sum_by_key(
        losses.selectExpr("explode(serials) AS serial", *loss_exprs), "serial"
    )


def _broadcast_lookup(lookup_df: DataFrame) -> Broadcast:
    """Broadcast a small DataFrame as (keys, values) arrays, keyed and sorted by its first column."""
    columns = lookup_df.toArrow().sort_by(lookup_df.columns[0]).columns
    table = np.stack([column.to_numpy() for column in columns])
    return lookup_df.sparkSession.sparkContext.broadcast((table[0], table[1:]))
