"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each set element seeds an ascending sequence of exponentially spaced points, and each point is
assigned to a random register. A register stores only the truncated logarithm of its minimum point.
The sketch of a union is therefore the element-wise maximum of the sketches, and two sets match in a
register with a probability of at least their Jaccard similarity, independently across registers.
"""

import numpy as np

from tallymill.llm.words import GOLDEN_GAMMA, mix64

REGISTER = np.dtype("<u2")

# The paper's base and rate for two-byte registers.
_BASE = 1.001
_RATE = 20.0
_SEARCH_STEPS = 20


def sketch_sets(
    rows: np.ndarray, elements: np.ndarray, row_count: int, width: int
) -> np.ndarray:
    """Sketch each row's set of hashed elements into ``width`` registers. Empty sets yield zeros."""
    minima = np.full((row_count, width), np.inf)
    last_points = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        counters = np.arange(
            num_draws + 1, num_draws + num_draws // 2 + 2, dtype=np.uint64
        )
        bits = mix64(elements + counters[:, None] * GOLDEN_GAMMA)
        spacings = -np.log(((bits >> 24) + 0.5) / 2**40) / (_RATE * width)
        points = last_points + spacings.cumsum(axis=0)
        registers = ((bits & 0xFFFFFF) * width >> 24).astype(np.int64)
        np.minimum.at(
            minima.ravel(), (rows * width + registers).ravel(), points.ravel()
        )
        # Points only increase, so an element past its set's largest minimum can be pruned.
        is_active = points[-1] < minima.max(axis=1)[rows]
        rows = rows[is_active]
        elements = elements[is_active]
        last_points = points[-1][is_active]
        num_draws += len(counters)
    levels = np.floor(1 - np.log(minima) / np.log(_BASE))
    return levels.clip(0, np.iinfo(REGISTER).max).astype(REGISTER)


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity for each pair of sketches.

    The sets must be non-empty. The likelihood combines the set sizes with the counts of greater,
    smaller and equal registers, which is more informative than the equal count alone. It is
    concave, so a ternary search finds its maximum.
    """
    num_greater = (left > right).sum(axis=1)
    num_smaller = (left < right).sum(axis=1)
    counts = np.stack(
        [num_greater, num_smaller, left.shape[1] - num_greater - num_smaller]
    )
    relative_sizes = np.stack([left_size, right_size]) / (left_size + right_size)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        exclusive_fractions = relative_sizes - relative_sizes[::-1] * similarity
        p_mismatch = -np.log1p(-exclusive_fractions * (_BASE - 1) / _BASE) / np.log(
            _BASE
        )
        return (
            counts * np.log(np.vstack([p_mismatch, 1 - p_mismatch.sum(axis=0)]))
        ).sum(axis=0)

    low = np.zeros(len(left))
    high = relative_sizes.min(axis=0) / relative_sizes.max(axis=0)
    for _ in range(_SEARCH_STEPS):
        third = (high - low) / 3
        is_rising = log_likelihood(low + third) < log_likelihood(high - third)
        low = np.where(is_rising, low + third, low)
        high = np.where(is_rising, high, high - third)
    return (low + high) / 2
