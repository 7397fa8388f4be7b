"""Sets of word shingles and their SetSketches.

See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Each register stores
the minimum of one exponentially distributed hash per element, quantized on a log scale and clipped
to 16 bits. The probability that two sets match in a register approximates their Jaccard similarity.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from anaquel.llm.arrays import GOLDEN_GAMMA, mix64
from anaquel.llm.texts import Words, utf8_bytes

REGISTER_TYPE = np.dtype("<u2")
# Logarithm base and exponential rate, as given in the paper for 16-bit registers.
BASE, RATE = 1.001, 20.0
_MAX_DRAWS = 64
# The likelihood is evaluated at these fractions of the maximum similarity the set sizes allow.
_LIKELIHOOD_GRID = (np.arange(50) + 0.5) / 50


def build_shingle_sets(texts: pa.LargeStringArray, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles, lowercasing A-Z.

    A text with fewer words produces a single shingle, and a text without words produces none.
    """
    data, offsets = utf8_bytes(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    words = Words.of(data + is_upper * np.uint8(ord("a") - ord("A")), offsets)
    shingles, sets = words.shingles(size), []
    for start, end in pairwise(words.offsets.tolist()):
        hashes = np.sort(shingles[start : min(max(end - size + 1, start + 1), end)])
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def build_sketches(sets: list[np.ndarray], num_registers: int) -> np.ndarray:
    """Build one row of registers per set of 64-bit hashes; an empty set produces all zeros.

    Each element seeds an increasing sequence of exponentially spaced points, each assigned to a
    random register. An element stops early once its points are too large to lower any minimum, so
    a large set needs about one point per element rather than one per element and register.
    """
    minima = np.full((len(sets), num_registers), np.inf)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    last_points = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draws = np.arange(
            num_draws, num_draws + min(max(num_draws, 1), _MAX_DRAWS), dtype=np.uint64
        )
        bits = mix64(elements + (draws[:, None] + 1) * GOLDEN_GAMMA).view(np.int64)
        gaps = -np.log(((bits >> 24) + (2.0**39 + 0.5)) / 2.0**40)
        points = last_points + (gaps.cumsum(axis=0) if len(draws) > 1 else gaps)
        register_indices = set_ids * num_registers + (
            (bits & 0xFFFFFF) * num_registers >> 24
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_draws += len(draws)
    levels = np.floor(1 - np.log(minima / (RATE * num_registers)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their sets' union."""
    return np.maximum(left, right)


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of each sketch pair, given the set sizes.

    The joint likelihood also accounts for which side of an unequal register is greater, so it is
    more accurate than the fraction of equal registers.
    """
    left_share = (left_sizes / (left_sizes + right_sizes))[:, None]
    right_share = 1 - left_share
    similarity = _LIKELIHOOD_GRID * np.minimum(
        left_share / right_share, right_share / left_share
    )

    def prob_greater(share: np.ndarray, other_share: np.ndarray) -> np.ndarray:
        return -np.log1p(
            (share - other_share * similarity) * (1 - BASE) / BASE
        ) / np.log(BASE)

    p_greater = prob_greater(left_share, right_share)
    p_less = prob_greater(right_share, left_share)
    log_likelihood = (
        (left > right).sum(axis=1, keepdims=True) * np.log(p_greater)
        + (left < right).sum(axis=1, keepdims=True) * np.log(p_less)
        + (left == right).sum(axis=1, keepdims=True) * np.log(1 - p_greater - p_less)
    )
    return similarity[np.arange(len(similarity)), log_likelihood.argmax(axis=1)]
