"""Small NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges of items whose sizes add up to ``limit`` at most; a larger item stands alone."""
    totals = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(totals, totals[start] + limit, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of anything but ASCII white space in all texts, in order, and the index of each run's text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    filled = pc.not_equal(pc.binary_length(words), 0)
    return words.filter(filled), pc.list_parent_indices(parts).filter(filled).to_numpy()


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value and wherever a value differs from the one before."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def run_start_indices(starts: np.ndarray) -> np.ndarray:
    """For each place, the place where its run starts."""
    return np.maximum.accumulate(np.arange(len(starts)) * starts)


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative 64-bit keys in stable order, and the index that each came from."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # NumPy sorts plain numbers several times faster than it sorts indexes by them.
    order = np.arange(len(keys), dtype=np.uint64)
    tagged = keys.view(np.uint64) << index_bits
    tagged |= order
    tagged.sort()
    np.bitwise_and(tagged, (1 << index_bits) - 1, out=order)
    tagged >>= index_bits
    return tagged.view(np.int64), order.view(np.int64)


def rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of non-negative 64-bit keys in order, and each key's index among them."""
    keys, order = sort_keys(keys)
    starts = run_start_mask(keys)
    distinct = keys.compress(starts)
    ranks = np.empty_like(order)
    keys[:], keys[:1] = starts, 0
    ranks[order] = np.cumsum(keys, out=keys)
    return distinct, ranks


def rank_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct pairs of indexes below 2 ** 31 in order: each pair's number, and each number's first pair."""
    keys, order = sort_keys(
        first.astype(np.int64, copy=False) * (int(second.max(initial=0)) + 1) + second
    )
    starts = run_start_mask(keys)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(starts) - 1
    return ranks, order.compress(starts)
