"""Array representation of n-gram sets, with compact serialization for shuffles and storage.

An n-gram set is an integer array with one column per n-gram. Row 0 holds the last word and row k the word k positions
before it, so ``grams[1:]`` are the histories and ``grams[:-1]`` the backoff n-grams. Columns are distinct
and sorted by row 0, then row 1, and so on.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

from hearthrisk.llm.arrays import rank_keys, run_start_indices, run_start_mask

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_ngrams(
    tokens: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``order``, yield the n-gram set and the column index of the n-gram starting at each position."""
    grams, inverse = deduplicate_ngrams(tokens[None])
    yield grams, inverse
    for n in range(1, order):
        grams, inverse = _prepend_words(grams, inverse[1:], tokens[:-n])
        yield grams, inverse


def deduplicate_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the inverse indices mapping each input n-gram to its column."""
    last_words, inverse = rank_keys(grams[0])
    distinct = last_words[None]
    for words in grams[1:]:
        distinct, inverse = _prepend_words(distinct, inverse, words)
    return distinct, inverse


def lower_order_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate ``grams[:-1]`` like :func:`deduplicate_ngrams`, assuming ``grams`` is an already sorted set."""
    is_run_start = np.logical_or.reduce([run_start_mask(words) for words in grams[:-1]])
    return grams[:-1].compress(is_run_start, axis=1), np.cumsum(is_run_start) - 1


def find_ngram_indices(grams: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the column index of each query n-gram in the set ``grams``, or -1 if it is missing.

    Words are packed into one integer key. If the next word would overflow it, the prefix is replaced by the index of
    the first column with that prefix. A missing prefix produces a negative key, which never matches.
    """
    base = int(max(grams.max(initial=0), queries.max(initial=0))) + 1
    keys = grams[0]
    query_keys = queries[0]
    bound = base
    for words, query_words in zip(grams[1:], queries[1:]):
        if bound * base >= 1 << 63:
            keys, query_keys, bound = (
                run_start_indices(run_start_mask(keys)),
                _find_first_indices(query_keys, keys),
                len(keys),
            )
        keys = keys * base + words
        query_keys = query_keys * base + query_words
        bound = bound * base
    return _find_first_indices(query_keys, keys)


def partition_by_shard(
    grams: np.ndarray, shards: int, width: int
) -> dict[int, np.ndarray]:
    """Map each range of ``width`` shards to its column indices, in order.

    Hashing whole n-grams prevents frequent words from skewing a shard.
    """
    hashes = np.zeros(grams.shape[1], np.uint64)
    for words in grams:
        hashes += words.view(np.uint64)
        hashes *= _HASH_MULTIPLIER
    range_ids = ((hashes >> 32) * shards >> 32).view(np.int64) // width
    min_range_id = range_ids.min(initial=shards)
    range_ids -= min_range_id
    sizes = np.bincount(range_ids)
    indices = np.argsort(
        range_ids.astype(np.min_scalar_type(len(sizes))), kind="stable"
    )
    non_empty = np.flatnonzero(sizes)
    return dict(
        zip(
            (min_range_id + non_empty).tolist(),
            np.split(indices, np.cumsum(sizes[non_empty])),
        )
    )


def pack_rows(rows: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length rows of 64-bit numbers.

    Byte planes are compressed separately because each has its own distribution. Doubles are not split (marked by
    width 0), since their individual bytes look random even when the values repeat.
    """
    widths = [_byte_width(row) for row in rows]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(width or 8 for width in widths) * len(rows[0])
    )
    chunks = [bytes([len(widths), *widths])]
    for row, width in zip(rows, widths):
        data = np.ascontiguousarray(row).view(np.uint8)
        for plane in [data[position::8].copy() for position in range(width)] or [data]:
            chunks += [
                compressor.compress(plane),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack_rows(data: bytes) -> np.ndarray:
    """Decompress :func:`pack_rows` output to int64 rows. Callers must view rows of doubles as float64."""
    widths = data[1 : 1 + data[0]]
    remaining = np.frombuffer(zstandard.decompress(data[1 + data[0] :]), np.uint8)
    row_length = len(remaining) // sum(width or 8 for width in widths)
    rows = np.zeros((len(widths), row_length), "<i8")
    for row, width in zip(rows.view(np.uint8), widths):
        for plane in [row[position::8] for position in range(width)] or [row]:
            plane[:], remaining = remaining[: len(plane)], remaining[len(plane) :]
    return rows


def pack_ngrams(grams: np.ndarray) -> bytes:
    """Compress an n-gram set, delta-encoding row 0 because it is sorted and its deltas are small."""
    deltas = grams[0].copy()
    deltas[1:] -= grams[0][:-1]
    return pack_rows([deltas, *grams[1:]])


def unpack_ngrams(data: bytes) -> np.ndarray:
    grams = unpack_rows(data)
    np.cumsum(grams[0], out=grams[0])
    return grams


def _byte_width(row: np.ndarray) -> int:
    max_value = int(np.ascontiguousarray(row).view("<u8").max(initial=0))
    return 0 if max_value >> 56 else max(max_value.bit_length() + 7, 8) // 8


def _prepend_words(
    grams: np.ndarray, indices: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``words[i]`` to n-gram ``indices[i]`` of ``grams`` and deduplicate like :func:`deduplicate_ngrams`."""
    word_bits = int(words.max(initial=0)).bit_length()
    keys, indices = rank_keys(indices << word_bits | words)
    extended = np.empty((len(grams) + 1, len(keys)), np.int64)
    grams.take(keys >> word_bits, axis=1, out=extended[:-1], mode="clip")
    np.bitwise_and(keys, (1 << word_bits) - 1, out=extended[-1])
    return extended, indices


def _find_first_indices(queries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the first index of each query in the sorted ``keys``, or -1 if it is missing.

    Queries are sorted first because the improved CPU cache locality outweighs the cost of the sort.
    """
    indices, (order,) = np.full(len(queries), -1), (queries >= 0).nonzero()
    order = order[np.argsort(queries[order])]
    queries = queries[order]
    if len(keys):
        candidates = np.searchsorted(keys, queries)
        indices[order] = np.where(
            keys.take(candidates, mode="clip") == queries, candidates, -1
        )
    return indices
