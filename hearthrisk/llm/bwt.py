"""Build Burrows-Wheeler transforms (BWTs) of byte string collections and merge them without re-sorting suffixes.

A BWT has one row per suffix, in sorted order, and stores the symbol preceding that suffix: the byte value plus 1,
or 0 at the start of a string. Each string has its own terminator, so row i is the end of string i and
common prefixes never cross string boundaries.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from hearthrisk.llm.arrays import run_start_indices, run_start_mask, sort_keys

SYMBOL = np.dtype("<u2")
TERMINATOR = 0


def transform(strings: Sequence[bytes]) -> np.ndarray:
    """Compute the BWT of one shard. Suffixes are sorted by a prefix packed into one integer, then by prefix doubling."""
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(SYMBOL) + 1
    end_positions = np.cumsum([len(string) + 1 for string in strings]) - 1
    symbols[end_positions] = TERMINATOR
    codes, bits = _dense_codes(symbols)
    depth = (63 - len(symbols).bit_length()) // bits
    shifted_codes = codes.astype(np.int64) << bits * (depth - 1)
    keys = np.zeros(len(symbols), np.int64)
    for _ in range(depth):
        keys[:-1] = shifted_codes[:-1] | keys[1:] >> bits
        keys[end_positions] = 0
    keys, tied_suffixes = sort_keys(keys)
    start_mask = run_start_mask(keys) | (keys & (1 << bits) - 1 == TERMINATOR)
    ranks = np.empty(len(symbols), np.int64)
    ranks[tied_suffixes] = run_start_indices(start_mask)
    while len(tied_suffixes := tied_suffixes.compress(_non_singleton_mask(start_mask))):
        blocks = ranks[tied_suffixes]
        keys, order = sort_keys(blocks * len(symbols) + ranks[tied_suffixes + depth])
        tied_suffixes = tied_suffixes[order]
        start_mask = run_start_mask(keys)
        ranks[tied_suffixes] = (
            blocks
            + run_start_indices(start_mask)
            - run_start_indices(run_start_mask(blocks))
        )
        depth *= 2
    bwt = np.empty_like(symbols)
    bwt[ranks] = np.roll(symbols, 1)
    return bwt


class ShardedBwt:
    """The BWTs of several shards, with rows and strings numbered consecutively across shards.

    ``strings`` and ``lengths`` hold each row's string id and suffix length.
    """

    def __init__(self, transforms: Sequence[np.ndarray]):
        self.symbols = np.concatenate(transforms)
        self._codes, self._bits = _dense_codes(self.symbols)
        # Last-to-first (LF) mapping: the row, in the same shard, of the suffix that starts one symbol earlier.
        self._extended = np.empty(len(self.symbols), np.int64)
        terminator_rows = []
        for start, stop in pairwise(np.cumsum([0, *map(len, transforms)])):
            self._extended[start:stop][
                np.argsort(self._codes[start:stop], kind="stable")
            ] = np.arange(start, stop)
            terminator_rows.append(
                np.arange(start, stop - np.count_nonzero(self._codes[start:stop]))
            )
        self._head_length = 63 // self._bits
        self.strings, self.lengths, self._heads = self._walk_back(
            np.concatenate(terminator_rows)
        )

    def merge(self, max_lcp: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the interleave, sorted by at least ``max_lcp`` symbols, and its capped longest common prefix (LCP) array.

        Uses the refinement of Holt and McMillan (2014). If the interleave orders the rows by h symbols, a stable
        pass over the BWTs in that order gives the order by h + 1, and a boundary that first appears in that
        pass separates rows with an LCP of exactly h (Egidi and Manzini, 2017). Only a block that was split in one
        pass can split another in the next, so each pass processes only the rows that changed block in the previous one.
        """
        interleave, lcp = self._first_interleave()
        blocks = _InterleaveBlocks(interleave, lcp < self._head_length - 1)
        tied_positions = np.flatnonzero(
            _non_singleton_mask(lcp < self._head_length - 1)
        )
        rows = interleave[tied_positions]
        group_ids = np.cumsum(lcp[tied_positions] < self._head_length)
        lcp[lcp == self._head_length] = max_lcp
        for depth in range(self._head_length - 1, max_lcp):
            if not len(rows):
                break
            rows, group_ids, boundaries = blocks.split(rows, group_ids)
            lcp[boundaries] = depth
            prev_codes = self._codes[rows]
            order = prev_codes.argsort(kind="stable")[
                len(prev_codes) - np.count_nonzero(prev_codes) :
            ]
            rows = self._extended[rows[order]]
            group_ids = group_ids[order]
        return blocks.interleave(), np.minimum(lcp, max_lcp)

    def repeated_suffixes(
        self, string_counts: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the string id and length of each suffix whose first ``min_length`` bytes occur at least twice.

        These suffixes form intervals of the merged rows. Each string is weighted by its entry in ``string_counts``.
        """
        interleave, lcp = self.merge(min_length)
        candidates = np.flatnonzero((self.lengths >= min_length)[interleave])
        rows = interleave[candidates]
        intervals = np.cumsum(lcp[candidates] < min_length)
        repeated_rows = rows[
            np.bincount(intervals, string_counts[self.strings[rows]])[intervals] > 1
        ]
        return self.strings[repeated_rows], self.lengths[repeated_rows]

    def _walk_back(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse all strings backwards to get each row's string id, suffix length and head (integer-packed prefix)."""
        (row_string_ids, row_lengths), row_heads = np.empty(
            (2, len(self.symbols)), np.int32
        ), np.empty_like(self._extended)
        string_ids = np.arange(len(rows), dtype=np.int32)
        heads = np.zeros(len(rows), np.int64)
        length = 0
        head_shift = np.int64(self._bits * (self._head_length - 1))
        while len(rows):
            row_string_ids[rows], row_lengths[rows], row_heads[rows] = (
                string_ids,
                length,
                heads,
            )
            prev_codes = self._codes[rows]
            rows = self._extended[rows]
            heads = prev_codes << head_shift | heads >> self._bits
            length = length + 1
            if len(active := prev_codes.nonzero()[0]) < len(rows):
                rows = rows[active]
                string_ids = string_ids[active]
                heads = heads[active]
        return row_string_ids, row_lengths, row_heads

    def _first_interleave(self) -> tuple[np.ndarray, np.ndarray]:
        """Seed the interleave and LCP array by merging the shards' sorted heads, skipping passes that move most rows."""
        interleave = np.argsort(self._heads, kind="stable")
        heads = self._heads[interleave]
        diff_bits = heads ^ np.roll(heads, 1)
        lcp = np.zeros(len(heads), np.int8)
        for position in range(self._head_length):
            lcp += diff_bits < 1 << self._bits * position
        return interleave, np.minimum(lcp, self.lengths[interleave])


class _InterleaveBlocks:
    """A partition of the interleave into blocks of rows that are still tied, each with a start offset and a size."""

    def __init__(self, interleave: np.ndarray, start_mask: np.ndarray):
        block_starts = np.flatnonzero(start_mask)
        self._block_of, self._first, self._size = np.empty(
            (3, len(interleave)), np.int64
        )
        self._count = len(block_starts)
        self._block_of[interleave] = np.cumsum(start_mask) - 1
        self._first[: self._count], self._size[: self._count] = (
            block_starts,
            _run_lengths(block_starts, len(interleave)),
        )

    def split(
        self, rows: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split sorted rows into one new block per group; return the moved rows, their new group ids and the boundaries.

        Groups with odd ids go after the block's remaining rows, and the others before them. If no rows would remain, the
        largest group stays in place, so many similar strings are not moved again each time one splits off (Hopcroft, 1971).
        """
        blocks = self._block_of[rows]
        (starts,) = (run_start_mask(group_ids) | run_start_mask(blocks)).nonzero()
        blocks = blocks[starts]
        is_after = group_ids[starts] & 1
        sizes = _run_lengths(starts, len(rows))
        indices = np.arange(len(starts))
        (first_groups,) = run_start_mask(blocks).nonzero()
        group_counts = _run_lengths(first_groups, len(starts))

        def reduce_by_block(aggregate: np.ufunc, values: np.ndarray) -> np.ndarray:
            return aggregate.reduceat(values, first_groups).repeat(group_counts)

        remaining = self._size[blocks] - reduce_by_block(np.add, sizes)
        offsets = (
            self._first[blocks]
            + starts
            - starts[first_groups].repeat(group_counts)
            + is_after * remaining
        )
        largest_index = reduce_by_block(np.maximum, sizes << 32 | indices) & 0xFFFFFFFF
        is_after = np.where(remaining, is_after, indices > largest_index)
        move_mask = (remaining > 0) | (indices != largest_index)
        rows, (moved,) = rows.compress(move_mask.repeat(sizes)), move_mask.nonzero()
        blocks = blocks[moved]
        is_after = is_after[moved]
        sizes = sizes[moved]
        offsets = offsets[moved]

        front_sizes = sizes * (1 - is_after)
        new_blocks = np.arange(self._count, self._count + len(moved))
        np.add.at(self._first, blocks, front_sizes)
        np.subtract.at(self._size, blocks, sizes)
        self._first[new_blocks], self._size[new_blocks], self._block_of[rows] = (
            offsets,
            sizes,
            new_blocks.repeat(sizes),
        )
        self._count += len(moved)
        return rows, (new_blocks << 1 | is_after).repeat(sizes), offsets + front_sizes

    def interleave(self) -> np.ndarray:
        """Return the rows sorted by block offset, preserving the order within each shard."""
        return sort_keys(self._first[self._block_of])[1]


def _run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    return np.concatenate([starts[1:], [end]]) - starts


def _dense_codes(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Map symbols to dense, order-preserving codes, returning the codes and their bit width."""
    codes = np.cumsum(np.bincount(symbols) > 0) - 1
    return codes.astype(np.min_scalar_type(codes[-1])).take(symbols), max(
        int(codes[-1]).bit_length(), 1
    )


def _non_singleton_mask(start_mask: np.ndarray) -> np.ndarray:
    return ~(start_mask & np.append(start_mask[1:], True))
