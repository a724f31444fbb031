"""Split text into overlapping segments so that identical windows can be co-located.

A window's anchor is its minimizer: the smallest hash of its fixed-length substrings (Roberts et al., 2004).
Identical windows share an anchor regardless of position, and adjacent windows usually do too. A segment is a run
of consecutive windows with the same anchor, so every window belongs to exactly one segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hearthrisk.llm.arrays import run_start_mask

_WINDOW_BATCH_SIZE = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


class Segment(NamedTuple):
    """``recurs`` is true if the anchor occurs more than once in the segment, e.g. when two windows are identical."""

    start: int
    length: int
    anchor: int
    recurs: bool


class Segmenter:
    """Splits text using ``window``-byte windows and ``anchor_bytes``-byte anchors. A segment's windows all overlap."""

    def __init__(self, window: int, anchor_bytes: int):
        self._window = window
        self._anchor_bytes = anchor_bytes
        self._choices = window - anchor_bytes + 1
        self._powers, self._inverse_powers = (
            np.full(_WINDOW_BATCH_SIZE + window, base, np.uint64)
            .cumprod()
            .view(np.int64)
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )

    def __call__(self, text: bytes) -> Iterator[Segment]:
        data = np.frombuffer(text, np.uint8)
        for offset in range(0, len(text) - self._window + 1, _WINDOW_BATCH_SIZE):
            hashes = self._rolling_hashes(
                data[offset : offset + _WINDOW_BATCH_SIZE + self._window - 1]
            )
            anchors = sliding_minimum(hashes, self._choices)
            run_starts = np.flatnonzero(run_start_mask(anchors)).tolist()
            for run_start, run_end, anchor in zip(
                run_starts,
                [*run_starts[1:], len(anchors)],
                anchors[run_starts].tolist(),
            ):
                for first in range(run_start, run_end, self._choices):
                    last = min(first + self._choices, run_end) - 1
                    recurs = (
                        np.count_nonzero(hashes[first : last + self._choices] == anchor)
                        > 1
                    )
                    yield Segment(
                        offset + first,
                        last - first + self._window,
                        anchor,
                        bool(recurs),
                    )

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return the polynomial hash (mod 2 ** 64) of the substring at each offset. Collisions only merge anchors."""
        prefix_sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        substring_sums = (
            prefix_sums[self._anchor_bytes :] - prefix_sums[: -self._anchor_bytes]
        )
        return substring_sums * self._inverse_powers[1 : len(substring_sums) + 1]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
