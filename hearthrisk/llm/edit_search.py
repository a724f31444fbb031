"""Approximate substring matching within an edit distance, using pigeonhole filtering.

If an item is split into k + 1 pieces, k edits leave at least one piece intact, so only exact piece hits
need verification. Most hits are false positives, so they are prefiltered against a segment of j adjacent
pieces that fits in one machine word: some segment must match within j - 1 edits (Navarro and
Baeza-Yates, 1999). Both the prefilter and the verification use the bit-parallel edit distance of Myers (1999).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice
from typing import NamedTuple

import ahocorasick
import numpy as np

from hearthrisk.llm.arrays import bounded_slices

_WORD_BITS = 64
# The prefilter compares code points modulo this size. Collisions can cause false positives, but no false negatives.
_FOLDED_ALPHABET_SIZE = 128
_HIT_BATCH_SIZE = 1 << 14
_SEGMENT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("item", "start", "length", "edits")]
)


class ItemIndex(NamedTuple):
    """Search index of items, their pieces and their segments (``stretches``).

    The automaton maps a piece's text to an index p. Its posting list, ``uses[first_use[p]:first_use[p + 1]]``,
    holds the segments that contain the piece and the offset of its last character in each.
    """

    items: list[str]
    budgets: list[int]
    pieces: ahocorasick.Automaton
    first_use: np.ndarray
    uses: np.ndarray
    stretches: np.ndarray
    stretch_masks: np.ndarray


def index_items(items: Sequence[str], error_rate: float) -> ItemIndex:
    """Index non-empty items, each with a budget of ``error_rate`` edits per character, rounded down."""
    budgets = [int(len(item) * error_rate) for item in items]
    postings, segments = defaultdict(list), []
    for idx, (item, budget) in enumerate(zip(items, budgets)):
        bounds = np.arange(budget + 2) * len(item) // (budget + 1)
        pieces_per_segment = max(_WORD_BITS // np.diff(bounds).max(), 1)
        for pieces in np.array_split(
            np.arange(budget + 1), budget // pieces_per_segment + 1
        ):
            start = bounds[pieces[0]]
            stop = bounds[pieces[-1] + 1]
            for piece in pieces:
                postings[item[bounds[piece] : bounds[piece + 1]]].append(
                    (len(segments), bounds[piece + 1] - 1 - start)
                )
            segments.append(
                (idx, start, min(stop - start, _WORD_BITS), len(pieces) - 1)
            )

    masks = np.zeros((len(segments), _FOLDED_ALPHABET_SIZE), np.uint64)
    for row, (idx, start, length, _) in zip(masks, segments):
        for character, mask in _build_match_masks(
            items[idx][start : start + length]
        ).items():
            row[ord(character) % _FOLDED_ALPHABET_SIZE] |= np.uint64(mask)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for idx, piece in enumerate(postings):
        automaton.add_word(piece, idx)
    automaton.make_automaton()
    posting_offsets = np.cumsum([0, *map(len, postings.values())])
    flat_postings = np.array(list(chain.from_iterable(postings.values())))
    return ItemIndex(
        list(items),
        budgets,
        automaton,
        posting_offsets,
        flat_postings,
        np.array(segments, _SEGMENT_DTYPE),
        masks,
    )


def find_items(texts: Sequence[str], index: ItemIndex) -> dict[tuple[int, int], int]:
    """Return the minimum substring edit distance for each (text index, item index) pair within the edit budget."""
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    lengths = np.array([len(item) for item in index.items])
    min_distances, seen = {}, set()
    for hits, item_indices, item_starts in _find_candidate_matches(
        "\n".join(texts), index
    ):
        text_indices = np.searchsorted(text_starts, hits, side="right") - 1
        # Bucket start offsets into ranges one item long, so nearby alignments are verified in a single scan.
        buckets = (item_starts - text_starts[text_indices]) // lengths[item_indices]
        candidates = (
            set(zip(text_indices.tolist(), item_indices.tolist(), buckets.tolist()))
            - seen
        )
        seen |= candidates
        for text_idx, item_idx, bucket in candidates:
            item, budget = index.items[item_idx], index.budgets[item_idx]
            best_distance = min_distances.get((text_idx, item_idx), budget + 1)
            if best_distance > 0:
                window = texts[text_idx][
                    max(bucket * len(item) - budget, 0) : (bucket + 2) * len(item)
                    + budget
                ]
                if (
                    distance := min_substring_edit_distance(item, window)
                ) < best_distance:
                    min_distances[text_idx, item_idx] = distance
    return min_distances


def min_substring_edit_distance(item: str, text: str) -> int:
    """Return the minimum Levenshtein distance between a non-empty item and any substring of the text."""
    masks = _build_match_masks(item)
    match_masks = (masks.get(character, 0) for character in text)
    return min(
        _myers_distances(match_masks, len(item), 1 << len(item) - 1), default=len(item)
    )


def _find_candidate_matches(
    text: str, index: ItemIndex
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (end offsets, item indices, implied item start offsets) for exact hits that pass the segment prefilter."""
    codes = (
        np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint8)
        % _FOLDED_ALPHABET_SIZE
    )
    for hits, posting_indices in _find_piece_hits(text, index):
        segment_indices, offsets = index.uses[posting_indices].T
        segments, mask_offsets = (
            index.stretches[segment_indices],
            segment_indices * _FOLDED_ALPHABET_SIZE,
        )
        window_starts = hits - offsets - segments["edits"]
        steps = range((segments["length"] + 2 * segments["edits"]).max())
        match_masks = (
            index.stretch_masks.take(
                mask_offsets + codes.take(window_starts + step, mode="clip")
            )
            for step in steps
        )
        min_distances = segments["length"].astype(np.int8)
        for distance in _myers_distances(
            match_masks,
            min_distances,
            np.uint64(1) << (min_distances - 1).astype(np.uint64),
        ):
            min_distances = np.minimum(min_distances, distance)
        is_candidate = min_distances <= segments["edits"]
        yield hits[is_candidate], segments["item"][is_candidate], (
            hits - offsets - segments["start"]
        )[is_candidate]


def _find_piece_hits(
    text: str, index: ItemIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (end offsets, row indices into ``index.uses``), with one entry per piece hit and posting."""
    matches = index.pieces.iter(text)
    while (
        batch := np.fromiter(
            chain.from_iterable(islice(matches, _HIT_BATCH_SIZE)), np.int64
        )
    ).size:
        ends, pieces = batch.reshape(-1, 2).T
        posting_offsets = index.first_use[pieces]
        counts = index.first_use[pieces + 1] - index.first_use[pieces]
        for chunk in bounded_slices(counts, _HIT_BATCH_SIZE):
            output_offsets = np.cumsum(counts[chunk]) - counts[chunk]
            posting_indices = np.repeat(
                posting_offsets[chunk] - output_offsets, counts[chunk]
            ) + np.arange(counts[chunk].sum())
            yield np.repeat(ends[chunk], counts[chunk]), posting_indices


def _build_match_masks(pattern: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in the pattern."""
    masks = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    return masks


def _myers_distances[Bits: (int, np.ndarray)](
    match_masks: Iterable[Bits], distance: Bits, top_bit: Bits
) -> Iterator[Bits]:
    """Yield the edit distance of the best match ending at each character, applying Myers' recurrence to its match mask.

    Supports one pattern of any length as Python integers, or many short patterns as arrays of machine words.
    """
    all_bits = top_bit | (top_bit - 1)
    vert_pos, vert_neg = all_bits, 0
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = (
            distance + ((horiz_pos & top_bit) != 0) - ((horiz_neg & top_bit) != 0)
        )
        horiz_pos = horiz_pos << 1
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | horiz_pos)) & all_bits
        vert_neg = horiz_pos & diag_zero & all_bits
        yield distance
