"""Per-document word, line, symbol and repetition counts used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthrisk.llm.arrays import (
    bounded_slices,
    rank_pairs,
    run_start_mask,
    split_words,
)
from hearthrisk.llm.corpus import limit_arrow_batches, text_or_empty

REPEAT_WINDOW = 8
TEXT_METRICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_ended_lines": "lines that end as a sentence does",
    "n_repeat_words": "words in 8-word windows that occur twice or more in the text, the first time included",
    "n_distinct_words": "different words",
    "n_echo_words": "words that equal the word before",
    "n_plain_words": "words of letters, with ordinary punctuation around them",
    "n_short_words": "plain words of up to three characters, which in most languages are function words",
    "n_capital_words": "words of several characters whose letters are all capitals",
}

_BATCH_BYTES = 2 << 20
_SYMBOL_PATTERN = "[#*$%&|<>]"
_PLAIN_WORD_PATTERN = r"""^[("'“‘«„¿¡]?\pL[\pL\pM'’-]*[)"'”’»]?[.,;:!?]?["'”’»]?$"""
_SENTENCE_END_PATTERN = r"""[.!?。！？]["'”’»)]?$"""


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return doc_id and the ``TEXT_METRICS`` of the full text for each input row. All metrics are 0 for null text."""
    limit_arrow_batches(docs.sparkSession)

    @F.arrow_udf(", ".join(f"{name} bigint" for name in TEXT_METRICS))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in bounded_slices(
            pc.binary_length(texts).to_numpy(), _BATCH_BYTES
        ):
            metrics = _compute_word_metrics(texts[row_slice]) | _compute_line_metrics(
                texts[row_slice]
            )
            columns = [metrics[name].astype(np.int64) for name in TEXT_METRICS]
            chunks.append(pa.StructArray.from_arrays(columns, list(TEXT_METRICS)))
        return pa.concat_arrays(chunks)

    return docs.select(
        "doc_id", compute_metrics(text_or_empty()).alias("measures")
    ).select("doc_id", "measures.*")


def _compute_word_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, text_indices = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    lengths = _to_numpy(pc.utf8_length(vocabulary))
    is_plain = _to_numpy(pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN))
    # Identical words share a rank only within the same text.
    ranks, first_indices = rank_pairs(text_indices, word_ids)
    per_word = {
        "n_words": None,
        "word_chars": lengths[word_ids],
        "n_symbols": _to_numpy(pc.count_substring_regex(vocabulary, _SYMBOL_PATTERN))[
            word_ids
        ],
        "n_repeat_words": _repeated_window_mask(ranks),
        "n_distinct_words": np.bincount(first_indices, minlength=len(word_ids)),
        "n_echo_words": ~run_start_mask(ranks),
        "n_plain_words": is_plain[word_ids],
        "n_short_words": (is_plain & (lengths <= 3))[word_ids],
        "n_capital_words": (_to_numpy(pc.utf8_is_upper(vocabulary)) & (lengths > 1))[
            word_ids
        ],
    }
    return {
        name: np.bincount(text_indices, values, len(texts))
        for name, values in per_word.items()
    }


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()
    trimmed = pc.ascii_rtrim_whitespace(lines)
    has_word = _to_numpy(pc.binary_length(trimmed)) > 0
    is_duplicate = has_word.copy()
    is_duplicate[
        rank_pairs(text_indices, lines.dictionary_encode().indices.to_numpy())[1]
    ] = False
    ends_sentence = _to_numpy(pc.match_substring_regex(trimmed, _SENTENCE_END_PATTERN))
    per_line = {
        "n_lines": has_word,
        "n_dup_lines": is_duplicate,
        "n_ended_lines": ends_sentence,
    }
    return {
        name: np.bincount(text_indices, values, len(texts))
        for name, values in per_line.items()
    }


def _repeated_window_mask(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an 8-word window that repeats within its text.

    Windows of 2, 4 and 8 words are ranked by the ranks of their halves. A window that crosses a text
    boundary never matches another.
    """
    window_ranks, width = ranks, 1
    while width < REPEAT_WINDOW:
        window_ranks, _ = rank_pairs(window_ranks[:-width], window_ranks[width:])
        width *= 2
    repeat_starts = np.flatnonzero(np.bincount(window_ranks)[window_ranks] > 1)
    is_repeated = np.zeros(len(ranks), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return is_repeated


def _to_numpy(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)
