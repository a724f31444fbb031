import hashlib
import random
import re
from collections import Counter, defaultdict
from os.path import commonprefix

import numpy as np
import pytest

from hearthrisk.llm import bwt, passages, queries
from hearthrisk.llm.corpus import read_documents
from hearthrisk.llm.repeats import remove_repeats
from hearthrisk.llm.segments import Segmenter
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    has_same_rows,
    split_words,
)


def reference_repeat_removal(rows, window_bytes):
    """Yield the expected (doc_id, n_bytes, starts, ends, kept) rows by counting every byte window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window_bytes]
        for text in texts
        for i in range(len(text) - window_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window_bytes + 1):
            if window_counts[text[i : i + window_bytes]] > 1:
                duplicate_mask[i : i + window_bytes] = True
        runs = list(re.finditer(b"\x01+", duplicate_mask.tobytes()))
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), [run.start() for run in runs], [
            run.end() for run in runs
        ], kept_bytes


def reference_passages(rows, n_words):
    """Yield (doc_id, starts, ends) for spans covered by word windows that occur in multiple documents."""
    words_per_doc = [split_words(text) for _, text in rows]
    windows_per_doc = [
        [tuple(words[i : i + n_words]) for i in range(len(words) - n_words + 1)]
        for words in words_per_doc
    ]
    docs_by_window = defaultdict(set)
    for row, windows in zip(rows, windows_per_doc):
        for window in windows:
            docs_by_window[window].add(tuple(row))
    for (doc_id, _), windows in zip(rows, windows_per_doc):
        shared_mask = np.zeros(len(windows) + n_words, bool)
        for i, window in enumerate(windows):
            if len(docs_by_window[window]) > 1:
                shared_mask[i : i + n_words] = True
        runs = list(re.finditer(b"\x01+", shared_mask.tobytes()))
        yield doc_id, [run.start() for run in runs], [run.end() for run in runs]


def test_merged_bwt_matches_naive_suffix_sort():
    rng = random.Random(0)
    for _ in range(60):
        strings = [
            bytes(rng.choices(b"\0a\xff", [1, 20, 2], k=rng.randrange(60)))
            for _ in range(8)
        ]
        strings.append(bytes(range(rng.choice([0, 100, 256]))))
        shards = bwt.ShardedBwt(
            [bwt.transform(part) for part in (strings[:1], strings[1:5], strings[5:])]
        )
        suffixes = sorted(
            (text[i:], string_id)
            for string_id, text in enumerate(strings)
            for i in range(len(text) + 1)
        )
        expected_lcp = [
            0,
            *(
                len(commonprefix([left[0], right[0]]))
                for left, right in zip(suffixes, suffixes[1:])
            ),
        ]
        interleave, lcp = shards.merge(60)
        assert list(shards.symbols[interleave]) == list(bwt.transform(strings))
        assert list(lcp) == expected_lcp
        assert all(
            list(shards.merge(max_lcp)[1])
            == [min(length, max_lcp) for length in expected_lcp]
            for max_lcp in (4, 12)
        )
        locations = zip(shards.strings[interleave], shards.lengths[interleave])
        assert list(locations) == [
            (string_id, len(suffix)) for suffix, string_id in suffixes
        ]


@pytest.mark.parametrize("anchor_bytes", [1, 5, 12])
def test_each_window_is_in_one_segment_with_content_defined_anchor(anchor_bytes):
    text = bytes(random.Random(1).choices(b"ab", [9, 1], k=70_000))
    anchors, covered_offsets = {}, []
    for start, length, anchor, may_repeat in Segmenter(12, anchor_bytes)(text):
        offsets = range(start, start + length - 11)
        windows = {text[i : i + 12] for i in offsets}
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert len(offsets) <= 12 and (may_repeat or len(windows) == len(offsets))
        covered_offsets += offsets
    assert covered_offsets == list(range(len(text) - 11))


@pytest.mark.parametrize("window, group_bytes", [(400, 1 << 19), (24, 75)])
def test_repeat_removal_matches_reference_on_edge_cases_and_skewed_input(
    spark, low_limits, window, group_bytes
):
    passage = generate_text(20, 150)
    exact = generate_text(21, 150)[:window]
    short = generate_text(22, 150)[: window - 1]
    texts = [
        f"{generate_text(seed, 15)} {passage} {generate_text(-seed - 1000, 15)}"
        for seed in range(30, 90)
    ]
    texts += [
        f"A{exact}B",
        f"C{exact}D",
        f"A{short}B",
        f"C{short}D",
        "z" * window,
        "é" * window,
        "y" * (window + 1),
    ]
    texts += [
        generate_text(23, 150)[:window],
        generate_text(23, 150)[: window // 2],
        generate_text(23, 150)[window // 2 : window],
    ]
    rows = [*make_edge_case_rows(15_000), *enumerate(texts, 100)]
    result_df = remove_repeats(make_documents_df(spark, rows), window, group_bytes)
    actual_df = result_df.select(
        "doc_id", "n_bytes", "spans.start", "spans.end", "kept"
    )
    assert has_same_rows(actual_df, reference_repeat_removal(rows, window))


def test_sample_corpus_digests_match_reference(spark, small_dir):
    rows = read_documents(spark, small_dir).select("doc_id", "text").collect()
    shared_word_counts = [
        sum(ends) - sum(starts) for _, starts, ends in reference_passages(rows, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(starts),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_shared,
            n_shared > 0,
        )
        for (doc_id, size, starts, _, kept_bytes), n_shared in zip(
            reference_repeat_removal(rows, 400), shared_word_counts
        )
    ]
    assert has_same_rows(queries.repeat_removal(spark, small_dir), expected)


def test_shared_passages_over_fifty_words_are_reported_even_if_too_short_to_remove(
    spark, tmp_path
):
    over_limit, at_limit, unshared = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("abc", (51, 50, 60))
    )
    texts = [
        f"one {over_limit} two",
        over_limit.replace(" ", "\n "),
        f"one {at_limit} two",
        f"three {at_limit} four",
        f"{unshared} and {unshared}",
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual_df = queries.repeat_removal(spark, str(tmp_path)).drop(
        "n_bytes", "n_spans", "kept_sha256"
    )
    assert has_same_rows(
        actual_df,
        [
            (0, 0, 51, True),
            (1, 0, 51, True),
            (2, 0, 0, False),
            (3, 0, 0, False),
            (4, 0, 0, False),
        ],
    )


@pytest.mark.parametrize(
    "n_words, max_anchor_segments", [(51, 1_024), (51, 3), (2, 20)]
)
def test_shared_passages_match_reference(
    spark, low_limits, monkeypatch, n_words, max_anchor_segments
):
    monkeypatch.setattr(passages, "GROUP_BYTES", 2_000)
    monkeypatch.setattr(passages, "MAX_ANCHOR_SEGMENTS", max_anchor_segments)
    passage = split_words(generate_text(20, 90))
    texts = [
        f"{generate_text(seed, 15)} {' '.join(passage[seed % 7 : seed])} {generate_text(-seed, 15)}"
        for seed in range(40, 90)
    ]
    texts += ["z " * 300, "z\t" * 51, "y " * 300, "y " * 50]
    rows = [*make_edge_case_rows(2_000), *enumerate(texts, 100)]
    result_df = remove_repeats(make_documents_df(spark, rows), passage_words=n_words)
    assert has_same_rows(
        result_df.select("doc_id", "passages.start", "passages.end"),
        reference_passages(rows, n_words),
    )


def test_empty_input_returns_no_repeats(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()
