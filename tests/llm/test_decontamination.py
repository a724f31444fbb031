import random

import numpy as np
import pytest

from hearthrisk.llm import queries
from hearthrisk.llm.corpus import read_benchmark, read_documents
from hearthrisk.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    detect_contamination,
    normalize,
)
from hearthrisk.llm.edit_search import (
    find_items,
    index_items,
    min_substring_edit_distance,
)
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    has_same_rows,
)


def reference_edit_distance(item, text):
    """Compute the minimum edit distance from ``item`` to any substring of ``text`` by full dynamic programming."""
    code_points = np.array([ord(character) for character in text])
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for prefix_len, character in enumerate(item, 1):
        row = np.append(
            prefix_len,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def apply_random_edits(text, num_edits, rng):
    """Corrupt ``text`` with random character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", "z", "á", "z" + text[pos]]) + text[pos + 1 :]
        )
    return text


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_normalizes_long_text_like_short_text():
    assert normalize(
        "\n Stra\u00dfe\u00a0\t\ufb01n " * 20_000 + " " * 70_000
    ) == " ".join(["strasse fin"] * 20_000)


def test_bit_parallel_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        item, text = (
            "".join(rng.choices("abé", k=rng.randrange(min_len, 150)))
            for min_len in (1, 0)
        )
        assert min_substring_edit_distance(item, text) == reference_edit_distance(
            item, text
        )


@pytest.mark.parametrize("error_rate", [0.0, 0.01, 0.1, 0.3])
def test_fuzzy_search_matches_reference(error_rate):
    rng = random.Random(1)
    items = [
        *(normalize(generate_text(seed, 5 + 4 * seed)) for seed in range(10)),
        "a" * 64,
        "ab" * 40,
    ]
    texts = ["", "a" * 300, items[3][:30], items[3][30:]]
    for item in items * 6:
        edited_item = apply_random_edits(
            item, rng.randrange(int(1.5 * error_rate * len(item)) + 2), rng
        )
        prefix, suffix = (
            normalize(generate_text(rng.random(), 20))[: rng.choice([0, 77])]
            for _ in range(2)
        )
        texts.append(prefix + edited_item + suffix)
    distances = {
        (t, i): reference_edit_distance(item, text)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        pair: distance
        for pair, distance in distances.items()
        if distance <= int(error_rate * len(items[pair[1]]))
    }
    assert (
        len(expected) > 20
        and find_items(texts, index_items(items, error_rate)) == expected
    )


@pytest.mark.parametrize("block_chars", [10**6, 200])
def test_detects_and_drops_contamination_in_edge_case_rows(
    spark, low_limits, block_chars
):
    first_item = generate_text(100, 40)
    second_item = generate_text(101, 30)
    items = [
        (1, first_item),
        (2, second_item),
        (3, second_item),
        (4, None),
        (5, ""),
        (6, "one"),
        (None, generate_text(102, 30)),
    ]
    leaks = [
        (100, f"{generate_text(8, 30_000)} {first_item.upper()}", True, [1], 0),
        (
            101,
            f"{first_item[:50]}#{first_item[52:]} {second_item[:-3]}".replace(
                " ", " \n "
            ),
            True,
            [1, 2],
            2,
        ),
        (51, second_item, True, [2], 0),
        (None, generate_text(102, 30), True, [], 0),
        (3, "one", True, [6], 0),
    ]
    clean_rows = [
        *make_edge_case_rows(),
        (102, first_item[: len(first_item) // 2]),
        *[(103, "a hot row")] * 30,
    ]
    clean_rows.remove((3, "one"))
    docs_df = make_documents_df(spark, [*clean_rows, *(leak[:2] for leak in leaks)])
    benchmark_df = make_benchmark_df(spark, items)
    match_config = MatchConfig(block_chars=block_chars)
    expected = [(doc_id, False, [], None) for doc_id, _ in clean_rows] + [
        (leak[0], *leak[2:]) for leak in leaks
    ]
    assert has_same_rows(
        detect_contamination(docs_df, benchmark_df, match_config), expected
    )
    decontaminated_df = drop_contaminated(docs_df, benchmark_df, match_config)
    assert decontaminated_df.columns == docs_df.columns and has_same_rows(
        decontaminated_df.select("doc_id", "text"), clean_rows
    )


def test_short_items_match_exactly_at_word_boundaries(spark):
    # The benchmark items and documents are synthetic.
    items = [
        (1, "Red fox"),
        (2, "red  FOX"),
        (3, "fox"),
        (4, "2+2="),
        (5, "赤い狐"),
        (6, "कम"),
        (7, " \n"),
    ]
    leaks = [
        (1, "red fox", True, [1, 2, 3], 0),
        (2, 'Foxes? A "RED\n fox".', True, [1, 2, 3], 0),
        (3, "a bored fox", True, [3], 0),
        (4, "so 2+2=4", True, [4], 0),
        (5, "あの赤い狐は速い", True, [5], 0),
    ]
    clean_rows = [
        (6, "red foxes"),
        (7, "red fix"),
        (8, "12+2=14"),
        (9, "कमी"),
        (10, " "),
        (11, None),
    ]
    docs_df = make_documents_df(spark, [*clean_rows, *(leak[:2] for leak in leaks)])
    benchmark_df = make_benchmark_df(spark, items)
    assert has_same_rows(
        detect_contamination(docs_df, benchmark_df).filter("contaminated"),
        [(leak[0], *leak[2:]) for leak in leaks],
    )
    assert has_same_rows(
        drop_contaminated(docs_df, benchmark_df).select("doc_id", "text"), clean_rows
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert detect_contamination(
        make_documents_df(spark, []),
        make_benchmark_df(spark, [(1, generate_text(1, 30))]),
    ).isEmpty()
    assert has_same_rows(
        detect_contamination(
            make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
        ),
        [(1, False, [], None)],
    )


def test_detects_verbatim_leaks_in_sample_corpus(spark, data_dir):
    items = [normalize(row.text) for row in read_benchmark(spark, data_dir).collect()]
    texts = {
        row.doc_id: normalize(row.text)
        for row in read_documents(spark, data_dir).collect()
    }
    expected = [
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items)
    ]
    exact_matches_df = queries.benchmark_leaks(spark, data_dir).filter("distance = 0")
    assert expected and has_same_rows(exact_matches_df.select("doc_id"), expected)
