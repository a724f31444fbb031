import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthrisk.llm import katz, ngram_tables, queries, queries_sql, token_blocks
from hearthrisk.llm.ngram_arrays import (
    deduplicate_ngrams,
    find_ngram_indices,
    pack_rows,
    pack_ngrams,
    unpack_rows,
    unpack_ngrams,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    split_words,
)

START, END = object(), object()


def reference_scores(train_rows, rows, order, min_long_count):
    """Yield expected scores from a pure-Python reference implementation of Katz backoff."""

    def extract_ngrams(text):
        tokens = [START, *split_words(text, lower=True), END]
        return [
            tuple(tokens[max(i - order + 1, 0) : i + 1]) for i in range(1, len(tokens))
        ]

    counts = Counter(
        ngram[i:]
        for _, text in train_rows
        for ngram in extract_ngrams(text)
        for i in range(len(ngram))
    )
    count_freqs = Counter((len(ngram), count) for ngram, count in counts.items())
    discounts = {
        n: katz.good_turing_discounts([count_freqs[n, count] for count in range(7)])
        for n in range(1, order + 1)
    }
    totals, discounted = Counter(), defaultdict(dict)
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        if len(ngram) < 3 or count >= min_long_count:
            discounted[ngram[:-1]][ngram[-1]] = (
                count * discounts[len(ngram)][min(count, 6)]
            )

    @cache
    def backoff(history):
        leftover_mass = 1 - sum(
            count / totals[history] for count in discounted[history].values()
        )
        if not history:
            return leftover_mass / max(
                count_freqs[1, 1]
                * (count_freqs[1, 1] - 1)
                // (2 * count_freqs[1, 2] + 2),
                1,
            )
        return leftover_mass / (
            1 - sum(probability(history[1:], word) for word in discounted[history])
        )

    def probability(history, word):
        if word in discounted[history]:
            return discounted[history][word] / totals[history]
        return backoff(history) * (probability(history[1:], word) if history else 1)

    for doc_id, text in rows:
        unigram_counts = [counts[ngram[-1:]] for ngram in extract_ngrams(text)]
        yield {
            "doc_id": doc_id,
            "n_tokens": len(unigram_counts),
            "n_known": sum(count > 0 for count in unigram_counts),
            "base_score": sum(
                math.log10((count + 1) / (totals[()] + len(discounted[()]) + 1))
                for count in unigram_counts
            ),
            "score": sum(
                math.log10(probability(ngram[:-1], ngram[-1]))
                for ngram in extract_ngrams(text)
            ),
        }


def test_good_turing_discounts_match_hand_computed_values():
    discounts = katz.good_turing_discounts([0, 120, 40, 20, 0, 5, 4])
    assert discounts[1:] == pytest.approx(
        [(2 / 3 - 0.2) / 0.8, (0.75 - 0.2) / 0.8, 5 / 6, 7 / 8, 0.95, 0.9999]
    )


def test_ngram_packing_and_lookup_support_large_ids():
    rng = np.random.default_rng(0)
    ngrams, query_ngrams = (
        rng.choice([0, 1, 255, 256, 2**33, 2**40 - 1], (3, 150)) for _ in range(2)
    )
    unique, inverse = deduplicate_ngrams(ngrams)
    expected = sorted(set(map(tuple, ngrams.T)))
    assert (
        list(map(tuple, unpack_ngrams(pack_ngrams(unique)).T)) == expected
        and (unique[:, inverse] == ngrams).all()
    )
    assert list(find_ngram_indices(unique, query_ngrams)) == [
        expected.index(ngram) if ngram in expected else -1
        for ngram in map(tuple, query_ngrams.T)
    ]
    assert list(unpack_rows(pack_rows([np.array([-0.5, 0.0])]))[0].view(float)) == [
        -0.5,
        0.0,
    ]


@pytest.mark.parametrize(
    "order, min_long_count, block_bytes",
    [(1, 1, 1 << 20), (3, 2, 9_000), (4, 1, 30_000)],
)
def test_edge_case_scores_match_reference(
    spark, monkeypatch, order, min_long_count, block_bytes
):
    monkeypatch.setattr(token_blocks, "COMMON_IDS", 40)
    train_rows = [*make_edge_case_rows(6_000), (60, "x" * 100 + " hot pair" * 900)]
    rows = [
        *train_rows,
        (61, generate_text(9, 9_000, 900)),
        (62, "never seen " + "x" * 100),
    ]
    model = katz.fit_katz(
        make_documents_df(spark, train_rows), None, order, min_long_count, block_bytes
    )
    scores_df = katz.score_texts(
        make_documents_df(spark, rows), model, block_bytes // 2
    )
    assert_same_rows(
        collect_rows(scores_df),
        list(reference_scores(train_rows, rows, order, min_long_count)),
    )


def test_singleton_trigram_keeps_discounted_count(spark):
    rows = [(1, "a b c"), (2, "d b e"), (3, "a b e")]
    model, scores_df = katz.fit_and_score(
        make_documents_df(spark, rows), F.col("doc_id") < 3
    )
    trigram_counts = [
        unpack_rows(partition["values"])[0]
        for partition in model.ngrams.where("n = 3").collect()
    ]
    assert list(np.concatenate(trigram_counts)) == [1] * 6
    # Each n-gram count is discounted by half, and only the start-of-text history has two successors.
    scores = {row.doc_id: row.score for row in scores_df.collect()}
    assert (
        scores[1] == pytest.approx(math.log10(0.25 * 0.5**3)) and scores[3] < scores[1]
    )


def test_scores_match_reference_when_routed_through_two_relays(spark, monkeypatch):
    monkeypatch.setattr(ngram_tables, "MAX_PARCELS", 3)
    rows = [(seed, generate_text(seed, 300)) for seed in range(30)]
    model, scores_df = katz.fit_and_score(
        make_documents_df(spark, rows), F.col("doc_id") < 7, block_bytes=1_500
    )
    assert ngram_tables.Route.to(model.summary.shards) == (12, 9, 3)
    assert_same_rows(
        collect_rows(scores_df), list(reference_scores(rows[:7], rows, 3, 1))
    )


def test_repeated_doubles_are_compressed_losslessly():
    values = np.random.default_rng(0).choice(np.log10(np.arange(2, 300)), 20_000)
    packed = pack_rows([values, np.arange(len(values)) % 2])
    assert (unpack_rows(packed)[0].view(float) == values).all()
    assert len(packed) < 3.5 * len(values)


def test_weights_are_written_in_partition_batches(spark, tmp_path, monkeypatch):
    original_write, row_counts = katz.write_table, [0]

    def write_and_count(df, path, *mode):
        written_df = original_write(df, path, *mode)
        row_counts.extend([written_df.count()] if path.endswith("ngrams") else [])
        return written_df

    monkeypatch.setattr(katz, "write_table", write_and_count)
    model = katz.fit_katz(
        make_documents_df(spark, [(1, generate_text(1, 900))]),
        str(tmp_path),
        block_bytes=1_500,
    )
    assert (
        row_counts[-1] == 3 * model.summary.shards
        and max(np.diff(row_counts)) <= row_counts[-1] / 2
    )


def test_held_out_rows_do_not_leak_into_training(spark):
    rows = make_edge_case_rows(3_000)
    _, scores_df = katz.fit_and_score(
        make_documents_df(spark, rows), F.col("doc_id") % 3 != 1, block_bytes=9_000
    )
    train_rows = [
        (doc_id, text)
        for doc_id, text in rows
        if doc_id is not None and doc_id % 3 != 1
    ]
    assert_same_rows(
        collect_rows(scores_df), list(reference_scores(train_rows, rows, 3, 1))
    )


def test_probabilities_sum_to_one_for_every_history(spark, tmp_path):
    train_rows = [(seed, generate_text(seed, 60, 30)) for seed in range(8)] + [
        (9, "always so")
    ] * 9
    katz.fit_katz(make_documents_df(spark, train_rows), str(tmp_path))
    model = katz.KatzModel.load(spark, str(tmp_path))
    vocabulary = sorted({word for _, text in train_rows for word in split_words(text)})
    rows = list(
        enumerate(
            f"{history} {word}"
            for history in ("", "always", "? ?")
            for word in [*vocabulary, "?", ""]
        )
    )
    assert_same_rows(
        collect_rows(katz.score_texts(make_documents_df(spark, rows), model)),
        list(reference_scores(train_rows, rows, 3, 1)),
    )

    ngram_stats = {}
    for partition in model.ngrams.collect():
        counts, log_weights = unpack_rows(partition["values"])
        ngram_stats |= zip(
            map(tuple, unpack_ngrams(partition.grams)[::-1].T.tolist()),
            zip(counts, log_weights.view(float)),
        )

    def probability(history, word):
        count, log_weight = ngram_stats.get(history, (model.summary.n_tokens, 0.0))
        if (*history, word) in ngram_stats:
            return (
                model.summary.discounted(
                    len(history) + 1, ngram_stats[*history, word][0]
                )
                / count
            )
        return (
            10**log_weight * probability(history[1:], word)
            if history
            else model.summary.unseen_probability
        )

    token_ids = [ngram[0] for ngram in ngram_stats if len(ngram) == 1]
    for history in [
        (),
        (token_blocks.UNKNOWN,),
        *(ngram for ngram in ngram_stats if len(ngram) < 3),
    ]:
        unseen_mass = model.summary.n_unseen * probability(
            history, token_blocks.UNKNOWN
        )
        assert unseen_mass + sum(
            probability(history, word) for word in token_ids
        ) == pytest.approx(1, abs=1e-12)


def test_sample_corpus_matches_sql_and_beats_unigram_baseline_on_holdout(
    spark, data_dir
):
    scores_df = queries.language_model_scores(spark, data_dir)
    assert_matches_sql(
        scores_df.drop("score"), queries_sql.UNIGRAM_SCORES_SQL, data_dir
    )
    held_out_pdf = scores_df.where("held_out").toPandas()
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()


def test_fitting_and_scoring_handle_empty_input(spark):
    model = katz.fit_katz(make_documents_df(spark, []))
    assert katz.score_texts(make_documents_df(spark, []), model).isEmpty()
    assert katz.score_texts(
        make_documents_df(spark, [(1, "a b")]), model
    ).collect() == [(1, 3, 0, 0.0, 0.0)]
