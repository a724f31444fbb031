from collections import Counter

import numpy as np
import pytest

from hearthrisk.llm import queries, queries_sql
from hearthrisk.llm.corpus import read_documents, read_labels
from hearthrisk.llm.quality_rules import BAD, Rule, fit_vote_model, classify_by_rules
from tests.comparing import assert_matches_sql
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    has_same_rows,
    split_words,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_metrics_match_reference(spark):
    texts = [
        "a " * 8,
        "a " * 9,
        "a b c d",
        "e f g h a b c d",
        "e f g h",
        "x\n \nx\n \nx \nX\r\n<#>\n<#>",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts * 3, 100)]
    classified_df, _ = classify_by_rules(make_documents_df(spark, rows))
    assert has_same_rows(
        classified_df.select("doc_id", *BASE_METRIC_COLUMNS),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )
    assert classified_df.where(
        "n_words = 0 and accepted or probability_good not between 0 and 1"
    ).isEmpty()


def test_sample_corpus_predictions_agree_with_unseen_labels(spark, data_dir):
    classified_df = queries.rule_verdicts(spark, data_dir)
    metrics = [
        (row.doc_id, *reference_metrics(row.text))
        for row in read_documents(spark, data_dir).collect()
    ]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in metrics]
    assert has_same_rows(
        classified_df.select("doc_id", *BASE_METRIC_COLUMNS, "base_failed"), expected
    )
    assert_matches_sql(
        classified_df.select("doc_id", *BASE_METRIC_COLUMNS, "base_failed"),
        queries_sql.TEXT_METRICS_SQL,
        data_dir,
    )
    labeled_pdf = classified_df.join(read_labels(spark, data_dir), "doc_id").toPandas()
    assert not labeled_pdf.kept[labeled_pdf.base_failed].any()
    labeled_pdf = labeled_pdf[~labeled_pdf.base_failed]
    assert (labeled_pdf.kept == labeled_pdf.quality).groupby(
        labeled_pdf.quality
    ).mean().min() > 0.97
    assert any(BAD in votes for votes in labeled_pdf.votes[labeled_pdf.kept])


def test_rule_accuracies_are_estimated_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.55, 0.9])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.8)
    votes_df = spark.createDataFrame(
        [(row,) for row in votes.tolist()], "votes array<int>"
    )
    model = fit_vote_model(votes_df, [Rule(name, "false") for name in "abcde"])
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.share_good == pytest.approx(0.7, abs=0.02)


def test_high_quality_corpus_is_accepted(spark, data_dir):
    high_quality_df = read_documents(spark, data_dir).join(
        read_labels(spark, data_dir).where("quality = 1"), "doc_id"
    )
    classified_df, _ = classify_by_rules(high_quality_df)
    assert classified_df.where("n_words >= 50").toPandas().accepted.mean() > 0.97


def test_empty_input_returns_no_predictions(spark):
    assert classify_by_rules(make_documents_df(spark, []))[0].isEmpty()
