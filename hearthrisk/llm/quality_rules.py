"""Quality rules as weak supervision.

Each rule is a labeling function that votes good, votes bad or abstains. Expectation-maximisation estimates each
rule's class-conditional vote probabilities from the agreement between rules, without labels (Dawid and Skene, 1979).
A document is classified by its posterior probability of being good, so one unreliable rule cannot reject it.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthrisk.llm.scratch import materialize
from hearthrisk.llm.text_measures import compute_text_metrics

BAD, ABSTAIN, GOOD = -1, 0, 1
MIN_PROBABILITY = 0.5
# The driver collects one count per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12
MAX_ITERATIONS = 500
TOLERANCE = 1e-10


class Rule(NamedTuple):
    """SQL predicates on text metrics. ``bad`` takes precedence, and the rule abstains if neither matches."""

    name: str
    bad: str
    good: str = "false"


RULES = (
    Rule("length", "n_words < 50"),
    Rule("word_length", "word_chars not between 3 * n_words and 10 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    Rule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    Rule(
        "function_words",
        "n_short_words < 0.08 * n_words",
        "n_short_words > 0.16 * n_words",
    ),
    Rule("capitals", "n_capital_words > 0.3 * n_words"),
    Rule("sentences", "n_ended_lines < 0.3 * n_lines", "n_ended_lines > 0.7 * n_lines"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", "n_repeat_words > 0.2 * n_words"),
    Rule("echoes", "n_echo_words > 0.2 * n_words"),
    Rule(
        "vocabulary",
        "n_distinct_words < 0.5 * pow(n_words, 0.8)",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
)


class VoteModel(NamedTuple):
    """The good-class prior and vote probabilities indexed by class (bad, good), rule and vote (bad, abstain, good)."""

    rules: tuple[Rule, ...]
    share_good: float
    vote_probabilities: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint_bad, joint_good = (
            self.vote_probabilities
            * np.array([1 - self.share_good, self.share_good])[:, None, None]
        )
        correct = joint_bad[:, BAD + 1] + joint_good[:, GOOD + 1]
        incorrect = joint_bad[:, GOOD + 1] + joint_good[:, BAD + 1]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    def probability_good(self, votes: Column) -> Column:
        log_likelihood_ratios = np.log(
            self.vote_probabilities[1] / self.vote_probabilities[0]
        )
        log_odds = F.lit(float(np.log(self.share_good / (1 - self.share_good))))
        for rule_index, rule_log_ratios in enumerate(log_likelihood_ratios.tolist()):
            log_odds += F.lit(rule_log_ratios)[votes[rule_index] + 1]
        return 1 / (1 + F.exp(-log_odds))


def classify_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> tuple[DataFrame, VoteModel]:
    """Fit a vote model on all documents and return its predictions (one per input row) and the model.

    The columns are doc_id, the text metrics, votes (-1, 0 or 1 per rule), probability_good and accepted, which is
    true if probability_good is at least ``min_probability``. Null or wordless texts have metrics of 0 and are never
    accepted; long texts are not truncated. Duplicate rows are counted separately, null ids are preserved, extra
    columns are ignored, and empty input gives an empty result.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules")
    vote_cols = [
        F.when(F.expr(rule.bad), BAD).when(F.expr(rule.good), GOOD).otherwise(ABSTAIN)
        for rule in rules
    ]
    votes_df = materialize(
        compute_text_metrics(docs).withColumn("votes", F.array(*vote_cols)),
        "rule-votes",
    )
    model = fit_vote_model(votes_df, rules)
    predictions = votes_df.withColumn(
        "probability_good", model.probability_good(F.col("votes"))
    )
    return (
        predictions.withColumn(
            "accepted",
            (F.col("n_words") > 0) & (F.col("probability_good") >= min_probability),
        ),
        model,
    )


def fit_vote_model(votes_df: DataFrame, rules: Sequence[Rule]) -> VoteModel:
    """Run expectation-maximisation on the exact count of each ``votes`` pattern, with add-one smoothing.

    Posteriors are initialised from each pattern's fraction of good votes, which fixes which latent class is good.
    """
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in pattern_counts], int).reshape(
        -1, len(rules)
    )
    counts = np.array([row["count"] for row in pattern_counts], float)
    one_hot_votes = (
        (votes[:, :, None] == [BAD, ABSTAIN, GOOD])
        .reshape(len(votes), 3 * len(rules))
        .astype(float)
    )
    posterior = ((votes == GOOD).sum(axis=1) + 0.5) / (
        (votes != ABSTAIN).sum(axis=1) + 1
    )
    for _ in range(MAX_ITERATIONS):
        expected_counts = np.array([1 - posterior, posterior]) * counts
        class_counts = expected_counts.sum(axis=1, keepdims=True)
        priors = (class_counts + 1) / (counts.sum() + 2)
        vote_probabilities = (expected_counts @ one_hot_votes + 1) / (class_counts + 3)
        log_bad, log_good = (
            np.log(priors) + np.log(vote_probabilities) @ one_hot_votes.T
        )
        prev_posterior = posterior
        posterior = np.exp(log_good - np.logaddexp(log_bad, log_good))
        if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
            break
    return VoteModel(
        tuple(rules), float(priors[1, 0]), vote_probabilities.reshape(2, len(rules), 3)
    )
