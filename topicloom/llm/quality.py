"""Quality filtering by weak supervision, with labeling rule accuracies estimated from the corpus.

A page that fails one rule is often fine, so the votes of all rules are combined. The label model
follows Dawid and Skene (1979): each document has a latent class, good or bad, and each rule has a
separate accuracy for each class. No labeled data is required.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.signals import compute_text_signals
from topicloom.runtime import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Fitting collects the distinct vote patterns, and n rules produce up to 3**n of them.
_MAX_RULES = 12
# Weight of the priors (rules beat chance, most text is good), as a fraction of the corpus.
_PRIOR_STRENGTH = 0.01
_PRIOR_ACCURACY = 0.7
_PRIOR_GOOD_FRACTION = 0.7
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelingRule:
    """Votes by testing a SQL ``measure`` against ``good`` and ``bad``; abstains if neither holds."""

    name: str
    measure: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return a column of GOOD, BAD or ABSTAIN votes. Always abstains on texts with no words."""
        return (
            F.when(F.col("n_words") == 0, ABSTAIN)
            .when(F.expr(f"({self.measure}) {self.bad}"), BAD)
            .when(F.expr(f"({self.measure}) {self.good}"), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols", "n_symbols / n_words", good="<= 0.02", bad="> 0.1"),
    LabelingRule("non_letters", "n_marks / word_chars", good="<= 0.08", bad="> 0.2"),
    LabelingRule("mark_runs", "n_mark_runs / n_words", good="<= 0.05", bad="> 0.2"),
    LabelingRule(
        "exclamations", "n_exclamations / n_words", good="<= 0.03", bad="> 0.2"
    ),
    LabelingRule("capitals", "n_capital_runs / n_words", good="<= 0.05", bad="> 0.2"),
    LabelingRule(
        "letterless_words", "n_letterless_words / n_words", good="<= 0.05", bad="> 0.2"
    ),
    LabelingRule(
        "word_length",
        "word_chars / n_words",
        good="between 4 and 8",
        bad="not between 3 and 10",
    ),
    LabelingRule("stop_words", "n_stop_words / n_words", good=">= 0.15", bad="< 0.05"),
    LabelingRule(
        "closed_lines", "n_closed_lines / n_lines", good=">= 0.8", bad="< 0.3"
    ),
    LabelingRule("repeated_lines", "n_dup_lines / n_lines", good="<= 0.1", bad="> 0.3"),
    LabelingRule(
        "repeated_words", "n_repeat_words / n_words", good="<= 0.05", bad="> 0.2"
    ),
    LabelingRule(
        "variety",
        "ln(1 + n_distinct_words) / ln(1 + n_words)",
        good=">= 0.85",
        bad="< 0.75",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Label model parameters: the fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of good and per-rule log-likelihood ratios for GOOD and BAD."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior, good_weights, bad_weights = self.log_odds()
        evidence = (
            F.when(votes[i] == GOOD, good_weight)
            .when(votes[i] == BAD, bad_weight)
            .otherwise(0.0)
            for i, (good_weight, bad_weight) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist())
            )
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(prior))))


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the label model to the ``votes`` column using expectation-maximisation (EM).

    Spark counts distinct texts per vote pattern, so a heavily duplicated text is not mistaken for
    a class. The EM iterations need only these counts and run on the driver.
    """
    if not 0 < n_rules <= _MAX_RULES:
        raise ValueError(f"expected 1 to {_MAX_RULES} rules")
    patterns = sorted(
        votes_df.groupBy("votes").agg(F.count_distinct("text_hash")).collect()
    )
    votes = np.array([votes for votes, _ in patterns]).reshape(-1, n_rules)
    text_counts = np.array([count for _, count in patterns], float)
    frequencies = text_counts / max(text_counts.sum(), 1)
    voted_good = votes == GOOD
    voted_bad = votes == BAD

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_STRENGTH * prior) / (trials + _PRIOR_STRENGTH)

    # Initialise EM with a soft all-rules-must-pass filter: each BAD vote halves P(good).
    p_good = 0.5 ** voted_bad.sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        good_mass = frequencies * p_good
        bad_mass = frequencies * (1 - p_good)
        model = LabelModel(
            float(
                estimate_rate(good_mass.sum(), frequencies.sum(), _PRIOR_GOOD_FRACTION)
            ),
            estimate_rate(
                good_mass @ voted_good,
                good_mass @ (voted_good | voted_bad),
                _PRIOR_ACCURACY,
            ),
            estimate_rate(
                bad_mass @ voted_bad,
                bad_mass @ (voted_good | voted_bad),
                _PRIOR_ACCURACY,
            ),
        )
        prior, good_weights, bad_weights = model.log_odds()
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-prior - voted_good @ good_weights - voted_bad @ bad_weights)
        )
        if np.abs(p_good - prev_p_good).max(initial=0) < 1e-9:
            break
    return model


def score_quality(
    docs_df: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Score the quality of each document and return the scored rows and the fitted label model.

    Extends the output of ``compute_text_signals`` with ``votes``, ``quality`` (the posterior
    probability of being good), ``base_failed`` (too few words, or too many in repeated passages)
    and ``kept`` (passes the base checks and ``quality`` is at least ``threshold``). Texts are read
    once, and only built-in functions run on executors.

    Returns one row per input row, including duplicates and rows with a null or non-unique
    ``doc_id``. Identical texts get identical results. Null and empty texts fail the base checks.
    Empty input produces an empty result.
    """
    votes = F.array(*(rule.vote() for rule in rules))
    votes_df = materialize(compute_text_signals(docs_df), "signals").withColumn(
        "votes", votes
    )
    model = fit_label_model(votes_df, len(rules))
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    scored_df = votes_df.withColumns(
        {
            "quality": model.posterior(F.col("votes")),
            "base_failed": (n_words < MIN_WORDS) | too_repetitive,
        }
    )
    passes_filter = ~F.col("base_failed") & (F.col("quality") >= threshold)
    return scored_df.withColumn("kept", passes_filter), model
