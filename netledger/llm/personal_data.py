"""Find personal data by weak supervision (Dawid and Skene 1979, Ratner et al. 2016), without labelled examples.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates
each labeler's reliability from where they agree, and a span classifier is trained on the resulting
soft labels. All work on texts and spans is done by built-in functions, and no text is shuffled.
Fitting needs only the number of candidates with each combination of kind, votes and traits. That
table covers the whole corpus, yet its size is bounded by the number of combinations.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.llm.learning import fit_logistic, sigmoid
from netledger.llm.personal_data_labelers import (
    CONTEXT_CHARS,
    PII_KINDS,
    LABELERS,
    SPAN_FEATURES,
    Kind,
)
from netledger.llm.spans import mask_spans, find_regex_spans, replace_text
from netledger.storage import stage

MIN_PROBABILITY = 0.6

# The log odds of a candidate on which all labelers abstain.
_NO_VOTE_LOG_ODDS = -3.0
# A belief about a labeler's accuracy weighs as much as this many of its votes.
_PRIOR_PSEUDOCOUNT = 50
_ACCURACY_BOUNDS = (0.65, 0.99)
_MAX_EM_STEPS = 500
_RIDGE_PENALTY = 1.0


def candidate_spans(text: Column, kinds: Sequence[Kind] = PII_KINDS) -> Column:
    """All candidates by ``start`` and then ``kind``, an index into ``kinds``, with their ``votes`` and ``traits``."""

    def of_kind(index: int, kind: Kind) -> Column:
        def described(span: Column) -> Column:
            return F.struct(
                span.start.alias("start"),
                F.lit(index).alias("kind"),
                span.end.alias("end"),
                (kind.is_valid(span.value) if kind.certain else F.lit(False)).alias(
                    "certain"
                ),
                F.array(*(labeler(kind, span) for labeler in LABELERS)).alias("votes"),
                F.array(
                    *(trait(span).cast("int") for trait in SPAN_FEATURES.values())
                ).alias("traits"),
            )

        found = F.when(
            text.rlike(kind.needs), find_regex_spans(text, kind.pattern, CONTEXT_CHARS)
        )
        return F.transform(
            F.filter(found, lambda span: span.end - span.start >= kind.min_chars),
            described,
        )

    return F.sort_array(
        F.flatten(
            F.array_compact(F.array(*(of_kind(*entry) for entry in enumerate(kinds))))
        )
    )


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, believed: np.ndarray
) -> np.ndarray:
    """Each labeler's chance of being right when it votes, by expectation-maximisation.

    ``votes`` has a row per combination, which occurs ``counts`` times. Only rows with several votes
    say anything about accuracy. Labelers are taken to be better than chance and to err independently.
    """
    contested = np.count_nonzero(votes, axis=1) > 1
    votes = votes[contested]
    counts = counts[contested]
    accuracies = believed
    for _ in range(_MAX_EM_STEPS):
        personal = sigmoid(votes @ _log_odds(accuracies))[:, None]
        right = counts @ (personal * (votes > 0) + (1 - personal) * (votes < 0))
        estimates = (right + _PRIOR_PSEUDOCOUNT * believed) / (
            counts @ np.abs(votes) + _PRIOR_PSEUDOCOUNT
        )
        previous = accuracies
        accuracies = np.clip(estimates, *_ACCURACY_BOUNDS)
        if np.allclose(previous, accuracies, rtol=0, atol=1e-9):
            break
    return accuracies


class SpanModel(NamedTuple):
    """The labelers' ``accuracies``, and the classifier's ``weights`` for votes, lack of votes, traits and kinds."""

    kinds: Sequence[Kind]
    accuracies: dict[str, float]
    weights: list[float]

    def _probability(self, candidate: Column) -> Column:
        unsupported = F.forall(candidate.votes, lambda vote: vote == 0).cast("int")
        features = F.concat(candidate.votes, F.array(unsupported), candidate.traits)
        terms = F.zip_with(
            features,
            F.lit(self.weights[: -len(self.kinds)]),
            lambda value, weight: value * weight,
        )
        of_kind = F.lit(self.weights[-len(self.kinds) :])[candidate.kind]
        return 1 / (
            1 + F.exp(-F.aggregate(terms, of_kind, lambda total, term: total + term))
        )

    def accepted(
        self, candidates: Column, min_probability: float = MIN_PROBABILITY
    ) -> Column:
        """The candidates that are ``certain`` or likely enough, with their ``kind`` by name and a ``probability``."""

        def judged(candidate: Column) -> Column:
            return F.struct(
                F.lit([kind.name for kind in self.kinds])[candidate.kind].alias("kind"),
                *(candidate[name].alias(name) for name in ("start", "end", "certain")),
                self._probability(candidate).alias("probability"),
            )

        spans = F.transform(candidates, judged)
        return F.filter(
            spans, lambda span: span.certain | (span.probability >= min_probability)
        )


def fit_span_model(
    candidates: DataFrame, kinds: Sequence[Kind] = PII_KINDS
) -> SpanModel:
    """Learn from a column ``candidates`` made by :func:`candidate_spans`. Without any, the prior beliefs hold."""
    spans = candidates.select(F.inline("candidates"))
    combinations = sorted(spans.groupBy("kind", "votes", "traits").count().collect())
    votes = np.array([row.votes for row in combinations]).reshape(-1, len(LABELERS))
    traits = np.array([row.traits for row in combinations]).reshape(
        -1, len(SPAN_FEATURES)
    )
    counts = np.array([row["count"] for row in combinations], float)
    accuracies = estimate_accuracies(votes, counts, np.array(list(LABELERS.values())))

    of_kind = np.eye(len(kinds))[[row.kind for row in combinations]]
    features = np.column_stack([votes, ~votes.any(axis=1), traits, of_kind])
    vote_model = np.concatenate(
        [
            _log_odds(accuracies),
            [_NO_VOTE_LOG_ODDS],
            np.zeros(len(SPAN_FEATURES) + len(kinds)),
        ]
    )
    soft_labels = sigmoid(features @ vote_model)
    # Each example is shown once more with every single vote hidden, so that traits and kinds learn to stand in for it.
    rows, hidden = np.nonzero(votes * (np.count_nonzero(votes, axis=1) > 1)[:, None])
    partly_hidden = features[rows]
    partly_hidden[np.arange(len(rows)), hidden] = 0
    weights = fit_logistic(
        np.vstack([features, partly_hidden]),
        np.append(soft_labels, soft_labels[rows]),
        np.append(counts, counts[rows] / len(LABELERS)),
        vote_model,
        _RIDGE_PENALTY,
    )
    names = (labeler.__name__ for labeler in LABELERS)
    return SpanModel(kinds, dict(zip(names, accuracies.tolist())), weights.tolist())


def find_personal_data(
    documents: DataFrame,
    kinds: Sequence[Kind] = PII_KINDS,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Each row's ``doc_id`` and ``spans``, by start and then in the order of ``kinds``.

    A null or empty text has no spans. Repeated rows and null ids come out as they went in.
    """
    candidates = stage(
        documents.select(
            "doc_id", candidate_spans(F.col("text"), kinds).alias("candidates")
        )
    )
    spans = fit_span_model(candidates, kinds).accepted(
        F.col("candidates"), min_probability
    )
    return candidates.select("doc_id", spans.alias("spans"))


def mask_personal_data(
    documents: DataFrame,
    kinds: Sequence[Kind] = PII_KINDS,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """All rows, with its kind in place of each span, as in ``[EMAIL]``. Null texts stay null.

    The texts are searched twice, to learn and to mask, which spares joining them with their spans.
    """
    candidates = candidate_spans(F.col("text"), kinds)
    model = fit_span_model(documents.select(candidates.alias("candidates")), kinds)
    spans = model.accepted(candidates, min_probability)
    return replace_text(
        documents,
        mask_spans(
            F.col("text"),
            spans,
            lambda span: F.format_string("[%s]", F.upper(span.kind)),
        ),
    )
