"""Resample a corpus to target domain weights using soft domain assignments.

A document sampled at ``rate`` contributes ``rate * n_tokens * posterior`` expected tokens to each domain.
Rates are fitted to the targets by accelerated projected gradient descent (Beck and Teboulle 2009) on
the squared residuals, each normalized by its domain's size. Each document's update is also normalized by
its length, so a step size of 1 is stable and well-separated domains converge in a few iterations.

Documents with identical posteriors get identical updates, so they are pre-aggregated. Each iteration is then
one aggregation, and only per-domain totals are collected to the driver. The rate is a column expression
that replays the steps on a document's posteriors, so applying the plan needs no join.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.functions.arrays import bind_value
from netledger.llm.domains import DomainModel
from netledger.storage import Scratch, stage


class MixtureConfig(NamedTuple):
    """Target mixture and optimizer settings.

    ``weights`` gives each domain's relative weight; omitted domains get 0. If unset, weights are
    proportional to domain size raised to the power ``flattening``. ``budget`` is the mixture's size relative
    to the corpus. ``max_rate`` caps the expected number of copies of a document; infeasible targets are
    approximated as closely as that cap allows. Fitting stops when a step changes the rates by
    less than ``tolerance``, or after ``max_steps``.
    """

    weights: Mapping[str, float] | None = None
    flattening: float = 0.5
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 200


class RatePlan(NamedTuple):
    """Gradient descent ``steps`` (each a momentum coefficient, then per-domain residuals) and per-domain token totals."""

    recipe: MixtureConfig
    steps: list[list[float]]
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def state(self, posteriors: Column) -> Column:
        """Replay all steps and return the final ``rate``, the last update (``moved``) and the lookahead point (``ahead``)."""

        def apply_step(state: Column, step: Column) -> Column:
            gradient_terms = F.transform(
                posteriors, lambda posterior, domain: posterior * step[domain + 1]
            )
            updated = F.aggregate(
                gradient_terms, state.ahead, lambda acc, term: acc - term
            )
            projected = F.least(
                F.greatest(updated, F.lit(0.0)), F.lit(float(self.recipe.max_rate))
            )
            return bind_value(
                projected,
                lambda rate: _rate_state(
                    rate, rate - state.ahead, step[0] * (rate - state.rate)
                ),
            )

        initial_rate = F.lit(float(min(self.recipe.budget, self.recipe.max_rate)))
        steps = F.from_json(F.lit(str(self.steps)), "array<array<double>>")
        return F.aggregate(
            steps, _rate_state(initial_rate, F.lit(1.0), F.lit(0.0)), apply_step
        )

    def rate(self, membership: Column) -> Column:
        """Return the document's sampling rate (expected number of copies), or 0 if it has no tokens."""
        return F.when(
            membership.n_tokens > 0, self.state(membership.posteriors).rate
        ).otherwise(0.0)


def _rate_state(rate: Column, delta: Column, momentum: Column) -> Column:
    return F.struct(
        rate.alias("rate"), delta.alias("moved"), (rate + momentum).alias("ahead")
    )


def _domain_totals(profiles: DataFrame, plan: RatePlan, n_domains: int) -> np.ndarray:
    """Return per-domain token counts, expected tokens at the current and lookahead rates, and weighted squared updates."""
    states = profiles.select(
        "n_tokens", "posteriors", F.inline(F.array(plan.state(profiles.posteriors)))
    )
    states = states.selectExpr("*", "posexplode(posteriors) AS (domain, posterior)")
    sums = (
        F.expr(f"sum(n_tokens * posterior * {factor})")
        for factor in ("1", "rate", "ahead", "moved * moved")
    )
    totals = np.zeros((n_domains, 4))
    for domain, *values in states.groupBy("domain").agg(*sums).collect():
        totals[domain] = values
    return totals.T


def _target_shares(
    config: MixtureConfig, domains: list[str], sizes: np.ndarray
) -> np.ndarray:
    if config.weights is None:
        weights = np.where(sizes > 0, sizes**config.flattening, 0)
    else:
        weights = np.array([config.weights.get(domain, 0) for domain in domains], float)
        if (
            config.weights.keys() - set(domains)
            or weights.min() < 0
            or not weights.any()
        ):
            raise ValueError(
                f"Weights must be for the domains {domains}, none negative and not all 0."
            )
    return weights / weights.sum()


def fit_rates(
    memberships: DataFrame, domains: list[str], config: MixtureConfig = MixtureConfig()
) -> RatePlan:
    """Fit sampling rates from a DataFrame of ``n_tokens`` and ``posteriors``."""
    plan = RatePlan(config, [], {}, {})
    with Scratch(memberships.sparkSession) as scratch:
        profiles = scratch.stage(
            memberships.groupBy("posteriors").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        sizes, expected, lookahead, squared_deltas = _domain_totals(
            profiles, plan, len(domains)
        )
        if not sizes.any():
            return plan
        targets = config.budget * sizes.sum() * _target_shares(config, domains, sizes)
        while (
            len(plan.steps) < config.max_steps
            and squared_deltas.sum() > sizes.sum() * config.tolerance**2
        ):
            residuals = np.divide(
                lookahead - targets, sizes, out=np.zeros(len(sizes)), where=sizes > 0
            )
            # Round so that floating-point summation order across tasks does not affect the rates.
            plan.steps.append(
                [len(plan.steps) / (len(plan.steps) + 3), *residuals.round(9).tolist()]
            )
            _, expected, lookahead, squared_deltas = _domain_totals(
                profiles, plan, len(domains)
            )
    return plan._replace(
        target_tokens=dict(zip(domains, targets.tolist())),
        expected_tokens=dict(zip(domains, expected.tolist())),
    )


def _deterministic_uniform(seed: int) -> Column:
    """Return a hash-based uniform value in [0, 1) per document, so task retries produce the same sample."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / 2**53


def _sample_copy_count(rate: Column, uniform_draw: Column) -> Column:
    return F.floor(rate + uniform_draw).cast("int")


def document_rates(
    documents: DataFrame,
    model: DomainModel,
    config: MixtureConfig = MixtureConfig(),
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, most likely ``domain``, ``posteriors``, ``rate`` and sampled ``n_copies``.

    ``target_tokens`` and ``expected_tokens`` are totals for that domain and show whether its target was met.
    Ties are broken by domain name. Duplicate rows are all counted and sampled identically.
    """
    membership = model.membership(F.col("text")).alias("membership")
    classified = stage(
        documents.select(
            "doc_id", _deterministic_uniform(seed).alias("draw"), membership
        )
    )
    plan = fit_rates(classified.select("membership.*"), model.domains, config)
    posteriors = classified.membership.posteriors
    top_domain_idx = (F.array_position(posteriors, F.array_max(posteriors)) - 1).cast(
        "int"
    )

    def get_domain_total(token_totals: dict[str, float]) -> Column:
        return F.round(
            F.lit([token_totals.get(domain, 0.0) for domain in model.domains])[
                top_domain_idx
            ]
        ).cast("long")

    return classified.withColumn("rate", plan.rate(classified.membership)).select(
        "doc_id",
        "membership.n_tokens",
        F.lit(model.domains)[top_domain_idx].alias("domain"),
        F.arrays_zip(
            F.lit(model.domains).alias("domain"), posteriors.alias("posterior")
        ).alias("posteriors"),
        "rate",
        _sample_copy_count(F.col("rate"), F.col("draw")).alias("n_copies"),
        get_domain_total(plan.target_tokens).alias("target_tokens"),
        get_domain_total(plan.expected_tokens).alias("expected_tokens"),
    )


def mix_documents(
    documents: DataFrame,
    model: DomainModel,
    config: MixtureConfig = MixtureConfig(),
    seed: int = 0,
) -> DataFrame:
    """Repeat each row ``n_copies`` times, as sampled by :func:`document_rates`, numbering the copies from 1 in ``epoch``.

    Any existing ``epoch`` column is replaced. Texts are classified twice (to fit and to sample) and never shuffled.
    """
    membership = model.membership(F.col("text")).alias("membership")
    plan = fit_rates(
        documents.select(membership).select("membership.*"), model.domains, config
    )
    classified = documents.drop("epoch").select(
        F.struct("*").alias("document"),
        _deterministic_uniform(seed).alias("draw"),
        membership,
    )
    copies = F.array_repeat(
        F.lit(True),
        _sample_copy_count(plan.rate(classified.membership), classified.draw),
    )
    return classified.select("document", F.posexplode(copies)).selectExpr(
        "document.*", "pos + 1 AS epoch"
    )
