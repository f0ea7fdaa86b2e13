"""Resample a corpus to target domain weights when documents have soft domain assignments.

A document with t tokens, posteriors p and sampling rate r contributes an expected r * t * p tokens to the domains. The
rates are fitted by least squares on the residuals between those totals and their targets, using projected gradient
descent: each step moves all rates against the gradient and clips them to their bounds.

A document's gradient is the dot product of its posteriors with one small vector per step. Those vectors are the only
state, so each task recomputes its documents' rates and no state is lost if an executor fails. Each step is a single
pass that evaluates several scalings of the gradient and returns a few small aggregates for each. The best is applied.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.llm.frames import prepare_document_lookup, join_lookup, temp_column_name

log = logging.getLogger(__name__)

# Treat the projected gradient as zero once a step moves at most this fraction of each domain's allowed token error.
_STATIONARITY_TOLERANCE = 0.03

# Divisors of the safe step size. Rates at their bounds do not move, so the optimal step can be much larger.
_DAMPING_FACTORS = 0.25 ** np.arange(8)

# When domain overlap limits the total, stay up to this fraction below the limit, where convergence would be slow.
_MARGIN = 0.02


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as gradient steps, with each domain's available, target and expected tokens."""

    domains: Sequence[str]
    available: np.ndarray
    targets: np.ndarray
    expected: np.ndarray
    initial_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute sampling rates for the given posteriors by replaying the gradient steps."""
        rates = np.full(len(posteriors), self.initial_rate)
        for gradient in self.steps:
            rates = self.stepped(rates, posteriors, gradient)
        return rates

    def stepped(
        self, rates: np.ndarray, posteriors: np.ndarray, gradient: np.ndarray
    ) -> np.ndarray:
        """Return the rates after one projected gradient step."""
        return np.clip(
            rates - np.einsum("ij,j->i", posteriors, gradient), 0, self.max_rate
        )

    def allowed(self, tolerance: float) -> np.ndarray:
        """Return each domain's allowed deviation from its target, in tokens."""
        return tolerance * np.where(self.targets > 0, self.targets, self.targets.sum())

    def is_met(self, tolerance: float) -> bool:
        """Check whether every domain is within ``tolerance`` of its target."""
        return bool(
            (abs(self.expected - self.targets) <= self.allowed(tolerance)).all()
        )

    def report(self) -> dict[str, dict[str, float]]:
        """Return each domain's available, target and expected token counts."""
        tokens = np.column_stack([self.available, self.targets, self.expected]).tolist()
        return {
            name: dict(zip(("available", "target", "expected"), row))
            for name, row in zip(self.domains, tokens)
        }


def fit_mixture(
    docs: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float] | None = None,
    *,
    exponent: float = 0.7,
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    min_kept_share: float = 0.0,
    tolerance: float = 1e-3,
    tokens_col: str = "n_tokens",
) -> Mixture:
    """Fit a sampling rate from 0 to ``max_rate`` for each row of ``docs``, given its ``posteriors`` over ``domains``.

    ``weights`` are relative domain targets; unlisted domains get 0. If omitted, a domain's weight is its current token
    count raised to ``exponent``, which upweights small domains. ``total_tokens`` defaults to the corpus size or, if
    smaller, to within 2% of the largest feasible total for these weights. A domain so small that it would push the
    total below ``min_kept_share`` of the corpus does not limit the total: it is sampled as much as possible and stays
    under target, and a warning is logged.

    Gradient descent starts from uniform rates and runs until every domain is within ``tolerance`` of its target or the
    projected gradient vanishes. In the latter case the targets are infeasible, so the closest mixture is returned with
    a warning. Domains without tokens are excluded, so empty input has no targets. Rows with a null or negative token
    count, or without one posterior per domain, contribute nothing. Duplicate rows are each counted, and equal
    posteriors get equal rates.
    """
    if (
        max_rate <= 0
        or min((weights or {}).values(), default=0) < 0
        or set(weights or ()) - set(domains)
    ):
        raise ValueError(
            f"max_rate must be positive, and weights must be nonnegative and for some of {list(domains)}."
        )
    if not 0 <= min_kept_share <= 1:
        raise ValueError("min_kept_share must be from 0 to 1.")
    n_domains = len(domains)
    tokens = F.greatest(F.col(tokens_col).cast("double"), F.lit(0.0))
    with runtime.scratch_tables(docs.sparkSession) as save:
        features = save(
            docs.select(
                tokens.alias("tokens"),
                _posteriors_or_zeros(n_domains).alias("posteriors"),
            )
        )
        gram = _sum_over_batches(
            features,
            n_domains,
            lambda tokens, posteriors: (posteriors.T * tokens) @ posteriors,
        )
        available = gram.sum(axis=1)
        domain_weights = (
            available**exponent
            if weights is None
            else np.array([weights.get(name, 0.0) for name in domains])
        )
        targets = _compute_token_targets(
            available, domain_weights, total_tokens, max_rate
        )
        min_total = (
            min_kept_share * available.sum() if total_tokens is None else total_tokens
        )
        if total_tokens is None and 0 < targets.sum() < min_total:
            uncapped = _scale_up_targets(targets, available, max_rate, min_kept_share)
            targets = np.minimum(uncapped, max_rate * available)
            min_total = targets.sum()
            capped_domains = [
                name
                for name, is_capped in zip(
                    domains, targets < (1 - tolerance) * uncapped
                )
                if is_capped
            ]
            if capped_domains:
                log.warning(
                    "%s have too few tokens for their weights and stay short.",
                    capped_domains,
                )
        rate = (
            float(min(targets.sum() / available.sum(), max_rate))
            if available.any()
            else min(1.0, max_rate)
        )
        initial = Mixture(
            list(domains), available, targets, rate * available, rate, max_rate
        )
        mixture = _descend(features, initial, gram, tolerance, min_total)
        if targets.any() and not mixture.targets.any():
            # The weights are infeasible at any useful total, so fall back to the closest full-size mixture.
            mixture = _descend(features, initial, gram, tolerance, targets.sum())
    if not mixture.is_met(tolerance):
        log.warning(
            "At best %s get %s tokens, not %s.",
            domains,
            mixture.expected.round(),
            mixture.targets.round(),
        )
    return mixture


def with_sampling_rates(
    docs: DataFrame, mixture: Mixture, *, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Add each row's sampling ``rate`` and its number of ``copies``, an unbiased stochastic rounding of the rate.

    The random draw is a hash of ``seed`` and the id, so it is the same across task retries and for rows with the same
    id. Rows with a null id use ``text_hash`` if that column exists. Existing ``rate`` and ``copies`` columns are
    overwritten.
    """
    n_domains = len(mixture.domains)

    @F.arrow_udf("double")
    def compute_rates(posteriors: pa.Array) -> pa.Array:
        return pa.array(
            mixture.rates(posteriors.flatten().to_numpy().reshape(-1, n_domains))
        )

    fallback_keys = (
        [F.when(F.col(id_col).isNull(), F.col("text_hash"))]
        if "text_hash" in docs.columns
        else []
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, *fallback_keys), 11)
        / 2**53
    )
    docs_with_rates = docs.withColumn(
        "rate", compute_rates.asNondeterministic()(_posteriors_or_zeros(n_domains))
    )
    return docs_with_rates.withColumn("copies", F.floor(F.col("rate") + uniform_draw))


def resample(
    docs: DataFrame,
    sampling_plan: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Emit each document as many times as its ``copies`` in ``sampling_plan``, using the maximum if several rows match.

    The join key is the id, plus the ``xxhash64`` of the text if ``sampling_plan`` has a ``text_hash`` column.
    """
    join_keys = {id_col: F.col(id_col)} | (
        {"text_hash": F.xxhash64(text_col)}
        if "text_hash" in sampling_plan.columns
        else {}
    )
    copies_col = temp_column_name()
    counts = sampling_plan.groupBy(*join_keys).agg(
        F.max("copies").cast("int").alias(copies_col)
    )
    joined = join_lookup(
        docs,
        prepare_document_lookup(
            runtime.materialize(counts.filter(F.col(copies_col) > 0))
        ),
        join_keys,
        "inner",
    )
    return joined.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    ).drop(copies_col)


def _descend(
    features: DataFrame,
    initial: Mixture,
    gram: np.ndarray,
    tolerance: float,
    min_total: float,
) -> Mixture:
    """Run projected gradient descent until the targets are met or the rates converge.

    Infeasible targets are scaled down, but not below a total of ``min_total``. To detect them, each negated gradient is
    treated as a per-token value for each domain. Sampling every document of positive value at the maximum rate gives an
    upper bound on the total value, so targets whose value exceeds that bound are too large by at least that factor.
    """
    # Preconditioning residuals with the inverse Gram matrix makes 1 a safe step size regardless of domain imbalance.
    gram_inv, mixture, free_gram, max_scale = _pseudo_inverse(gram), initial, gram, 1.0
    while not mixture.is_met(tolerance) and mixture.targets.any():
        preconditioners = [gram_inv / damping for damping in _DAMPING_FACTORS]
        preconditioners += [
            _pseudo_inverse(free_gram + damping * (gram - free_gram))
            for damping in _DAMPING_FACTORS[1:]
        ]
        gradients = np.array(preconditioners) @ (mixture.expected - mixture.targets)
        expected, abs_change, limit_tokens, *gram_rows = _evaluate_steps(
            features, mixture, gradients
        ).swapaxes(0, 1)
        residuals = expected - mixture.targets
        best_index = np.argmin((residuals @ gram_inv * residuals).sum(axis=1))
        mixture = replace(
            mixture,
            expected=expected[best_index],
            steps=(*mixture.steps, gradients[best_index]),
        )
        free_gram = np.array(gram_rows)[:, best_index]

        target_values = -gradients @ initial.targets
        upper_bounds = -(gradients * limit_tokens).sum(axis=1)
        max_scale = min(
            [
                max_scale,
                *upper_bounds[target_values > 0] / target_values[target_values > 0],
            ]
        )
        scale = max(
            max_scale * max(max_scale, 1 - _MARGIN), min_total / initial.targets.sum()
        )
        if scale * initial.targets.sum() < (
            1 - tolerance / 2
        ) * mixture.targets.sum() and not mixture.is_met(tolerance):
            mixture = replace(
                mixture, targets=initial.targets * (scale if scale > tolerance else 0)
            )
        elif (
            abs_change[best_index]
            <= _STATIONARITY_TOLERANCE * mixture.allowed(tolerance)
        ).all():
            break
    return mixture


def _pseudo_inverse(gram: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(gram, rcond=1e-9, hermitian=True)


def _posteriors_or_zeros(n_domains: int) -> Column:
    is_valid = (F.size("posteriors") == n_domains) & F.forall(
        "posteriors", lambda posterior: posterior.between(0, 1)
    )
    return F.when(is_valid, F.col("posteriors").cast("array<double>")).otherwise(
        F.array_repeat(F.lit(0.0), n_domains)
    )


def _compute_token_targets(
    available: np.ndarray, weights: np.ndarray, total: float | None, max_rate: float
) -> np.ndarray:
    active = (available > 0) & (weights > 0)
    if not active.any():
        return np.zeros(len(available))
    shares = weights * active / weights[active].sum()
    return shares * (
        min(available.sum(), *(max_rate * available[active] / shares[active]))
        if total is None
        else total
    )


def _scale_up_targets(
    targets: np.ndarray, available: np.ndarray, max_rate: float, min_kept_share: float
) -> np.ndarray:
    """Scale up ``targets`` so that the sampled total is between ``min_kept_share`` of the corpus and its full size.

    Each domain bounds the total at the point where its tokens are exhausted. A bound that falls below the minimum total
    by some factor is reflected above it by the same factor, so a domain's influence fades gradually as it gets smaller.
    """
    capacity = max_rate * available
    min_total = min_kept_share * available.sum()
    factors = np.sort(capacity[targets > 0] / targets[targets > 0])
    totals = np.minimum(np.outer(factors, targets), capacity).sum(axis=1)
    return targets * np.interp(
        min(available.sum(), *np.maximum(totals, min_total**2 / totals)),
        totals,
        factors,
    )


def _evaluate_steps(
    features: DataFrame, mixture: Mixture, gradients: np.ndarray
) -> np.ndarray:
    """Compute per-domain statistics for each candidate gradient step.

    The rows for each candidate are the expected tokens, the summed absolute change in tokens, the tokens in the limit
    of an infinite step, and the Gram matrix of the documents whose updated rates are strictly within their bounds.
    """

    def compute_batch_stats(tokens: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        rates, stats = mixture.rates(posteriors), []
        for gradient in gradients:
            new_rates = mixture.stepped(rates, posteriors, gradient)
            is_free = (new_rates > 0) & (new_rates < mixture.max_rate)
            factors = [
                new_rates,
                abs(new_rates - rates),
                mixture.max_rate * (posteriors @ gradient < 0),
                *(posteriors.T * is_free),
            ]
            stats.append((tokens * np.array(factors)) @ posteriors)
        return np.array(stats)

    return _sum_over_batches(features, len(mixture.domains), compute_batch_stats)


def _sum_over_batches(
    features: DataFrame,
    n_domains: int,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch's tokens and posteriors, and return the element-wise sum of the results."""
    zeros = batch_fn(np.zeros(0), np.zeros((0, n_domains)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            batch_fn(
                batch["tokens"].to_numpy(),
                batch["posteriors"].flatten().to_numpy().reshape(-1, n_domains),
            )
            for batch in batches
        )
        yield pa.record_batch(
            {"cell": np.arange(zeros.size), "value": sum(partial_sums, zeros).ravel()}
        )

    # Decimal addition is exact, so the result does not depend on task completion order.
    total = F.sum(F.col("value").cast("decimal(28, 9)"))
    cell_totals = dict(
        features.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(total)
        .collect()
    )
    return np.array(
        [float(cell_totals.get(cell, 0)) for cell in range(zeros.size)]
    ).reshape(zeros.shape)
