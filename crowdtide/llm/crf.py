"""Batched inference for a linear-chain conditional random field (CRF).

Sequences are concatenated into one emission score matrix, with a row per token and a column per label. Both algorithms
are vectorized across sequences, so the Python loop scales with the longest sequence rather than the total token count.
Decoding first splits long sequences at tokens whose label is certain, shortening the loop without changing the result.
"""

import numpy as np

from crowdtide.llm.words import lengths_to_offsets

# Interval between candidate split points, and the context window on each side of one, both in tokens.
PIECE_TOKENS, _REACH = 512, 6


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each token's label on the highest-scoring path through its sequence. Ties go to the lower label."""
    emissions, lengths = split_at_certain_labels(emissions, transitions, lengths)
    steps = _steps(lengths)
    scores: list[np.ndarray] = []
    for tokens in steps:
        score = emissions.take(tokens, axis=0).T.copy()
        if scores:
            score += (scores[-1][:, None, : len(tokens)] + transitions[:, :, None]).max(
                axis=0
            )
        scores.append(score)

    labels = np.zeros(len(emissions), np.intp)
    next_labels = np.zeros(0, np.intp)
    for tokens, score in zip(reversed(steps), reversed(scores)):
        score[:, : len(next_labels)] += transitions.take(next_labels, axis=1)
        labels[tokens] = next_labels = score.argmax(axis=0)
    return labels


def marginals(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label probabilities and expected transition counts with the forward-backward algorithm."""
    steps = _steps(lengths)
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    alpha = exp_emissions.copy()
    beta = np.ones_like(exp_emissions)
    expected_counts = np.zeros_like(exp_transitions)
    scales = np.ones((len(exp_emissions), 1))
    for step, tokens in enumerate(steps):
        unscaled_alpha = exp_emissions[tokens] * (
            alpha[tokens - 1] @ exp_transitions if step else 1
        )
        scales[tokens] = unscaled_alpha.sum(axis=1, keepdims=True)
        alpha[tokens] = unscaled_alpha / scales[tokens]
    for tokens in reversed(steps[1:]):
        weighted_beta = exp_emissions[tokens] * beta[tokens] / scales[tokens]
        beta[tokens - 1] = weighted_beta @ exp_transitions.T
        expected_counts += alpha[tokens - 1].T @ weighted_beta
    return alpha * beta, expected_counts * exp_transitions


def split_at_certain_labels(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split long sequences without changing their Viterbi paths, and return the new emissions and lengths.

    A token's label is certain if it outscores all others regardless of the labels at both ends of its context window.
    Later tokens then depend only on that label. A sequence with no certain label is not split.
    """
    offsets = lengths_to_offsets(lengths)
    long_seqs = np.flatnonzero(lengths > PIECE_TOKENS + _REACH)
    if not len(long_seqs):
        return emissions, lengths
    positions = np.concatenate(
        [
            np.arange(offsets[n] + PIECE_TOKENS, offsets[n + 1] - _REACH, PIECE_TOKENS)
            for n in long_seqs
        ]
    )
    terms = [
        _best_context_scores(emissions, transitions, positions, side=-1),
        emissions[positions, None, :],
        _best_context_scores(emissions, transitions.T, positions, side=1),
    ]
    best_labels = sum(term[:, 0] for term in terms).argmax(axis=1)
    margins = sum(
        (term - np.take_along_axis(term, best_labels[:, None, None], axis=2)).max(
            axis=1
        )
        for term in terms
    )
    is_certain = (margins >= 0).sum(axis=1) == 1
    split_points = positions[is_certain]
    labels = best_labels[is_certain]

    constrained_emissions = emissions.copy()
    constrained_emissions[split_points] = -np.inf
    constrained_emissions[split_points, labels] = 0
    constrained_emissions[split_points + 1] += transitions[labels]
    return constrained_emissions, np.diff(np.union1d(offsets, split_points + 1))


def _best_context_scores(
    emissions: np.ndarray, transitions: np.ndarray, positions: np.ndarray, side: int
) -> np.ndarray:
    """Return the best path score for each label pair between each position and the token ``_REACH`` away on ``side``."""
    best_scores = transitions
    for distance in range(_REACH - 1, 0, -1):
        path_scores = best_scores + emissions[positions + side * distance, None, :]
        best_scores = (path_scores[:, :, :, None] + transitions).max(axis=2)
    return best_scores


def _steps(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each time step, longest sequence first, so active sequences always form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(active_counts.tolist())]
