"""A linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is the sum of the unary scores of the positions labelled 1, plus a coupling (pairwise
weight) for each adjacent pair labelled 1. Any transition matrix can be expressed this way. A zero coupling makes the
two sides independent, so multiple sequences can be concatenated and processed as one array.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starhaul.llm import blocks

# Link type for the first position of a sequence, which has no predecessor.
NO_LINK = 0

_MAX_SCORE = 50.0


class ChainModel(NamedTuple):
    """CRF parameters: one weight per named feature and one coupling per type of link between adjacent positions."""

    features: pa.Array
    weights: np.ndarray
    couplings: np.ndarray

    def scores(self, feature_lists: pa.Array) -> np.ndarray:
        """Sum the weights of each feature list. Unknown features have zero weight."""
        names, offsets = blocks.flatten_lists(feature_lists)
        feature_ids = pc.index_in(names, self.features).fill_null(-1).to_numpy()
        return np.bincount(
            blocks.segment_ids(offsets),
            np.append(self.weights, 0.0)[feature_ids],
            len(feature_lists),
        )


def fit_chain(
    feature_lists: pa.Array,
    link_types: np.ndarray,
    labels: np.ndarray,
    num_link_types: int,
    l2_penalty: float,
) -> ChainModel:
    """Fit a CRF by maximising the log-likelihood of ``labels`` minus ``l2_penalty`` times half the squared L2 norm.

    Each position has a feature list and a link type to its predecessor. ``num_link_types`` includes ``NO_LINK``.
    """
    names, offsets = blocks.flatten_lists(feature_lists)
    encoded = names.dictionary_encode()
    feature_ids = encoded.indices.to_numpy().astype(np.intp)
    positions = blocks.segment_ids(offsets)
    labels = labels.astype(float)
    pair_labels = labels * np.roll(labels, 1)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        couplings = parameters[:num_link_types][link_types]
        weights = parameters[num_link_types:]
        scores = np.bincount(positions, weights[feature_ids], len(labels))
        unary, forward_messages, backward_messages = _forward_backward_factors(
            scores, couplings
        )
        forward = unary * forward_messages
        backward = unary * backward_messages
        prev_forward = np.roll(forward, 1)
        joint = prev_forward * backward * np.exp(couplings)
        pair_errors = (joint / (1 + prev_forward + backward + joint) - pair_labels) * (
            link_types != NO_LINK
        )
        errors = (
            forward * backward_messages / (1 + forward * backward_messages) - labels
        )
        gradients = (
            np.bincount(link_types, pair_errors, num_link_types),
            np.bincount(feature_ids, errors[positions], len(weights)),
        )
        loss = np.log1p(forward).sum() - scores @ labels - couplings @ pair_labels
        return (
            loss + l2_penalty / 2 * parameters @ parameters,
            np.concatenate(gradients) + l2_penalty * parameters,
        )

    solution = minimize_lbfgs(
        loss_and_gradient, np.zeros(num_link_types + len(encoded.dictionary))
    )
    return ChainModel(
        encoded.dictionary, solution[num_link_types:], solution[:num_link_types]
    )


def compute_marginals(scores: np.ndarray, couplings: np.ndarray) -> np.ndarray:
    """Compute the marginal probability of label 1 at each position with the forward-backward algorithm.

    ``couplings[i]`` is the pairwise weight between positions ``i - 1`` and ``i``.
    """
    unary, forward_messages, backward_messages = _forward_backward_factors(
        scores, couplings
    )
    odds = unary * forward_messages * backward_messages
    return odds / (1 + odds)


def viterbi(scores: Sequence[float], couplings: Sequence[float]) -> list[bool]:
    """Return the highest-scoring label sequence, breaking ties in favour of label 0."""
    # The margin at each position is the score of the best path ending in 1 minus that of the best path ending in 0.
    margins, margin = [], 0.0
    for score, coupling in zip(scores, couplings, strict=True):
        margin = score + max(margin + coupling, 0.0) - max(margin, 0.0)
        margins.append(margin)
    labels, transition_score = [], 0.0
    for margin, coupling in zip(reversed(margins), reversed(couplings), strict=True):
        labels.append(margin + transition_score > 0)
        transition_score = coupling if labels[-1] else 0.0
    return labels[::-1]


def _forward_backward_factors(
    scores: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the factors of each position's odds of label 1: unary potential, forward message and backward message."""
    unary = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    pairwise = np.exp(np.clip(couplings[1:], -_MAX_SCORE, _MAX_SCORE))
    ones = np.ones(len(pairwise))
    forward_messages = _solve_message_recurrence(
        unary[:-1] * pairwise, ones, unary[:-1]
    )
    backward_messages = _solve_message_recurrence(
        (unary[1:] * pairwise)[::-1], ones, unary[1:][::-1]
    )[::-1]
    return unary, forward_messages[: len(unary)], backward_messages[: len(unary)]


def _solve_message_recurrence(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> np.ndarray:
    """Solve the message recurrence ``x[0] = 1``, ``x[i + 1] = (a[i] x[i] + b[i]) / (c[i] x[i] + 1)``.

    Two steps compose into one of the same form, so the even-indexed values come from a subproblem half the size.
    """
    values = np.ones(len(a) + 1)
    if len(a) > 1:
        even = slice(0, len(a) - 1, 2)
        odd = slice(1, None, 2)
        scale = 1 / (c[odd] * b[even] + 1)
        values[::2] = _solve_message_recurrence(
            (a[odd] * a[even] + b[odd] * c[even]) * scale,
            (a[odd] * b[even] + b[odd]) * scale,
            (c[odd] * a[even] + c[even]) * scale,
        )
    values[1::2] = (a[::2] * values[:-1:2] + b[::2]) / (c[::2] * values[:-1:2] + 1)
    return values


def minimize_lbfgs(
    objective: Callable,
    point: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Return the minimiser of a strictly convex function, using L-BFGS with a backtracking line search."""
    history = deque(maxlen=8)
    loss, gradient = objective(point)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= tolerance * max(loss, 1.0):
            break
        while not (trial := objective(point + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        point, (loss, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
