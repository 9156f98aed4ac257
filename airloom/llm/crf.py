"""A linear-chain conditional random field (CRF) that tags each word 0 or 1.

The score of a tag sequence is the sum of the feature weights of words tagged 1, plus a transition weight for each
adjacent pair tagged 1. With two tags, that single weight and the bias parameterize the whole transition matrix.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from airloom.llm.words import TokenizedTexts, mix_bits

STEM_LENGTHS = range(3, 11)
SLOT_BITS = 21
# Prior log-odds: about one word in 3,000 is tagged 1.
PRIOR_BIAS = -8.0
_MAX_LOG_ODDS = 30


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Run L-BFGS from zero until convergence. `loss_fn` must be strictly convex and return (loss, gradient)."""
    params = np.zeros(num_params)
    history = deque(maxlen=5)
    loss, gradient = loss_fn(params)
    while gradient.any():
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        param_delta, grad_delta = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        history.append((step, trial[1] - gradient))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= tolerance * max(loss, 1):
            break
    return params


def _forward_messages(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the incoming message at each step of the recurrence m -> (a m + b) / (c m + 1), starting from m = 1.

    Two steps compose into one of the same form, so a recursive prefix scan replaces a loop over words with a few
    vectorized passes.
    """
    messages = np.ones(len(a))
    if len(a) > 1:
        a1, b1, c1 = a[::2], b[::2], c[::2]
        a2, b2, c2 = (
            np.append(coeffs[1::2], coeffs[: len(a) % 2]) for coeffs in (a, b, c)
        )
        scale = c2 * b1 + 1
        even = _forward_messages(
            (a2 * a1 + b2 * c1) / scale, (a2 * b1 + b2) / scale, (c2 * a1 + c1) / scale
        )
        messages[::2], messages[1::2] = (
            even,
            ((a1 * even + b1) / (c1 * even + 1))[: len(a) // 2],
        )
    return messages


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the unary marginals P(y[i] = 1), pairwise marginals P(y[i] = y[i + 1] = 1) and log partition function.

    `transitions[i]` links word i to the next. It is 0 at the end of a text, which makes the texts independent.
    """
    odds, edge_potentials = (
        np.exp(np.clip(logits, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        for logits in (scores, transitions)
    )
    ones = np.ones(len(odds))
    forward = odds * _forward_messages(odds * edge_potentials, ones, odds)
    backward = (
        odds
        * _forward_messages(
            (odds * np.roll(edge_potentials, 1))[::-1], ones, odds[::-1]
        )[::-1]
    )
    next_backward = np.roll(backward, -1)
    joint = forward * edge_potentials * next_backward
    normalizer = 1 + forward + next_backward + joint
    return (forward + joint) / normalizer, joint / normalizer, np.log1p(forward).sum()


def _has_next_word(words: TokenizedTexts) -> np.ndarray:
    return np.diff(words.owners, append=-1) == 0


def _feature_indices(words: TokenizedTexts) -> list[np.ndarray]:
    """Return hashed feature indices for each word, its two neighbours and its stems."""
    word_hashes = words.hashes()
    has_next = _has_next_word(words)
    features = [
        word_hashes,
        np.roll(word_hashes * has_next, 1),
        np.roll(word_hashes, -1) * has_next,
        *map(words.hashes, STEM_LENGTHS),
    ]
    multipliers = mix_bits(np.arange(1, len(features) + 1, dtype=np.uint64)) | 1
    return [
        ((feature * multiplier) >> (64 - SLOT_BITS)).astype(np.int32)
        for feature, multiplier in zip(features, multipliers)
    ]


class Tagger(NamedTuple):
    weights: np.ndarray
    bias: float
    transition: float

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability of tag 1 for each word, given its whole text."""
        scores = sum(
            (self.weights[indices] for indices in _feature_indices(words)),
            np.float64(self.bias),
        )
        return forward_backward(scores, self.transition * _has_next_word(words))[0]


def fit_tagger(
    words: TokenizedTexts, tags: np.ndarray, l2_penalty: float = 1.0
) -> Tagger:
    """Fit the CRF by maximum likelihood with L2 regularization."""
    feature_indices = _feature_indices(words)
    has_next = _has_next_word(words)
    active_mask = np.zeros(2**SLOT_BITS, bool)
    active_mask[np.concatenate(feature_indices)] = True
    dense_index = np.cumsum(active_mask) - 1
    num_features = int(active_mask.sum())
    columns = [dense_index[indices] for indices in feature_indices]
    num_positive_pairs = (tags * np.roll(tags, -1) * has_next).sum()

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, transition = params[num_features:]
        scores = np.minimum(
            sum(params[column] for column in columns) + PRIOR_BIAS + bias, _MAX_LOG_ODDS
        )
        marginals, pair_marginals, log_partition = forward_backward(
            scores, transition * has_next
        )
        residuals = marginals - tags
        weight_gradient = sum(
            np.bincount(column, residuals, num_features) for column in columns
        )
        gradient = np.append(
            weight_gradient,
            [residuals.sum(), pair_marginals[has_next].sum() - num_positive_pairs],
        )
        log_likelihood = (
            (scores * tags).sum()
            + min(transition, _MAX_LOG_ODDS) * num_positive_pairs
            - log_partition
        )
        return (
            l2_penalty / 2 * np.square(params).sum() - log_likelihood,
            gradient + l2_penalty * params,
        )

    best_params = minimize(compute_loss_and_gradient, num_features + 2, tolerance=1e-3)
    weights = np.zeros(2**SLOT_BITS, np.float32)
    weights[active_mask] = best_params[:num_features]
    return Tagger(
        weights, PRIOR_BIAS + best_params[num_features], best_params[num_features + 1]
    )
