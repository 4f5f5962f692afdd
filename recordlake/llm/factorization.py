"""A factorization machine (Rendle, 2010) over documents as sets of hashed terms, trained within a single task.

Each term has a linear weight and a short vector of latent factors. Each pair of terms in a document adds the inner
product of their vectors to the log odds. Every term in the training data is used, even if it is not predictive alone.
A ridge (L2) penalty shrinks the factors, and a lasso (L1) penalty zeroes out unneeded parameters to keep models small.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

RIDGE = 1.0
# A weight's L1 penalty is a constant plus a part that scales with its gradient noise. It is doubled for factors.
LASSO, LASSO_PER_ROOT_OF_TEXTS = 0.2, 0.05
# The first step of each round updates all terms. Later steps skip terms whose parameters are all zero.
ROUNDS, STEPS_PER_ROUND = 6, 30

_FIRST_FACTORS = 0.2
_FIRST_STEP = 0.01
_STEP_LIMITS = (0.001, 0.5)
# Step size multipliers for when the gradient sign has flipped, is zero, or is unchanged.
_STEP_SIZE_FACTORS = np.array([0.5, 1.0, 1.2], np.float32)


class FactorizationMachine(NamedTuple):
    """A weight and a row of factors for each hash in ``terms``, sorted ascending. All other terms are implicitly zero."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, doc_indices: np.ndarray, term_indices: np.ndarray, num_docs: int
    ) -> np.ndarray:
        """Predict probabilities for ``num_docs`` documents, given as distinct (document index, term index) pairs."""
        return _sigmoid(
            self.bias
            + _log_odds(
                np.vstack([self.weights, self.factors.T]),
                doc_indices,
                term_indices,
                num_docs,
            )[0]
        )

    @classmethod
    def mean(cls, models: Sequence[Self]) -> Self:
        """Return the model of the same rank that best approximates the models' mean log odds.

        A model is invariant to rotation of its factors, so they cannot be averaged element-wise. Concatenating them
        gives the mean of all inner products, and the leading singular vectors retain the structure the models share.
        """
        terms = np.unique(np.concatenate([model.terms for model in models]))
        rank = models[0].factors.shape[1]
        weights = np.zeros(len(terms))
        factors = np.zeros((len(terms), len(models) * rank))
        for i, model in enumerate(models):
            term_indices = np.searchsorted(terms, model.terms)
            weights[term_indices] += model.weights / len(models)
            factors[term_indices, i * rank : (i + 1) * rank] = (
                model.factors / math.sqrt(len(models))
            )
        top_eigenvectors = np.linalg.eigh(factors.T @ factors).eigenvectors[:, -rank:]
        return cls(
            terms,
            sum(model.bias for model in models) / len(models),
            weights,
            factors @ top_eigenvectors,
        )


def fit(
    terms: np.ndarray,
    doc_indices: np.ndarray,
    term_indices: np.ndarray,
    labels: np.ndarray,
    rank: int,
    seed: int,
) -> FactorizationMachine:
    """Minimise the regularised logistic loss with resilient propagation (Rprop; Riedmiller and Braun, 1993).

    Each parameter has its own step size and uses only the sign of its gradient, so rare terms are learned as fast as
    common ones. Row 0 of the parameter matrix holds the weights and the remaining rows hold the factors.
    """
    num_docs = len(labels)
    sqrt_doc_freq = np.sqrt(
        np.bincount(term_indices, minlength=len(terms)), dtype=np.float32
    )
    is_factor = (np.arange(rank + 1) > 0).astype(np.float32)[:, None]
    values = np.random.default_rng(seed).standard_normal(
        (rank + 1, len(terms)), np.float32
    )
    params = _RpropParameters(
        values * is_factor * (_FIRST_FACTORS / math.sqrt(num_docs or 1) * sqrt_doc_freq)
    )
    bias = _RpropParameters(
        np.array([[math.log((labels.sum() + 0.1) / (num_docs - labels.sum() + 0.9))]])
    )

    for _ in range(ROUNDS if len(terms) else 0):
        active = np.arange(len(terms))
        active_doc_indices = doc_indices
        active_term_indices = term_indices
        for _ in range(STEPS_PER_ROUND):
            values = params.values[:, active]
            log_odds, factor_sums = _log_odds(
                values, active_doc_indices, active_term_indices, num_docs
            )
            errors = _sigmoid(bias.values[0] + log_odds) - labels
            gradients = np.empty_like(values)
            for row, doc_gradients in enumerate((errors, *errors * factor_sums)):
                gradients[row] = np.bincount(
                    active_term_indices, doc_gradients[active_doc_indices], len(active)
                )
            # Exclude each term's interaction with itself.
            gradients[1:] += (RIDGE - gradients[0]) * values[1:]
            lasso = (1 + is_factor) * (
                LASSO + LASSO_PER_ROOT_OF_TEXTS * sqrt_doc_freq[active]
            )
            gradients += np.where(
                values == 0,
                np.clip(-gradients, -lasso, lasso),
                np.copysign(lasso, values),
            )

            updated = values - params.step(gradients, active)
            params.values[:, active] = updated = np.where(
                updated * values < 0, 0, updated
            )
            bias.values -= bias.step(errors.sum(keepdims=True)[None], [0])
            if (is_nonzero := updated.any(axis=0)).sum() < 0.8 * len(active):
                mask = is_nonzero[active_term_indices]
                active = active[is_nonzero]
                active_doc_indices = active_doc_indices[mask]
                active_term_indices = (np.cumsum(is_nonzero) - 1)[
                    active_term_indices[mask]
                ]

    nonzero_indices = np.flatnonzero(params.values.any(axis=0))
    nonzero_indices = nonzero_indices[np.argsort(terms[nonzero_indices])]
    values = params.values[:, nonzero_indices].astype(float)
    return FactorizationMachine(
        terms[nonzero_indices], bias.values.item(), values[0], values[1:].T
    )


class _RpropParameters:
    """Parameter values and their Rprop state: the size and direction of each one's last step."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self._sizes = np.full_like(values, _FIRST_STEP)
        self._directions = np.zeros(values.shape, np.int8)

    def step(
        self, gradients: np.ndarray, columns: np.ndarray | list[int]
    ) -> np.ndarray:
        """Return the update to subtract from ``columns``. A parameter skips one step when its gradient changes sign."""
        directions = np.sign(gradients).astype(np.int8)
        sign_products = directions * self._directions[:, columns]
        self._sizes[:, columns] = sizes = np.clip(
            self._sizes[:, columns] * _STEP_SIZE_FACTORS[sign_products + 1],
            *_STEP_LIMITS,
        )
        self._directions[:, columns] = directions = directions * (sign_products >= 0)
        return directions * sizes


def _log_odds(
    values: np.ndarray, doc_indices: np.ndarray, term_indices: np.ndarray, num_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's log odds, excluding the bias, and its factor sums.

    Squaring the sums counts every pairwise interaction twice and every self-interaction once.
    """
    factor_sums = np.array(
        [
            np.bincount(doc_indices, factors[term_indices], num_docs)
            for factors in values[1:]
        ]
    )
    adjusted_weights = values[0] - 0.5 * np.square(values[1:]).sum(axis=0)
    return (
        np.bincount(doc_indices, adjusted_weights[term_indices], num_docs)
        + 0.5 * np.square(factor_sums).sum(axis=0),
        factor_sums,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
