"""A linear-chain conditional random field (CRF) with two states: bad (0) and good (1).

Chains are processed as a batch: their steps are concatenated, and `chain_ids` identifies each step's chain.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Prior log odds of the good state. The fit starts from and is regularized towards this value, so nothing is
# rejected without evidence.
_PRIOR_BIAS = 2.0
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ChainCrf:
    """Binary CRF in which `features @ weights + bias` scores the good state and `coupling` rewards equal neighbours."""

    weights: tuple[float, ...]
    bias: float
    coupling: float

    def marginals(self, features: np.ndarray, chain_ids: np.ndarray) -> np.ndarray:
        """Return each step's marginal probability of the good state, given its entire chain."""
        return _forward_backward(
            features @ np.array(self.weights) + self.bias, self.coupling, chain_ids
        )[0]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        chain_ids: np.ndarray,
        is_good: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> "ChainCrf":
        """Fit the CRF by maximum likelihood with L2 regularization."""
        feature_means = features.sum(axis=0) / max(len(features), 1)
        design_matrix = np.column_stack(
            [features - feature_means, np.ones(len(features))]
        )
        prior = np.concatenate([np.zeros(len(feature_means)), [_PRIOR_BIAS, 0]])
        agreements = np.count_nonzero(
            (chain_ids[1:] == chain_ids[:-1]) & (is_good[1:] == is_good[:-1])
        )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = design_matrix @ params[:-1]
            coupling = params[-1]
            deviation = params - prior
            marginals, expected_agreements, log_partition = _forward_backward(
                logits, coupling, chain_ids
            )
            loss = (
                log_partition
                - logits[is_good].sum()
                - coupling * agreements
                + l2_penalty * deviation @ deviation / 2
            )
            return (
                loss,
                np.append(
                    (marginals - is_good) @ design_matrix,
                    expected_agreements - agreements,
                )
                + l2_penalty * deviation,
            )

        *weights, bias, coupling = _minimize_lbfgs(loss_and_gradient, prior).tolist()
        return cls(tuple(weights), bias - float(feature_means @ weights), coupling)


def _forward_backward(
    logits: np.ndarray, coupling: float, chain_ids: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the good-state marginals, the expected number of equal adjacent states, and the log partition function."""
    log_normalizer = np.logaddexp(0, logits)
    emissions = np.exp(np.stack([-log_normalizer, logits - log_normalizer]))
    has_previous = np.diff(chain_ids, prepend=-1) == 0
    # State changes are not penalized at the start of a chain, which makes it independent of the previous chain.
    switch_weights = np.where(has_previous, np.exp(-coupling), 1.0)
    max_length = np.bincount(chain_ids).max(initial=0)
    forward = np.roll(_forward_filter(emissions, switch_weights, max_length), 1, axis=1)
    backward = _forward_filter(
        emissions[:, ::-1], np.roll(switch_weights, -1)[::-1], max_length
    )[:, ::-1]

    predicted = forward + switch_weights * forward[::-1]
    normalizer = (predicted * backward).sum(axis=0)
    agreement_probs = (forward * backward).sum(axis=0) / normalizer
    log_partition = (
        np.log((predicted * emissions).sum(axis=0)).sum()
        + log_normalizer.sum()
        + coupling * has_previous.sum()
    )
    return (
        predicted[1] * backward[1] / normalizer,
        agreement_probs[has_previous].sum(),
        log_partition,
    )


def _forward_filter(
    emissions: np.ndarray, switch_weights: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the probabilities of both states at each step, given the observations up to that step.

    Uses a prefix scan: each pass doubles the number of transfer matrices per product, so long chains need few passes.
    """
    products = np.array(
        [
            [emissions[0], switch_weights * emissions[1]],
            [switch_weights * emissions[0], emissions[1]],
        ]
    )
    stride = 1
    while stride < max_length:
        combined = np.einsum(
            "ijn,jkn->ikn", products[..., :-stride], products[..., stride:]
        )
        products[..., stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products[0] / products[0].sum(axis=0)


def _minimize_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Return the minimizer of a strictly convex function, using L-BFGS with steps of at most 1 per coordinate."""
    loss, gradient = loss_and_gradient(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    while True:
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )
        if -gradient @ step <= _TOLERANCE * (1 + abs(loss)):
            return params
        step = step / max(1.0, np.abs(step).max())
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
