"""Numerical routines for model fitting."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_STEP_LENGTHS = 0.5 ** np.arange(40)


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def minimise_lbfgs(
    objective: Objective,
    num_params: int,
    max_iterations: int = 150,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    params = np.zeros(num_params)
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_length in _STEP_LENGTHS:
            step = step_length * direction
            new_value, new_gradient = objective(params + step)
            if new_value <= value + _SUFFICIENT_DECREASE * (gradient @ step):
                break
        else:
            return params
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = value - new_value
        params = params + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    estimate, alphas = gradient.copy(), []
    for step, gradient_diff in reversed(history):
        alphas.append((step @ estimate) / (step @ gradient_diff))
        estimate -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    estimate *= (step @ gradient_diff) / (gradient_diff @ gradient_diff)
    for (step, gradient_diff), alpha in zip(history, reversed(alphas)):
        estimate += (alpha - (gradient_diff @ estimate) / (step @ gradient_diff)) * step
    return estimate
