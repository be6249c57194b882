"""Minimises a smooth loss plus an L1 penalty with orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007)."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

# Number of recent steps used for the curvature estimate and the convergence check.
_HISTORY_SIZE = 10

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(
    loss_fn: Objective,
    initial_point: np.ndarray,
    penalties: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> np.ndarray:
    """Return the point that minimises the smooth loss plus `penalties @ abs(point)`.

    `loss_fn` returns the smooth loss and its gradient. Raises `ArithmeticError` if the loss is still decreasing by
    more than `tolerance` after `max_steps`.
    """

    def evaluate(x: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad = loss_fn(x)
        return loss + penalties @ np.abs(x), grad

    point, (loss, gradient) = initial_point, evaluate(initial_point)
    history = deque(maxlen=_HISTORY_SIZE)
    losses = deque([np.inf], maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        subgradient_at_zero = np.sign(gradient) * np.maximum(
            np.abs(gradient) - penalties, 0
        )
        pseudo_gradient = np.where(
            point == 0, subgradient_at_zero, gradient + penalties * np.sign(point)
        )
        orthant = np.sign(np.where(point == 0, -pseudo_gradient, point))
        step = -_apply_inverse_hessian(pseudo_gradient, history, orthant != 0)
        while True:
            trial = np.where(
                ((point + step) * orthant > 0) | (penalties == 0), point + step, 0
            )
            trial_loss, trial_gradient = evaluate(trial)
            if (
                trial_loss <= loss + 1e-4 * pseudo_gradient @ (trial - point)
                or not step.any()
            ):
                break
            step /= 2
        history.append((trial - point, trial_gradient - gradient))
        point, loss, gradient = trial, trial_loss, trial_gradient
        if losses[0] - loss <= tolerance:
            return point
        losses.append(loss)
    raise ArithmeticError(f"the loss has not settled after {max_steps} steps")


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple], free_mask: np.ndarray
) -> np.ndarray:
    """Multiply `gradient` by the L-BFGS inverse Hessian estimate for the free variables (two-loop recursion)."""
    pairs = [
        (s * free_mask, y * free_mask)
        for s, y in history
        if (s * free_mask) @ y > 1e-30
    ]
    direction, alphas = gradient.copy(), []
    for s, y in reversed(pairs):
        alphas.append(s @ direction / (s @ y))
        direction -= alphas[-1] * y
    for s, y in pairs[-1:]:
        direction *= s @ y / (y @ y)
    for (s, y), alpha in zip(pairs, reversed(alphas)):
        direction += (alpha - y @ direction / (s @ y)) * s
    return direction
