"""BFGS optimizer for smooth convex loss functions with few parameters."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    loss_fn: Loss, initial_params: np.ndarray, tolerance: float = 1e-8
) -> np.ndarray:
    """Minimize ``loss_fn`` using BFGS with a backtracking line search.

    Stops when the expected relative decrease falls below ``tolerance``. ``loss_fn`` must be
    strictly convex and return the loss and its gradient.
    """
    params = initial_params.astype(float)
    inv_hessian = np.eye(len(initial_params))
    loss, grad = loss_fn(params)
    while True:
        step = -inv_hessian @ grad
        while (expected_decrease := -grad @ step) > tolerance * max(abs(loss), 1):
            next_loss, next_grad = loss_fn(params + step)
            if next_loss <= loss - 1e-4 * expected_decrease:
                break
            step /= 2
        else:
            return params
        grad_diff = next_grad - grad
        projection = np.eye(len(params)) - np.outer(step, grad_diff) / (
            step @ grad_diff
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_diff
        )
        params = params + step
        loss = next_loss
        grad = next_grad
