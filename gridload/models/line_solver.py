"""Executor-side solver for ``convex_lines``: fits a line to weighted points."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_CUTS = 2000


@dataclass(frozen=True)
class Loss:
    """A convex loss whose derivative is bounded by ``-pull_down`` and ``pull_up``.

    If ``smooth``, it is half the squared residual until the derivative reaches those bounds (Huber
    loss); otherwise it is piecewise linear with a kink at 0 (pinball loss). ``relative_gap`` and
    ``absolute_gap`` are the convergence tolerances on the optimality gap.
    """

    pull_down: float
    pull_up: float
    smooth: bool
    relative_gap: float
    absolute_gap: float

    def evaluate(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss and its derivative for each residual."""
        if self.smooth:
            derivative = np.clip(residuals, -self.pull_down, self.pull_up)
            return derivative * (residuals - derivative / 2), derivative
        derivative = np.where(residuals >= 0, self.pull_up, -self.pull_down)
        return derivative * residuals, derivative

    def allowed_gap(self, min_loss: float) -> float:
        """Return how far a line's mean loss may exceed the minimum possible loss."""
        return max(self.relative_gap * min_loss, self.absolute_gap)


class Solution(NamedTuple):
    """A fitted line, its mean loss, and a lower bound (``floor``) on the optimal loss."""

    intercept: float
    slope: float
    loss: float
    floor: float


def solve_line(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray, loss: Loss
) -> Solution:
    """Minimise the mean loss with the ellipsoid method, to within 1% of the allowed gap.

    The method handles non-smooth losses, ties and collinear points, and certifies its optimality
    gap. Raises ``RuntimeError`` if it does not converge. If x is constant, the slope stays 0.
    """
    weights = counts / counts.sum()
    order = np.argsort(x)
    median = x[order[np.searchsorted(np.cumsum(weights[order]), 0.5)]]
    scale = weights @ np.abs(x - median) or 1.0
    z = (x - median) / scale
    weighted_design = np.vstack([weights, weights * z])

    centred = z - weights @ z
    initial_slope = weights @ (centred * y) / (weights @ centred**2 or 1.0)
    coefs = best_coefs = np.array([weights @ (y - initial_slope * z), initial_slope])
    best_loss = weights @ loss.evaluate(y - coefs[0] - coefs[1] * z)[0]
    lower_bound = 0.0
    # The loss bounds the mean absolute residual of both the initial and the optimal line. With z
    # centred on its median, that confines the difference of their coefficients to this circle.
    min_derivative = min(loss.pull_down, loss.pull_up)
    axes = (
        np.eye(2) * 5 * (best_loss / min_derivative + loss.smooth * min_derivative / 2)
    )

    for _ in range(_MAX_CUTS):
        losses, derivatives = loss.evaluate(y - coefs[0] - coefs[1] * z)
        mean_loss = weights @ losses
        descent = axes.T @ (weighted_design @ derivatives)
        descent_norm = np.hypot(*descent)
        if mean_loss < best_loss:
            best_coefs, best_loss = coefs, mean_loss
        lower_bound = max(lower_bound, mean_loss - descent_norm)
        if best_loss - lower_bound <= loss.allowed_gap(lower_bound) / 100:
            slope = best_coefs[1] / scale
            return Solution(
                best_coefs[0] - slope * median, slope, best_loss, lower_bound
            )
        step = axes @ descent / descent_norm
        coefs = coefs + step / 3
        axes = (
            (axes + (3**-0.5 - 1) * np.outer(step, descent / descent_norm))
            * 2
            * 3**-0.5
        )
    raise RuntimeError(f"the line does not converge within {_MAX_CUTS} cuts")
