"""Online robust linear regression (Huber loss, L2 penalty, inverse-scaling rate).

These are the per-row updates that run inside one grouped pandas function per symbol.
The model predicts ``intercept + coef . z`` on standardized features ``z``.  Each learned
row advances ``t`` by one and uses the rate ``eta0 / t ** power``; the gradient of the
Huber loss is the residual clipped to +-epsilon.  Rows are always learned one at a time in
order, so how rows are grouped into update batches never changes the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPSILON = 0.1  # Huber threshold
ALPHA = 1e-4  # L2 penalty
ETA0 = 0.01  # initial learning rate
POWER_T = 0.25  # inverse-scaling exponent
MAX_EPOCHS = 1000
TOL = 1e-3
N_ITER_NO_CHANGE = 5
SEED = 42


@dataclass
class LinearModel:
    coef: np.ndarray
    intercept: float
    t: int

    def predict(self, z: np.ndarray) -> np.ndarray:
        return z @ self.coef + self.intercept


def huber_loss(r: np.ndarray) -> np.ndarray:
    a = np.abs(r)
    return np.where(a <= EPSILON, 0.5 * r * r, EPSILON * a - 0.5 * EPSILON * EPSILON)


def learn_rows(model: LinearModel, z: np.ndarray, y: np.ndarray) -> float:
    """One pass over the rows in order; returns the summed loss seen before each update."""
    coef, b, t = model.coef, model.intercept, model.t
    total = 0.0
    for i in range(len(y)):
        t += 1
        eta = ETA0 / t ** POWER_T
        r = float(z[i] @ coef) + b - y[i]
        a = abs(r)
        total += 0.5 * r * r if a <= EPSILON else EPSILON * a - 0.5 * EPSILON * EPSILON
        g = min(max(r, -EPSILON), EPSILON)
        coef = (1.0 - ALPHA * eta) * coef - (eta * g) * z[i]
        b = b - eta * g
    model.coef, model.intercept, model.t = coef, b, t
    return total


def fit(z: np.ndarray, y: np.ndarray) -> LinearModel:
    """Fresh model on a first chunk: shuffled epochs (fixed seed) until the epoch loss has
    not improved by ``TOL`` per row for ``N_ITER_NO_CHANGE`` epochs, at most ``MAX_EPOCHS``."""
    model = LinearModel(np.zeros(z.shape[1]), 0.0, 0)
    if len(y) == 0:
        return model
    rng = np.random.RandomState(SEED)
    best, stale = np.inf, 0
    for _ in range(MAX_EPOCHS):
        order = rng.permutation(len(y))
        loss = learn_rows(model, z[order], y[order])
        if loss > best - TOL * len(y):
            stale += 1
        else:
            stale = 0
        best = min(best, loss)
        if stale >= N_ITER_NO_CHANGE:
            break
    return model


def standardize_fit(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column means and population deviations (1 where a column is constant)."""
    mean = x.mean(axis=0)
    scale = x.std(axis=0)
    scale[scale == 0] = 1.0
    return mean, scale
