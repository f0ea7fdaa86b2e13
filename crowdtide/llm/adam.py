"""Adam optimizer used to train the small models in this package."""

from collections.abc import Sequence

import numpy as np

_DECAY_RATES = 0.9, 0.99


class Adam:
    """Adaptive moment estimation (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self.parameters = parameters
        self.rate = rate
        self.steps = 0
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Perform one optimization step, given one gradient per parameter."""
        self.steps += 1
        beta1, beta2 = _DECAY_RATES
        step_size = self.rate * (1 - beta2**self.steps) ** 0.5 / (1 - beta1**self.steps)
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            self.parameters, gradients, self.moments, strict=True
        ):
            exp_avg += (1 - beta1) * (gradient - exp_avg)
            exp_avg_sq += (1 - beta2) * (gradient * gradient - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
