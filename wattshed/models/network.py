"""NumPy implementation of a small dense network, run by each Spark task on its own rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

ACTIVATIONS = ("elu", "relu", "linear")
HUBER_DELTA = 1.0

# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MOMENTUM_DECAY = 0.9
_VARIANCE_DECAY = 0.999
_EPSILON = 1e-7

# Rows per forward pass, few enough for the activations to fit in the CPU cache.
_FORWARD_ROWS = 1024

# The equivalent limit for `predict_variants`, measured in activations of the widest layer.
_FORWARD_VALUES = 32_768


class Layer(NamedTuple):
    """A dense layer whose output j is the activation applied to `bias[j] + weights[j] @ input`."""

    activation: str
    weights: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters. The defaults are those of the global model.

    A shared network is trained in parallel on blocks of `block_batches` batches, and the replicas from up to
    `round_blocks` blocks are averaged per round. Like the batch size, these affect the weights; the cluster does not.
    """

    hidden_units: tuple[int, ...] = (256, 128, 64, 32)
    output_activation: str = "linear"
    learning_rate: float = 0.0005
    batch_rows: int = 512
    block_batches: int = 128
    round_blocks: int = 16_384
    max_passes: int = 200
    patience: int = 10
    halve_rate_after: int | None = None
    min_learning_rate: float = 1e-5
    seed: int = 42


def _apply_layer(layer: Layer, inputs: np.ndarray) -> np.ndarray:
    values = inputs @ layer.weights.T
    values += layer.bias
    return _activate(layer, values)


def _activate(layer: Layer, values: np.ndarray) -> np.ndarray:
    if layer.activation == "elu":
        negative_branch = values.clip(-np.inf, 0)
        np.exp(negative_branch, out=negative_branch)
        negative_branch -= 1
        np.maximum(values, negative_branch, out=values)
    elif layer.activation == "relu":
        np.maximum(values, 0, out=values)
    return values


def predict(layers: Sequence[Layer], inputs: np.ndarray) -> np.ndarray:
    """Return the network's output for each row. NaN inputs propagate to the output."""
    outputs = np.empty(len(inputs))
    for start in range(0, len(inputs), _FORWARD_ROWS):
        values = inputs[start : start + _FORWARD_ROWS]
        for layer in layers:
            values = _apply_layer(layer, values)
        outputs[start : start + _FORWARD_ROWS] = values[:, 0]
    return outputs


def predict_variants(
    layers: Sequence[Layer], inputs: np.ndarray, variants: Sequence[Mapping[int, float]]
) -> np.ndarray:
    """Return one row of outputs per variant, where a variant overrides some input columns with constants.

    The other inputs' contribution to the first layer is computed once for all variants. Samples run along the last
    axis, so that NumPy vectorises efficiently even for narrow layers.
    """
    outputs = np.empty((len(variants), len(inputs)))
    if not len(inputs):
        return outputs
    first_layer, *remaining_layers = layers
    varied_cols = sorted({col for variant in variants for col in variant})
    shared_cols = [col for col in range(inputs.shape[1]) if col not in varied_cols]
    varied_weights = first_layer.weights[:, varied_cols]
    shared_weights = first_layer.weights[:, shared_cols]
    overrides = [
        ([varied_cols.index(col) for col in variant], np.c_[list(variant.values())])
        for variant in variants
    ]

    def forward(shared_sums: np.ndarray, varied_inputs: np.ndarray) -> np.ndarray:
        values = varied_weights @ varied_inputs
        values += shared_sums
        values = _activate(first_layer, values)
        for layer in remaining_layers:
            values = layer.weights @ values
            values += layer.bias[:, None]
            values = _activate(layer, values)
        return values[0]

    chunk_size = max(
        _FORWARD_VALUES // max(len(layer.bias) for layer in layers), _FORWARD_ROWS // 4
    )
    for start in range(0, len(inputs), chunk_size):
        chunk = inputs.T[:, start : start + chunk_size]
        results = outputs[:, start : start + chunk_size]
        shared_sums, varied_inputs = (
            shared_weights @ chunk[shared_cols] + first_layer.bias[:, None],
            chunk[varied_cols],
        )
        results[:] = forward(shared_sums, varied_inputs)
        for result, (positions, constants) in zip(results, overrides):
            changed_idx = np.flatnonzero(
                (varied_inputs[positions] != constants).any(axis=0)
            )
            if len(changed_idx):
                overridden = varied_inputs.take(changed_idx, axis=1)
                overridden[positions] = constants
                result[changed_idx] = forward(
                    (
                        shared_sums
                        if len(changed_idx) == len(result)
                        else shared_sums.take(changed_idx, axis=1)
                    ),
                    overridden,
                )
    return outputs


def huber_loss(errors: np.ndarray) -> np.ndarray:
    """Return the element-wise Huber loss: half the squared error up to `HUBER_DELTA`, and linear beyond it."""
    abs_errors = np.abs(errors)
    clipped = np.minimum(abs_errors, HUBER_DELTA)
    return clipped * (abs_errors - clipped / 2)


class NetworkTrainer:
    """Trains a network with Adam. `state` stacks the weights and both Adam moments, so replicas can be averaged."""

    def __init__(
        self,
        config: TrainingConfig,
        inputs: int,
        state: np.ndarray | None = None,
        steps: float = 0,
    ):
        self._config = config
        self._sizes = (inputs, *config.hidden_units, 1)
        num_params = sum(
            (fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self._sizes)
        )
        self.state = (
            np.zeros((3, num_params), np.float32)
            if state is None
            else state.reshape(3, num_params).copy()
        )
        self.steps = steps
        self.layers = self._as_layers(self.state[0])
        self._gradient = np.empty(num_params, self.state.dtype)
        self._gradient_layers = self._as_layers(self._gradient)
        if state is None:
            rng = np.random.default_rng(config.seed)
            for layer in self.layers:
                limit = np.sqrt(6 / sum(layer.weights.shape))
                layer.weights[:] = rng.uniform(-limit, limit, layer.weights.shape)

    def _as_layers(self, vector: np.ndarray) -> list[Layer]:
        activations = ["elu"] * len(self._config.hidden_units) + [
            self._config.output_activation
        ]
        layers = []
        for activation, (fan_in, fan_out) in zip(activations, pairwise(self._sizes)):
            weights, bias, vector = np.split(
                vector, [fan_in * fan_out, (fan_in + 1) * fan_out]
            )
            layers.append(Layer(activation, weights.reshape(fan_out, fan_in), bias))
        return layers

    def snapshot(self) -> list[Layer]:
        """Return a copy of the current weights that is unaffected by further training."""
        return self.layers_of(self.state[0])

    def layers_of(self, weights: np.ndarray) -> list[Layer]:
        """Copy a flat weight vector, laid out like `state[0]`, into layers."""
        return self._as_layers(weights.astype(np.float64))

    def total_loss(self, examples: np.ndarray) -> float:
        """Return the summed Huber loss of `examples`, whose rows hold the inputs followed by the target."""
        return float(
            huber_loss(predict(self.layers, examples[:, :-1]) - examples[:, -1]).sum()
        )

    def gradient(self, examples: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean Huber loss with respect to `state[0]`."""
        activations = [examples[:, :-1]]
        for layer in self.layers:
            activations.append(_apply_layer(layer, activations[-1]))
        delta = np.clip(
            activations[-1] - examples[:, -1:], -HUBER_DELTA, HUBER_DELTA
        ) / len(examples)
        for index in reversed(range(len(self.layers))):
            layer = self.layers[index]
            layer_grad = self._gradient_layers[index]
            output = activations[index + 1]
            if layer.activation == "elu":
                output += 1
                delta *= output.clip(-np.inf, 1, out=output)
            elif layer.activation == "relu":
                delta *= output > 0
            np.matmul(delta.T, activations[index], out=layer_grad.weights)
            delta.sum(axis=0, out=layer_grad.bias)
            if index:
                delta = delta @ layer.weights
        return self._gradient

    def learn(
        self, examples: np.ndarray, learning_rate: float, rng: np.random.Generator
    ) -> None:
        """Train for one epoch over the shuffled examples, with one Adam step per batch."""
        weights, momentum, variance = self.state
        shuffled = examples[rng.permutation(len(examples))]
        for start in range(0, len(shuffled), self._config.batch_rows):
            gradient = self.gradient(shuffled[start : start + self._config.batch_rows])
            self.steps += 1
            momentum += (1 - _MOMENTUM_DECAY) * (gradient - momentum)
            variance += (1 - _VARIANCE_DECAY) * (gradient * gradient - variance)
            bias_correction = (1 - _VARIANCE_DECAY**self.steps) ** 0.5 / (
                1 - _MOMENTUM_DECAY**self.steps
            )
            weights -= (
                learning_rate
                * bias_correction
                * momentum
                / (np.sqrt(variance) + _EPSILON)
            )


class EarlyStopping:
    """Tracks the validation loss to decide when to save weights, reduce the learning rate and stop training."""

    def __init__(
        self,
        config: TrainingConfig,
        rate: float | None = None,
        best_loss: float = np.inf,
        flat_passes: int = 0,
    ):
        self._config = config
        self.flat_passes = flat_passes
        self.best_loss = best_loss
        self.rate = config.learning_rate if rate is None else rate

    @property
    def exhausted(self) -> bool:
        return self.flat_passes >= self._config.patience

    def improved_by(self, loss: float) -> bool:
        """Record the validation loss after a pass and return whether it is the best so far."""
        if not np.isfinite(loss):
            raise FloatingPointError("the validation loss is not finite")
        if loss < self.best_loss:
            self.best_loss, self.flat_passes = loss, 0
            return True
        self.flat_passes += 1
        if (
            self._config.halve_rate_after
            and self.flat_passes % self._config.halve_rate_after == 0
        ):
            self.rate = max(self.rate / 2, self._config.min_learning_rate)
        return False
