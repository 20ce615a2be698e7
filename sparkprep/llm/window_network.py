"""A small neural network that predicts the class of a masked word from its context window."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture: embeddings of `reach` words on each side, one hidden layer and a softmax over `classes`.

    The `own_embeddings` most frequent words have dedicated embeddings. Other words share their class embedding, and
    one padding embedding represents positions beyond either end of a text.
    """

    reach: int = 2
    own_embeddings: int = 2048
    embedding_size: int = 16
    hidden_size: int = 32
    classes: int = 128

    @property
    def boundary(self) -> int:
        return self.own_embeddings + self.classes

    @property
    def layers(self) -> list[tuple[int, int]]:
        """The shapes of the embeddings, the hidden weights and biases, and the output weights and biases."""
        input_size = 2 * self.reach * self.embedding_size
        hidden = [(input_size, self.hidden_size), (1, self.hidden_size)]
        output = [(self.hidden_size, self.classes)]
        return [
            (self.boundary + 1, self.embedding_size),
            *hidden,
            *output,
            (1, self.classes),
        ]


class WindowNetwork:
    """Feedforward network that stores all `weights` in one flat array so they can be averaged across tasks."""

    def __init__(self, config: NetworkConfig, weights: np.ndarray) -> None:
        self.shape = config
        self.weights = np.array(weights, np.float32)
        self._layers = self._split(self.weights)
        self._squares = np.zeros_like(self.weights)
        self._steps = 0

    @staticmethod
    def untrained(
        config: NetworkConfig, class_priors: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialize a network that predicts the class priors for every window."""
        network = WindowNetwork(config, np.zeros(sum(map(math.prod, config.layers))))
        embeddings, hidden_weights, _, _, output_bias = network._layers
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, math.sqrt(2 / len(hidden_weights)), hidden_weights.shape
        )
        output_bias[:] = np.log(class_priors)
        return network

    def log_probabilities(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each label, given the embedding ids of its window."""
        _, _, logits = self._forward(windows)
        label_logits = logits[labels, np.arange(len(labels))]
        return label_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood."""
        _, hidden_weights, _, output_weights, _ = self._layers
        inputs, hidden, output_grad = self._forward(windows)
        np.exp(output_grad, out=output_grad)
        output_grad *= 1 / output_grad.sum(axis=0)
        output_grad[labels, np.arange(len(labels))] -= 1
        hidden_grad = (output_grad.T @ output_weights.T) * (hidden > 0)
        input_grad = (hidden_weights @ hidden_grad.T).reshape(
            -1, self.shape.embedding_size, len(labels)
        )

        ids = windows.T.ravel().astype(np.intp)
        num_embeddings = self.shape.boundary + 1
        embedding_grad = np.stack(
            [
                np.bincount(ids, grad.ravel(), num_embeddings)
                for grad in input_grad.swapaxes(0, 1)
            ],
            axis=1,
        )
        grads = (
            embedding_grad,
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            (output_grad @ hidden).T,
            output_grad.sum(axis=1),
        )
        return np.concatenate([grad.ravel() for grad in grads], dtype=np.float32) / len(
            labels
        )

    def learn(
        self, windows: np.ndarray, labels: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one RMSProp update."""
        gradient = self.gradient(windows, labels)
        self._steps += 1
        self._squares += (gradient * gradient + 1e-12 - self._squares) * max(
            1 / self._steps, 0.01
        )
        self.weights -= learning_rate * gradient / np.sqrt(self._squares)

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs and hidden activations (one row per window) and the logits (one column per window)."""
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers
        )
        inputs = embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        logits = output_weights.T @ hidden.T
        logits += output_bias.T
        logits -= logits.max(axis=0)
        return inputs, hidden, logits

    def _split(self, flat_weights: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([math.prod(shape) for shape in self.shape.layers])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat_weights, ends[:-1]), self.shape.layers)
        ]
