"""A log-bilinear language model (Mnih and Hinton, 2007) trained by noise-contrastive estimation (NCE).

The context embeddings are multiplied by position-specific matrices and summed to form a predicted vector. A
symbol's logit is the dot product of that vector with its output embedding, plus its log frequency. Symbols are
grouped into frequency-based classes that are scored in the same way, so that

    P(symbol | context) = P(class | context) * P(symbol | class, context)

can be normalised exactly by two small matrix products instead of one over the whole vocabulary. Training needs no
normalisation: the model learns to distinguish each target symbol and class from a few noise samples drawn by frequency.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from caderneta.llm.learning import Weights, sigmoid
from caderneta.llm.ragged import lengths_to_offsets, row_indices

# End-of-text symbol, also used to pad the context at the start of a text.
END_SYMBOL = 0

_SCORE_BLOCK_SIZE = 2048


@dataclass(frozen=True)
class Hyperparameters:
    context: int = 3
    dimensions: int = 16
    classes: int = 64
    noise_samples: int = 8
    # Number of positions in a batch that share the same noise samples.
    noise_group: int = 64
    batch: int = 4096
    learning_rate: float = 0.1
    seed: int = 1


def _log_softmax_at(
    outputs: np.ndarray, predicted: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """For each row of `predicted`, return the log-softmax over the rows of `outputs` at its target index."""
    result = np.empty(len(targets))
    for start in range(0, len(targets), _SCORE_BLOCK_SIZE):
        block = slice(start, start + _SCORE_BLOCK_SIZE)
        logits = outputs @ predicted[block].T
        logits -= logits.max(axis=0)
        result[block] = logits[targets[block], np.arange(logits.shape[1])]
        result[block] -= np.log(np.exp(logits, out=logits).sum(axis=0))
    return result


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add `values` to `table[rows]` in place, accumulating over duplicate row indices."""
    flat_indices = rows.reshape(-1, 1) * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.reshape(-1), flat_indices.reshape(-1), values.reshape(-1))


class LogBilinear:
    """Model architecture for symbols with the given positive `frequencies`. The caller holds the weights."""

    def __init__(
        self, frequencies: np.ndarray, settings: Hyperparameters = Hyperparameters()
    ):
        self.settings = settings
        by_frequency = np.argsort(-frequencies, kind="stable")
        mass = np.sqrt(frequencies[by_frequency])
        bins = (settings.classes * (np.cumsum(mass) - mass) / mass.sum()).astype(int)
        self._members = np.split(by_frequency, np.flatnonzero(np.diff(bins)) + 1)
        self._class_of, self._place = np.zeros((2, len(frequencies)), np.intp)
        for class_id, members in enumerate(self._members):
            self._class_of[members], self._place[members] = class_id, np.arange(
                len(members)
            )
        unigram_probs = frequencies / frequencies.sum()
        self._noise = {
            "symbols": unigram_probs,
            "classes": np.bincount(self._class_of, unigram_probs),
        }
        self._noise_bounds = {
            name: np.cumsum(noise)[:-1] for name, noise in self._noise.items()
        }

    def initial_weights(self) -> Weights:
        """Return weights that predict the unigram distribution in any context. The last output column is the bias."""
        dim = self.settings.dimensions
        context_size = self.settings.context
        weights = {
            name: np.zeros((len(noise), dim + 1)) for name, noise in self._noise.items()
        }
        weights["inputs"] = np.random.default_rng(self.settings.seed).normal(
            0, 0.1, (len(self._class_of), dim)
        )
        weights["positions"] = np.vstack(
            [np.eye(dim) / (1 + lag) for lag in range(context_size)]
        )
        return {name: values.astype(np.float32) for name, values in weights.items()}

    def contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each position's context window: the preceding symbols in the same text, nearest first."""
        positions = np.arange(len(symbols)) - offsets[row_indices(offsets)]
        lags = range(1, self.settings.context + 1)
        return np.column_stack(
            [
                np.where(positions >= lag, np.roll(symbols, lag), END_SYMBOL)
                for lag in lags
            ]
        )

    def log_probabilities(
        self, weights: Weights, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each symbol's normalised probability given its context."""
        outputs = {name: weights[name].copy() for name in self._noise}
        for name, noise in self._noise.items():
            outputs[name][:, -1] += np.log(noise)
        classes = self._class_of[symbols]
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        class_offsets = lengths_to_offsets(
            np.bincount(classes, minlength=len(self._members))
        )
        result = np.empty(len(symbols))
        for members, rows in zip(self._members, np.split(order, class_offsets[1:-1])):
            predicted = self._predict(weights, contexts.take(rows, axis=0))[1]
            in_class_log_probs = _log_softmax_at(
                outputs["symbols"][members], predicted, self._place[symbols[rows]]
            )
            result[rows] = (
                _log_softmax_at(outputs["classes"], predicted, classes[rows])
                + in_class_log_probs
            )
        return result

    def gradients(
        self,
        weights: Weights,
        contexts: np.ndarray,
        symbols: np.ndarray,
        noise: dict[str, np.ndarray],
    ) -> Weights:
        """Compute gradients of the summed NCE loss. Positions form equal-size groups; group g uses row g of `noise`."""
        gradients = {name: np.zeros_like(values) for name, values in weights.items()}
        embeddings, predicted = self._predict(weights, contexts)
        upstream_grad = np.zeros_like(predicted)
        for name, targets in (
            ("symbols", symbols.astype(np.intp)),
            ("classes", self._class_of[symbols]),
        ):
            n_groups, n_samples = noise[name].shape
            target_vectors = weights[name].take(targets, axis=0)
            noise_vectors = weights[name].take(noise[name], axis=0)
            grouped = predicted.reshape(n_groups, -1, predicted.shape[1])
            target_grad = (
                sigmoid(
                    np.einsum("nd,nd->n", predicted, target_vectors)
                    - math.log(n_samples)
                )[:, None]
                - 1
            )
            noise_grad = sigmoid(
                grouped @ noise_vectors.transpose(0, 2, 1) - math.log(n_samples)
            )
            upstream_grad += target_grad * target_vectors + (
                noise_grad @ noise_vectors
            ).reshape(predicted.shape)
            _scatter_add(gradients[name], targets, target_grad * predicted)
            _scatter_add(
                gradients[name], noise[name], noise_grad.transpose(0, 2, 1) @ grouped
            )
        gradients["positions"] = embeddings.T @ upstream_grad[:, :-1]
        _scatter_add(
            gradients["inputs"],
            contexts.astype(np.intp),
            upstream_grad[:, :-1] @ weights["positions"].T,
        )
        return gradients

    def train(
        self, weights: Weights, symbols: np.ndarray, offsets: np.ndarray, seed: int
    ) -> Weights:
        """Run one epoch of Adagrad over all positions, shuffled using `seed`, and return the updated weights."""
        settings = self.settings
        rng = np.random.default_rng([self.settings.seed, seed])
        # Arrays deserialised in a task have their own dtype instance, and np.add.at is only fast with NumPy's built-in one.
        weights = {
            name: values.copy().view(np.float32) for name, values in weights.items()
        }
        squared_grad_sums = {
            name: np.ones_like(values) for name, values in weights.items()
        }
        contexts = self.contexts(symbols, offsets)
        # Repeat a few positions to pad the last noise group.
        order = np.resize(
            rng.permutation(len(symbols)),
            len(symbols) + -len(symbols) % settings.noise_group,
        )
        for start in range(0, len(order), settings.batch):
            rows = order[start : start + settings.batch]
            shape = (len(rows) // settings.noise_group, settings.noise_samples)
            noise = {
                name: cdf.searchsorted(rng.random(shape))
                for name, cdf in self._noise_bounds.items()
            }
            for name, gradient in self.gradients(
                weights, contexts.take(rows, axis=0), symbols[rows], noise
            ).items():
                squared_grad_sums[name] += gradient * gradient
                weights[name] -= (
                    settings.learning_rate * gradient / np.sqrt(squared_grad_sums[name])
                )
        return weights

    @staticmethod
    def _predict(
        weights: Weights, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings, and the predicted vectors with a trailing 1 for the bias."""
        input_dim, dim = weights["positions"].shape
        embeddings = (
            weights["inputs"].take(contexts, axis=0).reshape(len(contexts), input_dim)
        )
        predicted = np.ones((len(contexts), dim + 1), embeddings.dtype)
        predicted[:, :-1] = embeddings @ weights["positions"]
        return embeddings, predicted
