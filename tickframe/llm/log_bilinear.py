"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted embedding is the position-weighted sum of the context embeddings. The score of a vocabulary unit is the
dot product of that prediction with its output embedding, plus its log unigram frequency, so an untrained model equals
the unigram model. The unigram distribution is also the noise distribution. Units are grouped into classes that are
scored the same way, and P(unit) = P(class) * P(unit | class), so exact normalisation takes two small matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tickframe.llm.arrays import run_bounds
from tickframe.llm.logistic import sigmoid

_TRAINING_BATCH_TOKENS = 2048
_TOKENS_SHARING_NOISE = 32
_SCORING_BATCH_TOKENS = 1024
_MAX_SCORE = np.float32(40)


@dataclass(frozen=True)
class Architecture:
    classes: int = 64
    class_size: int = 128
    dimensions: int = 16
    context: int = 6
    noise_samples: int = 16
    learning_rate: float = 0.1

    @property
    def units(self) -> int:
        return self.classes * self.class_size


class LogBilinear:
    """Log-bilinear model. ``parameters`` stacks the input embeddings (including a BOS token), the unit and class output
    embeddings, and the position weights. ``frequencies`` holds the unigram probability of each unit.
    """

    def __init__(
        self,
        shape: Architecture,
        frequencies: np.ndarray,
        parameters: np.ndarray | None = None,
    ):
        self.shape, self.frequencies = shape, frequencies
        self._first_rows = np.cumsum(
            [0, shape.units + 1, shape.units, shape.classes, shape.context]
        )
        if parameters is None:
            parameters = np.zeros((self._first_rows[-1], shape.dimensions), np.float32)
            parameters[: shape.units + 1] = np.random.default_rng(0).normal(
                0, 0.05, (shape.units + 1, shape.dimensions)
            )
            parameters[-shape.context :] = 1 / np.arange(1, shape.context + 1)[:, None]
        self.parameters = parameters

    def with_parameters(self, parameters: np.ndarray) -> LogBilinear:
        return LogBilinear(
            self.shape,
            self.frequencies,
            parameters.astype(np.float32).reshape(self.parameters.shape),
        )

    def log10_probabilities(self, units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the normalised log10 probability of each unit in each text, given its preceding context."""
        _, unit_outputs, class_outputs, _ = np.split(
            self.parameters, self._first_rows[1:-1]
        )
        class_size = self.shape.class_size
        context = self.shape.context
        stream = self._stream(units, bounds)
        batch_starts = range(0, len(stream) - context, _TRAINING_BATCH_TOKENS)
        predictions = np.concatenate(
            [
                self._predict(
                    stream[offset : offset + _TRAINING_BATCH_TOKENS + context]
                )[0]
                for offset in batch_starts
            ]
        )
        predictions = predictions[stream[context:] < self.shape.units]

        unit_freqs = self.frequencies.reshape(-1, class_size)
        class_ids = units // class_size
        log_probs = _log_softmax(
            predictions, class_outputs, unit_freqs.sum(axis=1), class_ids
        )
        order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        for start, end in pairwise(run_bounds(class_ids[order])):
            rows = order[start:end]
            class_id = class_ids[order[start]]
            outputs = unit_outputs[class_id * class_size : (class_id + 1) * class_size]
            log_probs[rows] += _log_softmax(
                predictions[rows],
                outputs,
                unit_freqs[class_id],
                units[rows] % class_size,
            )
        return log_probs / np.log(10)

    def learn(
        self,
        units: np.ndarray,
        bounds: np.ndarray,
        grad_sq_sums: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one Adagrad epoch in place. ``grad_sq_sums`` accumulates the squared gradients of each parameter row."""
        shape = self.shape
        stream = self._stream(units, bounds)
        steps = -(-len(stream) // _TRAINING_BATCH_TOKENS)
        stream = np.pad(
            stream,
            (0, steps * _TRAINING_BATCH_TOKENS + shape.context - len(stream)),
            constant_values=shape.units,
        )
        noise = rng.choice(
            shape.units,
            (
                steps,
                _TRAINING_BATCH_TOKENS // _TOKENS_SHARING_NOISE,
                shape.noise_samples,
            ),
            p=self.frequencies,
        )
        for step in range(steps):
            rows, gradients = self.gradients(
                stream[step * _TRAINING_BATCH_TOKENS :][
                    : _TRAINING_BATCH_TOKENS + shape.context
                ],
                noise[step],
            )
            grad_sq_sums[rows] += (
                np.einsum("ij,ij->i", gradients, gradients) / shape.dimensions
            )
            self.parameters[rows] += (
                gradients * (shape.learning_rate / np.sqrt(grad_sq_sums[rows]))[:, None]
            )

    def gradients(
        self, stream: np.ndarray, noise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient for a batch of tokens, as parameter row indices and their gradients.

        The objective is the log-likelihood of discriminating each target unit and class from the noise samples.
        Consecutive tokens share a row of ``noise``, so the noise is scored in one batched matrix product.
        """
        shape, (_, unit_offset, class_offset, weight_offset, n_rows) = (
            self.shape,
            self._first_rows,
        )
        predictions, inputs = self._predict(stream)
        mask = (stream[shape.context :] < shape.units).astype(np.float32)
        targets = stream[shape.context :] % shape.units
        grouped = predictions.reshape(len(noise), -1, shape.dimensions)
        log_samples = np.float32(np.log(shape.noise_samples))

        updates = []
        grad_predictions = np.zeros_like(predictions)
        for offset, size in ((unit_offset, 1), (class_offset, shape.class_size)):
            target_rows = offset + targets // size
            noise_rows = offset + noise // size
            pos_emb = self.parameters[target_rows]
            neg_emb = self.parameters[noise_rows]
            grad_pos = (
                sigmoid(log_samples - np.einsum("ij,ij->i", predictions, pos_emb))
                * mask
            )[:, None]
            grad_neg = -sigmoid(
                grouped @ neg_emb.transpose(0, 2, 1) - log_samples
            ) * mask.reshape(len(noise), -1, 1)
            grad_predictions += grad_pos * pos_emb + (grad_neg @ neg_emb).reshape(
                predictions.shape
            )
            updates += [
                (target_rows, grad_pos * predictions),
                (noise_rows, grad_neg.transpose(0, 2, 1) @ grouped),
            ]

        grad_predictions[:, 0] = 0
        grad_inputs = np.zeros_like(inputs)
        grad_weights = []
        for distance, weights in enumerate(self.parameters[weight_offset:], 1):
            grad_inputs[shape.context - distance : -distance] += (
                grad_predictions * weights
            )
            grad_weights.append(
                np.einsum(
                    "ij,ij->j",
                    grad_predictions,
                    inputs[shape.context - distance : -distance],
                )
            )
        return _sum_updates_by_row(
            [
                *updates,
                (stream, grad_inputs),
                (np.arange(weight_offset, n_rows), np.array(grad_weights)),
            ],
            n_rows,
        )

    def _stream(self, units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the texts as one stream, each left-padded with a full context window of BOS tokens."""
        return np.insert(
            units, np.repeat(bounds[:-1], self.shape.context), self.shape.units
        )

    def _predict(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted embeddings for positions after the first context window, and all input embeddings."""
        context = self.shape.context
        inputs = self.parameters[stream]
        predictions = np.zeros_like(inputs[context:])
        for distance, weights in enumerate(self.parameters[-context:], 1):
            predictions += inputs[context - distance : -distance] * weights
        # Fix the first dimension at 1 so that the first value of each output embedding acts as its bias.
        predictions[:, 0] = 1
        return predictions, inputs


def _log_softmax(
    predictions: np.ndarray,
    outputs: np.ndarray,
    frequencies: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    log_probs = np.log(frequencies[targets])
    weights = frequencies.astype(np.float32)
    for start in range(0, len(targets), _SCORING_BATCH_TOKENS):
        batch = slice(start, start + _SCORING_BATCH_TOKENS)
        scores = predictions[batch] @ outputs.T
        np.minimum(scores, _MAX_SCORE, out=scores)
        log_probs[batch] += scores[np.arange(len(scores)), targets[batch]]
        log_probs[batch] -= np.log(np.exp(scores, out=scores) @ weights)
    return log_probs


def _sum_updates_by_row(
    updates: list[tuple[np.ndarray, np.ndarray]], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    rows, values = (
        np.concatenate([part.ravel() for part in parts])
        for parts in zip(*updates, strict=True)
    )
    width = len(values) // len(rows)
    is_updated = np.bincount(rows, minlength=n_rows) > 0
    flat_indices = ((np.cumsum(is_updated) - 1) * width)[rows, None] + np.arange(width)
    return np.flatnonzero(is_updated), np.bincount(flat_indices.ravel(), values).astype(
        np.float32
    ).reshape(-1, width)
