"""A log-bilinear language model trained with noise-contrastive estimation (NCE).

The context token embeddings are linearly projected to a predicted embedding. A symbol's logit is
the dot product of that prediction with its output vector, plus its unigram log probability. Symbols
are grouped into equal-sized classes, so an exact probability needs only two small softmaxes: one
over the classes and one over the symbols in a class. See Mnih and Teh, "A Fast and Simple Algorithm
for Training Neural Probabilistic Language Models".
"""

from typing import NamedTuple

import numpy as np

from cartilha.llm.arrays import lengths_to_offsets

NOISE_SAMPLES = 16
BATCH_TOKENS = 4096
LEARNING_RATE = 0.05
_NOISE_ROWS = 64


def _log_softmax_at(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-softmax of each column at its target row. Overwrites ``logits``."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add values to possibly repeated rows in place, two floats at a time via a complex view."""
    complex_dtype = np.dtype(f"c{2 * table.itemsize}")
    table = table.view(complex_dtype)
    values = values.view(complex_dtype)
    flat_indices = rows.reshape(-1, 1) * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class WeightLayout(NamedTuple):
    """Model dimensions. All weights are stored as rows of one matrix so Spark can average them."""

    n_inputs: int
    n_classes: int
    class_size: int
    context: int
    dimension: int

    @property
    def n_symbols(self) -> int:
        return self.n_classes * self.class_size

    def tables(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the embeddings, context projection, class vectors and symbol vectors."""
        sizes = [self.n_inputs, self.context * self.dimension, self.n_classes]
        return np.split(weights, np.cumsum(sizes))

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random embeddings and zero outputs, so training starts from the unigram model."""
        if self.dimension % 2:
            raise ValueError("the dimension must be even")
        inputs = np.random.default_rng(seed).normal(
            0, 0.05, (self.n_inputs, self.dimension)
        )
        projection = np.tile(np.eye(self.dimension), (self.context, 1))
        outputs = np.zeros((self.n_classes + self.n_symbols, self.dimension))
        return np.vstack([inputs, projection, outputs]).astype(np.float32)


class LogBilinear:
    """A log-bilinear model that uses ``unigram`` as both its prior and its noise distribution."""

    def __init__(self, layout: WeightLayout, unigram: np.ndarray, weights: np.ndarray):
        self.layout = layout
        self.unigram = unigram
        self.weights = weights
        by_class = unigram.reshape(layout.n_classes, layout.class_size) + 1e-300
        self._class_prior = np.log(by_class.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        self._symbol_prior = np.log(by_class)[:, :, None].astype(np.float32)

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the normalised natural log probability of each symbol given its context."""
        inputs, projection, class_vectors, symbol_vectors = self.layout.tables(
            self.weights
        )
        vectors_by_class = symbol_vectors.reshape(
            self.layout.n_classes, self.layout.class_size, -1
        )
        classes, positions = np.divmod(symbols, self.layout.class_size)
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        bounds = lengths_to_offsets(np.bincount(classes))
        log_probs = np.empty(len(symbols))
        for class_id in range(len(bounds) - 1):
            for start in range(
                bounds[class_id], bounds[class_id + 1], BATCH_TOKENS // 2
            ):
                rows = order[
                    start : min(start + BATCH_TOKENS // 2, bounds[class_id + 1])
                ]
                pred = (
                    inputs.take(contexts.take(rows, 0), 0).reshape(len(rows), -1)
                    @ projection
                ).T
                class_logp = _log_softmax_at(
                    class_vectors @ pred + self._class_prior, classes[rows]
                )
                symbol_logp = _log_softmax_at(
                    vectors_by_class[class_id] @ pred + self._symbol_prior[class_id],
                    positions[rows],
                )
                log_probs[rows] = class_logp + symbol_logp
        return log_probs

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE log-likelihood for the symbols and their classes.

        Each row of ``noise`` is shared by an equal-sized chunk of the batch, so the noise samples
        can be scored with matrix multiplications.
        """
        inputs, projection, *outputs = self.layout.tables(self.weights)
        gradient = np.zeros_like(self.weights)
        grad_inputs, grad_projection, *grad_outputs = self.layout.tables(gradient)
        embedded = inputs.take(contexts, 0).reshape(len(symbols), -1)
        pred = embedded @ projection
        noise_log_odds = np.float32(np.log(noise.shape[1]))
        padding = np.zeros((-len(pred) % len(noise), pred.shape[1]), pred.dtype)
        chunks = np.vstack([pred, padding]).reshape(len(noise), -1, pred.shape[1])
        grad_pred = np.zeros_like(pred)
        sizes = (self.layout.class_size, 1)
        for vectors, grad_vectors, size in zip(
            outputs, grad_outputs, sizes, strict=True
        ):
            pos = vectors.take(symbols // size, 0)
            neg = vectors.take(noise // size, 0)
            pos_coef = _sigmoid(noise_log_odds - np.einsum("ij,ij->i", pred, pos))[
                :, None
            ]
            neg_coef = _sigmoid(chunks @ neg.mT - noise_log_odds)
            grad_pred += (
                pos_coef * pos
                - (neg_coef @ neg).reshape(-1, pred.shape[1])[: len(pred)]
            )
            _scatter_add(grad_vectors, symbols // size, pos_coef * pred)
            _scatter_add(grad_vectors, noise // size, -(neg_coef.mT @ chunks))
        grad_projection += embedded.T @ grad_pred
        _scatter_add(grad_inputs, contexts, grad_pred @ projection.T)
        return gradient


class Trainer:
    """Trains a private copy of a model with Adagrad."""

    def __init__(self, model: LogBilinear, seed: int | list[int]):
        self.model = LogBilinear(model.layout, model.unigram, model.weights.copy())
        self.n_tokens = 0
        self._squares = np.full(len(model.weights), 0.01, np.float32)
        self._cumulative = np.cumsum(model.unigram)
        self._random = np.random.default_rng(seed)

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        # Strided batches sample across texts; contiguous ones would bias each update towards a few.
        n_batches = -(-len(symbols) // BATCH_TOKENS)
        for batch in range(n_batches):
            draws = self._random.random((_NOISE_ROWS, NOISE_SAMPLES)) + np.arange(
                NOISE_SAMPLES
            )
            noise = np.searchsorted(
                self._cumulative, draws / NOISE_SAMPLES * self._cumulative[-1]
            )
            grad = self.model.gradient(
                contexts[batch::n_batches], symbols[batch::n_batches], noise
            )
            self._squares += np.einsum("ij,ij->i", grad, grad) / grad.shape[1]
            self.model.weights += (
                grad * (LEARNING_RATE / np.sqrt(self._squares))[:, None]
            )
        self.n_tokens += len(symbols)
