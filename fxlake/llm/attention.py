"""A small causal self-attention language model over subword ids, in NumPy.

A single attention head with a learned relative position bias and a residual connection attends
over a window of embeddings. Its output predicts the next token's class; within a class, token
probabilities follow corpus counts. This gives an exact distribution over the whole vocabulary with
only a small softmax. See Goodman, "Classes for Fast Maximum Entropy Training" (2001).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fxlake.llm.batches import lengths_to_offsets

_TOKENS_PER_STEP = 4096
# exp() cannot overflow float32 below this, so softmax does not need to subtract the maximum.
_MAX_LOGIT = 80.0


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. Tokens outside the top ``embedded`` by count use their class embedding."""

    width: int = 16
    window: int = 16
    classes: int = 64
    embedded: int = 2048


class _LayerWeights(NamedTuple):
    """Views into a flat weight vector. With one head, queries and keys need only one matrix."""

    embedding: np.ndarray
    query_key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    output: np.ndarray


class _ForwardPass(NamedTuple):
    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


def _row_sums(values: np.ndarray) -> np.ndarray:
    # For short rows, a matrix-vector product is many times faster than np.sum.
    sums = values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )
    return sums.reshape(*values.shape[:-1], 1)


def _split_into_tiles(rows: np.ndarray) -> np.ndarray:
    # Multiplying tall, skinny matrices is about twice as fast in tiles of a few hundred rows.
    return rows.reshape(-1, math.gcd(len(rows), 256), rows.shape[1])


def _tiled_matmul(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (_split_into_tiles(rows) @ np.ascontiguousarray(weights)).reshape(
        len(rows), -1
    )


def _weight_gradient(inputs: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
    return (
        _split_into_tiles(inputs).transpose(0, 2, 1) @ _split_into_tiles(d_outputs)
    ).sum(axis=0)


def _layer_shapes(shape: ModelShape) -> list[tuple[int, ...]]:
    embedding = (shape.embedded + shape.classes, shape.width)
    projection = (shape.width, shape.width)
    return [
        embedding,
        projection,
        projection,
        (shape.window,),
        (shape.width, shape.classes),
    ]


@dataclass(frozen=True)
class AttentionModel:
    """Weights and per-token lookup tables. The end-of-sequence (EOS) id is the vocabulary size."""

    shape: ModelShape
    weights: np.ndarray
    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, starts_word: np.ndarray, shape: ModelShape
    ) -> AttentionModel:
        """Initialise a model from unigram ``counts``, whose last entry is the EOS count.

        Classes have roughly equal total counts and separate word-initial tokens from the rest.
        """
        smoothed_counts = counts + 0.1
        order = np.lexsort((-smoothed_counts[:-1], starts_word))
        buckets = (
            lengths_to_offsets(counts[order])[:-1]
            * (shape.classes - 1)
            // (counts[:-1].sum() + 1)
        )
        class_of = np.full(len(counts), shape.classes - 1)
        class_of[order] = buckets
        # Very frequent tokens can leave classes empty. Drop those so they get no probability mass.
        used_classes, class_of = np.unique(class_of, return_inverse=True)
        shape, class_counts = replace(shape, classes=len(used_classes)), np.bincount(
            class_of, smoothed_counts
        )
        input_of = shape.embedded + class_of
        top_tokens = np.argsort(-smoothed_counts, kind="stable")[: shape.embedded]
        input_of[top_tokens] = np.arange(len(top_tokens))

        num_weights = sum(
            math.prod(layer_shape) for layer_shape in _layer_shapes(shape)
        )
        weights = (
            np.random.default_rng(0).normal(0, 0.1, num_weights).astype(np.float32)
        )
        model = cls(
            shape,
            weights,
            input_of,
            class_of,
            np.log(smoothed_counts / class_counts[class_of]),
        )
        layers = model._layers(weights)
        layers.distance[:] = -np.log1p(np.arange(shape.window))
        layers.output[-1] = np.log(np.maximum(class_counts / class_counts.mean(), 0.01))
        return model

    def _layers(self, flat: np.ndarray) -> _LayerWeights:
        layers, offset = [], 0
        for shape in _layer_shapes(self.shape):
            layers.append(
                flat[offset : (offset := offset + math.prod(shape))].reshape(shape)
            )
        return _LayerWeights(*layers)

    def _distances(self) -> np.ndarray:
        return np.subtract.outer(
            np.arange(self.shape.window), np.arange(self.shape.window)
        )

    def _in_rows(
        self, ids: np.ndarray, lengths: np.ndarray, stride: int
    ) -> tuple[np.ndarray, ...]:
        """Split texts into rows of ``stride`` tokens, padding each text with EOS.

        Returns the target tokens, the previous tokens, the loss mask and each text's first row.
        """
        row_counts = lengths // stride + 1

        def build_prefix_mask(counts: np.ndarray) -> np.ndarray:
            run_lengths = np.column_stack(
                [counts, row_counts * stride - counts]
            ).ravel()
            return np.repeat(np.tile([True, False], len(counts)), run_lengths)

        tokens = np.full(row_counts.sum() * stride, len(self.class_of) - 1, ids.dtype)
        tokens[build_prefix_mask(lengths)] = ids
        flat_arrays = (tokens, np.roll(tokens, 1), build_prefix_mask(lengths + 1))
        return (
            *(array.reshape(-1, stride) for array in flat_arrays),
            lengths_to_offsets(row_counts)[:-1],
        )

    def _forward(
        self,
        layers: _LayerWeights,
        inputs: np.ndarray,
        context_len: int = 0,
        starts_text: np.ndarray | None = None,
    ) -> _ForwardPass:
        """Run the forward pass, predicting from all but the first ``context_len`` positions.

        Windows flagged in ``starts_text`` begin a new text, so their context is masked.
        """
        width = self.shape.width
        distances = self._distances()[context_len:]
        embedded = layers.embedding.take(inputs, axis=0)
        current = embedded[:, context_len:].reshape(-1, width)
        queries = _tiled_matmul(current, layers.query_key).reshape(
            len(inputs), -1, width
        )
        keys = embedded.transpose(0, 2, 1).copy()
        attention = queries @ keys
        np.exp(attention.clip(-30, 30, out=attention), out=attention)
        attention *= np.exp(layers.distance)[distances] * (distances >= 0)
        if starts_text is not None:
            attention[starts_text, :, :context_len] = 0
        attention *= 1 / _row_sums(attention)
        attn_output = (attention @ embedded).reshape(-1, width)
        hidden = _tiled_matmul(attn_output, layers.value)
        hidden += current
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1
        logits = _tiled_matmul(hidden, layers.output)
        return _ForwardPass(
            embedded,
            keys,
            queries,
            attention,
            attn_output,
            hidden,
            np.exp(logits, out=logits),
        )

    def gradient(
        self, prev_tokens: np.ndarray, tokens: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy over the tokens in ``loss_mask``."""
        width = self.shape.width
        inputs = self.input_of.take(prev_tokens)
        # A small epsilon keeps the optimiser's moving averages from becoming subnormal.
        gradient = np.full_like(self.weights, 1e-12)
        layers = self._layers(self.weights)
        grads = self._layers(gradient)
        embedded, keys, queries, attention, attn_output, hidden, exp_logits = (
            self._forward(layers, inputs)
        )

        totals = _row_sums(exp_logits)
        exp_logits.ravel()[self._cells(tokens)] -= totals.ravel()
        scale = loss_mask.reshape(-1, 1) / (totals * int(loss_mask.sum()))
        grads.output[:] += _weight_gradient(hidden * scale, exp_logits)
        d_hidden = _tiled_matmul(exp_logits, layers.output.T)
        d_hidden *= scale
        d_hidden *= 1 - hidden * hidden
        grads.value[:] += _weight_gradient(attn_output, d_hidden)

        d_attn_output = _tiled_matmul(d_hidden, layers.value.T).reshape(embedded.shape)
        d_scores = d_attn_output @ keys
        d_scores -= _row_sums(d_scores * attention)
        d_scores *= attention
        np.add.at(
            grads.distance, self._distances().ravel(), d_scores.sum(axis=0).ravel()
        )
        d_queries = (d_scores @ embedded).reshape(-1, width)
        grads.query_key[:] += _weight_gradient(embedded.reshape(-1, width), d_queries)

        d_hidden += _tiled_matmul(d_queries, layers.query_key.T)
        d_hidden += (attention.transpose(0, 2, 1) @ d_attn_output).reshape(-1, width)
        d_hidden += (d_scores.transpose(0, 2, 1) @ queries).reshape(-1, width)
        flat_indices = (
            np.arange(grads.embedding.size).reshape(-1, width).take(inputs, axis=0)
        )
        np.add.at(grads.embedding.ravel(), flat_indices.ravel(), d_hidden.ravel())
        return gradient

    def _cells(self, tokens: np.ndarray) -> np.ndarray:
        """Return the index of each token's class in the flattened class scores."""
        return np.arange(tokens.size) * self.shape.classes + self.class_of.take(
            tokens.ravel()
        )

    def trained(
        self, ids: np.ndarray, lengths: np.ndarray, learning_rate: float
    ) -> AttentionModel:
        """Return a copy of the model trained with Adam for one epoch over shuffled windows."""
        tokens, prev_tokens, loss_mask, _ = self._in_rows(
            ids, lengths, self.shape.window
        )
        order = np.random.default_rng(0).permutation(len(tokens))
        weights = self.weights.copy()
        max_weight = _MAX_LOGIT / self.shape.width
        model = replace(self, weights=weights)
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        batch_size = max(_TOKENS_PER_STEP // self.shape.window, 1)
        # Merge leftover rows into the last batch to avoid a noisy update from a small batch.
        split_points = range(batch_size, len(order) - batch_size + 1, batch_size)
        for step, rows in enumerate(np.split(order, split_points), 1):
            gradient = model.gradient(prev_tokens[rows], tokens[rows], loss_mask[rows])
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            step_size = learning_rate * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
            weights.clip(-max_weight, max_weight, out=weights)
        return model

    def log10_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability, including its EOS token.

        Windows overlap by half. Each token is scored once, in the second half of a window, so it
        has at least half a window of context where the text allows.
        """
        stride = max(self.shape.window // 2, 1)
        context_len = self.shape.window - stride
        layers = self._layers(self.weights)
        tokens, prev_tokens, loss_mask, start_rows = self._in_rows(ids, lengths, stride)
        padded = np.concatenate(
            [np.zeros(context_len, prev_tokens.dtype), prev_tokens.ravel()]
        )
        windows = sliding_window_view(padded, self.shape.window)[::stride]
        starts_text = np.zeros(len(tokens), bool)
        row_log_probs = np.empty(len(tokens))
        starts_text[start_rows] = True
        batch_size = max(_TOKENS_PER_STEP // stride, 1)
        for start in range(0, len(tokens), batch_size):
            rows = slice(start, start + batch_size)
            inputs = self.input_of.take(windows[rows])
            targets = tokens[rows]
            exp_logits = self._forward(
                layers, inputs, context_len, starts_text[rows]
            ).odds
            class_log_probs = np.log(exp_logits.take(self._cells(targets))) - np.log(
                _row_sums(exp_logits).ravel()
            )
            log_probs = class_log_probs.reshape(targets.shape) + self.log_share.take(
                targets
            )
            row_log_probs[rows] = _row_sums(log_probs * loss_mask[rows]).ravel()
        return np.add.reduceat(row_log_probs, start_rows) / math.log(10)
