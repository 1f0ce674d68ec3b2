"""A NumPy GRU language model over token ids, with a class-factored softmax.

A token's probability is factored as P(class) * P(token | class), so each prediction needs two small
softmaxes instead of one over the full vocabulary (Goodman, ICASSP 2001).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tellerlake.llm.tasks import (
    lengths_to_offsets,
    positions_within_segments,
    run_starts,
)

# End-of-document token, also used as the input before a document's first word.
END_TOKEN_ID = 0

TOKENS_PER_SCORING_WINDOW = 8192
SAFE_EXPONENT = 70

# Training splits a block into at most MAX_BATCH_SIZE parallel sequences, reducing the batch size
# as needed to allow at least MIN_UPDATES updates.
MAX_BATCH_SIZE = 384
MIN_UPDATES = 200


@dataclass(frozen=True)
class GruSettings:
    """Model and training hyperparameters. Backpropagation is truncated to ``window`` tokens."""

    hidden: int = 16
    classes: int = 48
    class_size: int = 64
    window: int = 16
    learning_rate: float = 0.15
    seed: int = 0

    @property
    def units(self) -> int:
        return self.classes * self.class_size

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Weight shapes by name. In the two output layers, the last column is the bias."""
        return {
            "embedding": (self.units, self.hidden),
            "from_input": (3 * self.hidden, self.hidden),
            "from_state": (3 * self.hidden, self.hidden),
            "gate_bias": (3 * self.hidden, 1),
            "to_class": (self.classes, self.hidden + 1),
            "to_unit": (self.classes, self.class_size, self.hidden + 1),
        }


class Gru:
    """A GRU model. ``numbers`` has two rows: flat weights and accumulated squared gradients."""

    def __init__(self, settings: GruSettings, model_state: np.ndarray):
        self.settings = settings
        self.numbers = model_state
        self.weights = self._named(model_state[0])

    @classmethod
    def from_counts(cls, settings: GruSettings, counts: np.ndarray) -> Gru:
        """Create an untrained model whose predictions approximate the unigram distribution."""
        num_params = sum(map(math.prod, settings.shapes.values()))
        weights = np.random.default_rng(settings.seed).normal(0, 0.1, num_params)
        model = cls(settings, np.array([weights, np.ones(num_params)], np.float32))
        smoothed = (counts + 0.5).reshape(settings.classes, -1)
        model.weights["to_class"][:, -1] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        model.weights["to_unit"][..., -1] = np.log(
            smoothed / smoothed.sum(axis=1)[:, None]
        )
        return model

    def train(self, token_ids: np.ndarray) -> None:
        """Run one Adagrad epoch over concatenated documents using truncated backpropagation."""
        window = self.settings.window
        learning_rate = self.settings.learning_rate
        batch_size = min(
            max(len(token_ids) // (window * MIN_UPDATES), 1), MAX_BATCH_SIZE
        )
        # Pad the last sequence by wrapping around to the start, so that no tokens are dropped.
        padded = np.resize(
            token_ids, batch_size * math.ceil(len(token_ids) / batch_size)
        )
        inputs = np.append(END_TOKEN_ID, padded[:-1]).reshape(batch_size, -1).T
        targets = padded.reshape(batch_size, -1).T
        state = np.zeros((self.settings.hidden, batch_size), self.numbers.dtype)
        weights, squared_grad_sum = self.numbers
        for start in range(0, len(inputs), window):
            steps = slice(start, start + window)
            gradient, state = self.gradient(inputs[steps], targets[steps], state)
            squared_grad_sum += gradient**2
            weights -= learning_rate * gradient / np.sqrt(squared_grad_sum)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradient and final hidden state for a (steps, batch size) window."""
        flat_grad = np.zeros_like(self.numbers[0])
        gradients = self._named(flat_grad)
        weights = self.weights
        hidden_size = self.settings.hidden
        embedded = weights["embedding"].take(inputs, axis=0)
        state_mask = (inputs != END_TOKEN_ID).astype(flat_grad.dtype)
        cache = []
        features = np.ones((*inputs.shape, hidden_size + 1), flat_grad.dtype)
        for step in range(len(inputs)):
            prev_state = state * state_mask[step]
            state, *activations = self._step(self._drive(embedded[step]), prev_state)
            features[step, :, :-1] = state.T
            cache.append((prev_state, *activations))
        _, d_features = self._predict(
            features.reshape(inputs.size, -1), targets.ravel(), gradients
        )
        d_features = d_features.reshape(features.shape)

        d_state = np.zeros_like(state)
        d_embedded = np.empty_like(embedded)
        d_gates = np.empty((3 * hidden_size, state.shape[1]), flat_grad.dtype)
        d_update, d_reset, d_candidate = np.split(d_gates, 3)
        for step, (prev_state, update, reset, candidate, gated_proj, gated_delta) in [
            *enumerate(cache)
        ][::-1]:
            d_state += d_features[step, :, :-1].T
            d_prev_state = d_state * update
            d_state -= d_prev_state
            np.multiply(d_state, gated_delta, out=d_update)
            np.multiply(d_state, 1 - candidate * candidate, out=d_candidate)
            d_state_proj = d_candidate * reset
            np.multiply(d_candidate - d_state_proj, gated_proj, out=d_reset)
            gradients["from_input"] += d_gates @ embedded[step]
            gradients["gate_bias"] += d_gates @ features[step, :, -1:]
            np.matmul(d_gates.T, weights["from_input"], out=d_embedded[step])
            # The state feeds the candidate (last third of the gates) only through the reset gate.
            d_candidate[:] = d_state_proj
            gradients["from_state"] += d_gates @ prev_state.T
            d_state = (d_prev_state + weights["from_state"].T @ d_gates) * state_mask[
                step
            ]
        flat_indices = (
            inputs.reshape(-1, 1) * hidden_size + np.arange(hidden_size)
        ).ravel()
        np.add.at(gradients["embedding"].ravel(), flat_indices, d_embedded.ravel())
        return flat_grad, state

    def log_probabilities(
        self, token_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each token's natural log-probability given the preceding tokens in its document.

        Documents are processed as one packed batch, sorted by descending length. Each document's
        hidden state carries across windows until the document ends.
        """
        batch_index = np.argsort(np.argsort(-lengths, kind="stable"))
        step = positions_within_segments(lengths)
        step_offsets = lengths_to_offsets(np.bincount(step))
        packed_index = step_offsets[step] + np.repeat(batch_index, lengths)
        inputs, targets = np.empty((2, len(token_ids)), token_ids.dtype)
        inputs[packed_index], targets[packed_index] = (
            np.where(step, np.roll(token_ids, 1), END_TOKEN_ID),
            token_ids,
        )

        log_probs = np.empty(len(token_ids))
        state = np.zeros((self.settings.hidden, len(lengths)), self.numbers.dtype)
        window_starts = run_starts(step_offsets[:-1] // TOKENS_PER_SCORING_WINDOW)
        for start_step, end_step in pairwise([*window_starts, len(step_offsets) - 1]):
            window = slice(step_offsets[start_step], step_offsets[end_step])
            input_proj = self._drive(
                self.weights["embedding"].take(inputs[window], axis=0)
            )
            features = np.ones((input_proj.shape[1], len(state) + 1), state.dtype)
            for start, end in pairwise(
                (step_offsets[start_step : end_step + 1] - window.start).tolist()
            ):
                state = self._step(input_proj[:, start:end], state[:, : end - start])[0]
                features[start:end, :-1] = state.T
            log_probs[window] = self._predict(features, targets[window])[0]
        return log_probs[packed_index]

    def _named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        shapes = self.settings.shapes
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in shapes.values()])
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }

    def _drive(self, embedded: np.ndarray) -> np.ndarray:
        """Compute the input projection for the three gates, with one column per token."""
        input_proj = self.weights["from_input"] @ embedded.T
        input_proj += self.weights["gate_bias"]
        return input_proj

    def _step(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next hidden state, followed by the activations needed for backpropagation."""
        hidden_size = len(state)
        state_proj = self.weights["from_state"] @ state
        gates = state_proj[:-hidden_size]
        gates += input_proj[:-hidden_size]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update = gates[:hidden_size]
        reset = gates[hidden_size:]
        gated_proj = reset * state_proj[-hidden_size:]
        candidate = np.tanh(input_proj[-hidden_size:] + gated_proj)
        gated_delta = update * (state - candidate)
        return (
            candidate + gated_delta,
            update,
            reset,
            candidate,
            gated_proj,
            gated_delta,
        )

    def _predict(
        self, features: np.ndarray, targets: np.ndarray, gradients: dict | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log-probabilities and, if ``gradients`` is given, the feature gradients.

        Output layer gradients are written to ``gradients`` in place.
        """
        classes, class_offsets = np.divmod(
            targets.astype(np.int32), self.settings.class_size
        )
        order = np.argsort(classes.astype(np.int16), kind="stable")
        features, classes, class_offsets = (
            features.take(order, axis=0),
            classes[order],
            class_offsets[order],
        )
        class_spans = pairwise([*run_starts(classes).tolist(), len(classes)])
        layers = {
            "to_class": (classes, [(..., ...)]),
            "to_unit": (
                class_offsets,
                [(classes[start], slice(start, end)) for start, end in class_spans],
            ),
        }
        log_probs = 0
        d_features = np.empty((len(layers), *features.shape), features.dtype)
        for (name, (labels, groups)), d_layer in zip(layers.items(), d_features):
            weights = self.weights[name]
            logits = np.empty((len(labels), weights.shape[-2]), features.dtype)
            for weight_index, rows in groups:
                np.dot(features[rows], weights[weight_index].T, out=logits[rows])
            # Features are bounded by 1, so exp() can only overflow when the weights are large.
            if np.abs(weights).sum(axis=-1).max() > SAFE_EXPONENT:
                logits -= logits.max(axis=1, keepdims=True)
            label_indices = np.arange(0, logits.size, logits.shape[1]) + labels
            log_probs += logits.take(label_indices)
            sum_exp = np.exp(logits, out=logits) @ np.ones(
                logits.shape[1], logits.dtype
            )
            log_probs -= np.log(sum_exp)
            if gradients:
                logits.ravel()[label_indices] -= sum_exp
                scaled_features = features / sum_exp[:, None]
                for weight_index, rows in groups:
                    np.dot(
                        logits[rows].T,
                        scaled_features[rows],
                        out=gradients[name][weight_index],
                    )
                    np.dot(logits[rows], weights[weight_index], out=d_layer[rows])
                d_layer /= sum_exp[:, None]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            np.add(*d_features).take(inverse_order, axis=0) if gradients else None
        )
