"""A small character-level CNN that classifies a text span using its content and context."""

from collections.abc import Sequence
from itertools import batched

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from costloom.llm.calibration import Sigmoid

BEFORE, INSIDE, AFTER = 24, 48, 8

Parameters = dict[str, np.ndarray]

# Character ids are ASCII codes, offset by 128 inside the span. Non-ASCII characters map to "?".
_VOCAB_SIZE = 256
_EMBEDDING = 12
_WIDTH = 5
_FILTERS = 48
_HIDDEN = 32
_BATCH, _EPOCHS, _RATE = 64, 6, 0.01


def extract_windows(text: str, start: int, end: int) -> list[bytes]:
    """Encode a span and its context as fixed-width windows; long spans produce several."""
    windows = []
    for left in [*range(start, end - INSIDE, INSIDE), max(start, end - INSIDE)]:
        right = min(left + INSIDE, end)
        parts = (
            text[max(left - BEFORE, 0) : left],
            text[left:right],
            text[right : right + AFTER],
        )
        before, inside, after = (part.encode("ascii", "replace") for part in parts)
        marked = bytes(code + 128 for code in inside)
        windows.append(
            before.rjust(BEFORE, b"\n") + (marked + after).ljust(INSIDE + AFTER, b"\n")
        )
    return windows


def compute_logits(parameters: Parameters, windows: Sequence[bytes]) -> np.ndarray:
    """Run batched inference and return one logit per window."""
    logits = [
        forward(parameters, _to_input_matrix(batch))[0]
        for batch in batched(windows, 4 * _BATCH)
    ]
    return np.concatenate([np.empty(0), *logits])


def train(windows: Sequence[bytes], labels: np.ndarray, seed: int) -> Parameters:
    """Minimise the cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    parameters = init_parameters(rng)
    inputs = _to_input_matrix(windows)
    moments = {
        name: np.zeros((2, *value.shape), np.float32)
        for name, value in parameters.items()
    }
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(_EPOCHS)])
    for step, offset in enumerate(range(0, len(order), _BATCH), 1):
        indices = order[offset : offset + _BATCH]
        lr = (
            _RATE
            * (1 - offset / len(order))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            parameters, inputs[indices], labels[indices]
        ).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameters[name] -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return parameters


def init_parameters(rng: np.random.Generator) -> Parameters:
    """Initialise random weights, with similar embeddings within each character class.

    The classes are digits, upper-case letters, lower-case letters and all other characters.
    """
    characters = [chr(code % 128) for code in range(_VOCAB_SIZE)]
    classes = [
        char.isdigit() + 2 * char.isupper() + 3 * char.islower() for char in characters
    ]
    centroids = rng.normal(size=(8, _EMBEDDING))[
        4 * (np.arange(_VOCAB_SIZE) >= 128) + classes
    ]
    parameters = {"embedding": 0.5 * (centroids + rng.normal(size=centroids.shape))}
    layer_shapes = {
        "filters": (_WIDTH * _EMBEDDING, _FILTERS),
        "hidden": (2 * _FILTERS, _HIDDEN),
        "output": (_HIDDEN, 1),
    }
    for name, shape in layer_shapes.items():
        parameters[name] = rng.normal(scale=shape[0] ** -0.5, size=shape)
        parameters[f"{name}_bias"] = np.zeros(shape[1])
    return {name: value.astype(np.float32) for name, value in parameters.items()}


def forward(parameters: Parameters, inputs: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Run the forward pass: embedding, convolution, max and mean pooling, and two dense layers."""
    embedded = parameters["embedding"][inputs].reshape(len(inputs), -1)
    patches = sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)[
        :, ::_EMBEDDING
    ]
    patches = patches.reshape(-1, _WIDTH * _EMBEDDING)
    conv_out = np.maximum(
        patches @ parameters["filters"] + parameters["filters_bias"], 0
    )
    conv_out = conv_out.reshape(len(inputs), -1, _FILTERS)
    pooled = np.hstack([conv_out.max(axis=1), conv_out.mean(axis=1)])
    hidden = np.maximum(pooled @ parameters["hidden"] + parameters["hidden_bias"], 0)
    logits = hidden @ parameters["output"] + parameters["output_bias"]
    return logits[:, 0], (patches, conv_out, pooled, hidden)


def compute_gradients(
    parameters: Parameters, inputs: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute the gradients of the mean cross-entropy by backpropagation."""
    logits, (patches, conv_out, pooled, hidden) = forward(parameters, inputs)
    gradients = {}

    def backward(layer: str, layer_input: np.ndarray, grad: np.ndarray) -> np.ndarray:
        gradients[layer], gradients[f"{layer}_bias"] = layer_input.T @ grad, grad.sum(
            axis=0
        )
        return grad @ parameters[layer].T

    grad = (Sigmoid(1.0, 0.0)(logits) - labels)[:, None] / len(labels)
    grad = backward("hidden", pooled, backward("output", hidden, grad) * (hidden > 0))
    grad_max, grad_mean = np.hsplit(grad, 2)
    grad = np.repeat(grad_mean[:, None] / conv_out.shape[1], conv_out.shape[1], axis=1)
    grad[
        np.arange(len(conv_out))[:, None], conv_out.argmax(axis=1), np.arange(_FILTERS)
    ] += grad_max
    grad = backward("filters", patches, (grad * (conv_out > 0)).reshape(-1, _FILTERS))
    grad = grad.reshape(*conv_out.shape[:2], _WIDTH, _EMBEDDING)
    grad_embedded = np.zeros((*inputs.shape, _EMBEDDING), grad.dtype)
    for shift in range(_WIDTH):
        grad_embedded[:, shift : shift + conv_out.shape[1]] += grad[:, :, shift]
    columns = grad_embedded.reshape(-1, _EMBEDDING).T
    gradients["embedding"] = np.column_stack(
        [np.bincount(inputs.ravel(), column, _VOCAB_SIZE) for column in columns]
    )
    return gradients


def _to_input_matrix(windows: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(
        -1, BEFORE + INSIDE + AFTER
    )
