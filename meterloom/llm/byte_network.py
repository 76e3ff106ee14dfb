"""A byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D
convolution, global max pooling and a dense layer. The text's logit is computed from the resulting
features, averaged over all of its chunks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from meterloom.llm import arrays

_PADDING = 256
# Number of chunks convolved at once, sized to keep their activations in the CPU cache.
_BLOCK = 256

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters.

    Attributes:
        chunk_bytes: Chunk length in bytes.
        filter_bytes: Filter width in bytes. Also the chunk overlap, so filters cover every position.
        embedding_size: Dimension of the byte embeddings.
        filters: Number of convolution filters.
        hidden: Number of hidden features per chunk.
        steps: Number of Adam steps.
        texts_per_step: Mini-batch size, split evenly between the two labels.
        chunks_per_text: Number of chunks per text, resampled from the whole text at each step.
        learning_rate: Initial learning rate, which decays linearly to zero.
        seed: Random seed for weight initialization and sampling.
    """

    chunk_bytes: int = 64
    filter_bytes: int = 6
    embedding_size: int = 8
    filters: int = 32
    hidden: int = 32
    steps: int = 800
    texts_per_step: int = 48
    chunks_per_text: int = 4
    learning_rate: float = 0.02
    seed: int = 0


class ChunkBatch:
    """Overlapping chunks for a batch of texts; ``offsets`` delimits each text's chunks."""

    def __init__(self, texts: pa.Array, settings: NetworkSettings) -> None:
        data, offsets = arrays.utf8_bytes(texts)
        self._data = np.append(data, np.uint8(0))
        self._size = settings.chunk_bytes
        stride = settings.chunk_bytes - settings.filter_bytes
        last_starts = np.maximum(np.diff(offsets) - settings.chunk_bytes, 0)
        counts = 1 + -(-last_starts // stride)
        self.offsets = arrays.lengths_to_offsets(counts)
        text_ids = arrays.offsets_to_segment_ids(self.offsets)
        # Align the last chunk with the end of the text, so only texts shorter than a chunk are padded.
        self._starts = offsets[text_ids] + np.minimum(
            stride * arrays.concat_ranges(0, counts), last_starts[text_ids]
        )
        self._ends = offsets[text_ids + 1]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        positions = self._starts[indices, None] + np.arange(self._size)
        byte_values = self._data.take(positions, mode="clip").astype(np.intp)
        return np.where(positions < self._ends[indices, None], byte_values, _PADDING)


@dataclass(frozen=True)
class ByteNetwork:
    """A network trained on class-balanced batches. ``prior`` corrects its logits for the base rate."""

    settings: NetworkSettings
    weights: Weights
    prior: float

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        base_rate: float,
        settings: NetworkSettings,
    ) -> "ByteNetwork":
        """Train on texts labeled 0 or 1. If either class is missing, the model predicts the base rate."""
        rng = np.random.default_rng(settings.seed)
        weights = init_weights(settings, rng)
        chunks = ChunkBatch(texts, settings)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        optimizer = _Adam(weights)
        for step in range(settings.steps if all(map(len, class_indices)) else 0):
            texts_per_class = settings.texts_per_step // 2
            batch = np.concatenate(
                [rng.choice(indices, texts_per_class) for indices in class_indices]
            )
            starts = chunks.offsets[batch, None]
            ends = chunks.offsets[batch + 1, None]
            chunk_indices = rng.integers(
                starts, ends, (len(batch), settings.chunks_per_text)
            )
            _, gradients = loss_and_gradients(
                weights, chunks[chunk_indices.ravel()], labels[batch]
            )
            optimizer.step(
                gradients, settings.learning_rate * (1 - step / settings.steps)
            )
        return cls(settings, weights, math.log(base_rate / (1 - base_rate)))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 from all chunks of each text. Empty texts score 0."""
        chunks = ChunkBatch(texts, self.settings)
        num_chunks = chunks.offsets[-1]
        chunk_logits = np.zeros(num_chunks + _BLOCK)
        # Pad blocks to full size so rounding doesn't depend on a text's position in the batch.
        for start in range(0, num_chunks, _BLOCK):
            block = chunks[np.minimum(start + np.arange(_BLOCK), num_chunks - 1)]
            chunk_logits[start : start + _BLOCK] = _compute_chunk_logits(
                self.weights, self._pooled(block)
            )[1]
        logits = np.add.reduceat(
            chunk_logits[:num_chunks], chunks.offsets[:-1]
        ) / np.diff(chunks.offsets)
        return arrays.sigmoid(logits + self.prior) * (
            pc.binary_length(texts).to_numpy() > 0
        )

    def _pooled(self, block: np.ndarray) -> np.ndarray:
        windows = _embed_windows(self.weights, block)
        max_activations = windows[:, 0] @ self.weights["filters"]
        for position in range(1, windows.shape[1]):
            np.maximum(
                max_activations,
                windows[:, position] @ self.weights["filters"],
                out=max_activations,
            )
        return max_activations


def init_weights(settings: NetworkSettings, rng: np.random.Generator) -> Weights:
    """Initialize the weights randomly, with zeros for the biases and the output layer."""
    window_dim = settings.filter_bytes * settings.embedding_size
    weights = {
        "embedding": rng.normal(0, 0.5, (_PADDING + 1, settings.embedding_size)),
        "filters": rng.normal(0, window_dim**-0.5, (window_dim, settings.filters)),
        "dense": rng.normal(
            0, settings.filters**-0.5, (settings.filters, settings.hidden)
        ),
        "dense_bias": np.zeros(settings.hidden),
        "output": np.zeros(settings.hidden),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def loss_and_gradients(
    weights: Weights, chunks: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean cross-entropy loss and gradients. All texts must have the same chunk count."""
    windows = np.ascontiguousarray(_embed_windows(weights, chunks))
    num_chunks, num_positions, window_dim = windows.shape
    activations = (windows.reshape(-1, window_dim) @ weights["filters"]).reshape(
        num_chunks, num_positions, -1
    )
    max_indices = activations.argmax(axis=1)[:, None]
    pooled = np.take_along_axis(activations, max_indices, axis=1)[:, 0]
    features, chunk_logits = _compute_chunk_logits(weights, pooled)
    logits = chunk_logits.reshape(len(labels), -1).mean(axis=1)
    loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))

    grad_chunk_logits = (
        np.repeat(arrays.sigmoid(logits) - labels, num_chunks // len(labels))
        / num_chunks
    )
    grad_chunk_logits = grad_chunk_logits.astype(chunk_logits.dtype)
    grad_features = np.outer(grad_chunk_logits, weights["output"]) * (features > 0)
    grad_activations = np.zeros_like(activations)
    np.put_along_axis(
        grad_activations,
        max_indices,
        (grad_features @ weights["dense"].T)[:, None],
        axis=1,
    )
    grad_activations = grad_activations.reshape(num_chunks * num_positions, -1)

    embedding_size = weights["embedding"].shape[1]
    grad_windows = (weights["filters"] @ grad_activations.T).reshape(
        -1, embedding_size, num_chunks, num_positions
    )
    grad_bytes = np.zeros((embedding_size, *chunks.shape), chunk_logits.dtype)
    for offset, grad in enumerate(grad_windows):
        grad_bytes[:, :, offset : offset + num_positions] += grad
    grad_embedding = [
        np.bincount(chunks.ravel(), grad.ravel(), _PADDING + 1) for grad in grad_bytes
    ]
    return loss, {
        "embedding": np.column_stack(grad_embedding),
        "filters": windows.reshape(-1, window_dim).T @ grad_activations,
        "dense": pooled.T @ grad_features,
        "dense_bias": grad_features.sum(axis=0),
        "output": grad_chunk_logits @ features,
        "output_bias": grad_chunk_logits.sum(keepdims=True),
    }


def _embed_windows(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of filter-sized embedding windows, indexed by chunk and position."""
    embedded = weights["embedding"].take(chunks, axis=0)
    flat = embedded.reshape(len(chunks), -1)
    window_dim = len(weights["filters"])
    return sliding_window_view(flat, window_dim, axis=1)[:, :: embedded.shape[2]]


def _compute_chunk_logits(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden features and logit of each chunk."""
    features = np.maximum(pooled @ weights["dense"] + weights["dense_bias"], 0)
    return features, (features * weights["output"]).sum(axis=1) + weights["output_bias"]


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )
