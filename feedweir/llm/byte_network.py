"""A small byte-level convolutional text classifier, implemented in NumPy.

Learned filters are convolved over the bytes. Their activations are max-pooled within 128-byte
chunks that overlap by half and cover the whole text. A hidden layer scores each chunk from the
pooled activations and the similarity of its two halves, which detects repetition in any language.
The hidden activations are mean- and max-pooled over all chunks and combined into one probability.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np

from feedweir.llm.texts import TextArray, lengths_to_offsets, concat_ranges

NUM_FILTERS = 32
FILTER_WIDTH = 4
HIDDEN_UNITS = 16

# Texts are split into cells of this many bytes, and a chunk is two adjacent cells.
_CELL_BYTES = 64

# Never valid in UTF-8, so it can pad a text's last cell.
_PADDING_BYTE = 0xFF

# The similarity of a chunk's halves decays at this rate with the L1 distance between their pooled
# activations. As a single feature, it is scaled up to be learned as fast as the others combined.
_GAP_SCALE = 0.5
_SAMENESS_GAIN = 16

# The fraction of training examples that skip random cropping.
_UNCROPPED_FRACTION = 0.25

# Cells are convolved in blocks that fit in the CPU cache.
_BLOCK_SIZE = 1_024


@dataclass(frozen=True)
class ByteNetwork:
    """Model weights. ``filters[k, b]`` is each filter's weight for byte ``b`` at offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, prior: float, rng: np.random.Generator) -> ByteNetwork:
        """Initialise a network with random features that predicts ``prior`` for every text."""
        weights = (
            rng.normal(0, 0.25, (FILTER_WIDTH, 256, NUM_FILTERS)),
            rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS + 1, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(2 * HIDDEN_UNITS),
            np.log([prior / (1 - prior)]),
        )
        network = cls(*(weight.astype(np.float32) for weight in weights))
        # Max-pooled activations are all positive, so zero-centre the weights to avoid saturation.
        network.hidden[:NUM_FILTERS] -= network.hidden[:NUM_FILTERS].mean(axis=0)
        return network

    def probabilities(self, texts: TextArray) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        layout = _ChunkLayout.of(texts)
        pooled = np.full((layout.cells, NUM_FILTERS), -np.inf, np.float32)
        for start in range(0, layout.cells, _BLOCK_SIZE):
            block = slice(start, start + _BLOCK_SIZE)
            symbols = layout.symbols[:, block].astype(np.intp)
            for position in range(_CELL_BYTES):
                activations = self._convolve(
                    symbols[position : position + FILTER_WIDTH]
                )[0]
                np.maximum(pooled[block], activations, out=pooled[block])
        return self._judge(layout, pooled.astype(np.float64))[-1]

    def gradients(
        self, texts: TextArray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> ByteNetwork:
        """Compute the gradient of the weighted sum of cross-entropy losses over ``texts``."""
        layout = _ChunkLayout.of(texts)
        activations = self._convolve(layout.symbols)
        pooled = activations.max(axis=0)
        chunk_features, hidden_out, text_features, probabilities = self._judge(
            layout, pooled
        )

        grad_logits = ((probabilities - labels) * sample_weights).astype(np.float32)
        grad_mean, grad_max = np.split(np.outer(grad_logits, self.output), 2, axis=1)
        is_max = hidden_out == np.repeat(
            text_features[:, HIDDEN_UNITS:], layout.chunks, axis=0
        )
        grad_max /= np.add.reduceat(is_max, layout.first_chunks)
        grad_hidden = np.repeat(
            grad_mean / layout.chunks[:, None], layout.chunks, axis=0
        )
        grad_hidden += is_max * np.repeat(grad_max, layout.chunks, axis=0)
        grad_hidden *= 1 - hidden_out**2

        grad_chunks = grad_hidden @ self.hidden.T
        grad_pooled = np.zeros(pooled.shape)
        diff_sign = np.sign(pooled[layout.left] - pooled[layout.right])
        grad_chunk_max = grad_chunks[:, :NUM_FILTERS]
        grad_diff = (
            -grad_chunks[:, NUM_FILTERS:]
            * chunk_features[:, NUM_FILTERS:]
            * diff_sign
            * _GAP_SCALE
        )
        grad_pooled[layout.left] += grad_chunk_max * (diff_sign >= 0) + grad_diff
        grad_pooled[layout.right] += grad_chunk_max * (diff_sign < 0) - grad_diff
        max_positions = (
            (activations == pooled)
            * np.arange(_CELL_BYTES, dtype=np.uint8)[:, None, None]
        ).max(0)
        grad_filters = np.empty_like(self.filters)
        for offset in range(FILTER_WIDTH):
            input_bytes = layout.symbols[
                max_positions + offset, np.arange(layout.cells)[:, None]
            ]
            flat_indices = input_bytes.astype(np.intp) * NUM_FILTERS + np.arange(
                NUM_FILTERS
            )
            grad_filters[offset].flat = np.bincount(
                flat_indices.ravel(), grad_pooled.ravel(), 256 * NUM_FILTERS
            )
        return ByteNetwork(
            grad_filters,
            chunk_features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ text_features,
            grad_logits.sum(keepdims=True),
        )

    def _convolve(self, symbols: np.ndarray) -> np.ndarray:
        """Convolve all filters along the first axis, without padding."""
        output_length = len(symbols) - FILTER_WIDTH + 1
        activations = self.filters[0].take(symbols[:output_length], axis=0)
        for offset in range(1, FILTER_WIDTH):
            activations += self.filters[offset].take(
                symbols[offset : offset + output_length], axis=0
            )
        return activations

    def _judge(
        self, layout: _ChunkLayout, pooled: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass from each cell's max-pooled activations.

        Return the chunk features, hidden activations, text features and probabilities.
        """
        left = pooled[layout.left]
        right = pooled[layout.right]
        distances = np.abs(left - right).sum(axis=1)
        similarity = (
            np.exp(-distances * _GAP_SCALE)
            * (layout.left != layout.right)
            * _SAMENESS_GAIN
        )
        chunk_features = np.column_stack([np.maximum(left, right), similarity])
        hidden_out = np.tanh(
            np.einsum("cf,fu->cu", chunk_features, self.hidden) + self.hidden_bias
        )
        means = (
            np.add.reduceat(hidden_out, layout.first_chunks) / layout.chunks[:, None]
        )
        text_features = np.hstack(
            [means, np.maximum.reduceat(hidden_out, layout.first_chunks)]
        )
        logits = (text_features * self.output).sum(axis=1) + self.output_bias
        return (
            chunk_features,
            hidden_out,
            text_features,
            0.5 + 0.5 * np.tanh(logits / 2),
        )


def train(
    texts: TextArray,
    labels: np.ndarray,
    steps: int = 500,
    batch_size: int = 32,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> ByteNetwork:
    """Fit a network to binary ``labels`` with Adam. Training is deterministic.

    Batches sample both classes equally so that a minority class is also learned, and are reweighted
    by the true class frequencies. If either class is absent, the network predicts the smoothed
    frequency of label 1 for every text.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained((labels.sum() + 1) / (len(labels) + 2), rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return network
    per_class = batch_size // 2
    sample_weights = np.repeat(
        [len(indices) / len(labels) / per_class for indices in class_indices], per_class
    )
    moments = [np.zeros((2, *param.shape), np.float32) for param in astuple(network)]
    for step in range(1, steps + 1):
        rows = np.concatenate(
            [rng.choice(indices, per_class) for indices in class_indices]
        )
        gradients = network.gradients(
            _crop_randomly(texts, rows, rng), labels[rows], sample_weights
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            vars(network).values(), vars(gradients).values(), moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _crop_randomly(
    texts: TextArray, rows: np.ndarray, rng: np.random.Generator
) -> TextArray:
    """Select the texts at ``rows`` and randomly crop most of them to augment small datasets."""
    lengths = texts.lengths[rows]
    crop_lengths = np.minimum(
        lengths, (2 ** rng.uniform(4, 12, len(rows))).astype(np.int64)
    )
    crop_lengths = np.where(
        rng.random(len(rows)) < _UNCROPPED_FRACTION, lengths, crop_lengths
    )
    starts = texts.offsets[rows] + rng.integers(lengths - crop_lengths + 1)
    return texts.excerpts(starts, crop_lengths)


@dataclass(frozen=True)
class _ChunkLayout:
    """Texts split into cells, with adjacent cells paired into chunks.

    ``symbols[:, c]`` holds the bytes of cell ``c`` plus the lookahead bytes that the filters need.
    Chunk ``i`` consists of cells ``left[i]`` and ``right[i]``; text ``t`` has ``chunks[t]`` chunks.
    """

    symbols: np.ndarray
    left: np.ndarray
    right: np.ndarray
    chunks: np.ndarray

    @classmethod
    def of(cls, texts: TextArray) -> _ChunkLayout:
        cell_counts = texts.lengths // _CELL_BYTES + 1
        padding = bytes([_PADDING_BYTE])
        padded_texts = (
            texts[row].ljust(size, padding)
            for row, size in enumerate((cell_counts * _CELL_BYTES).tolist())
        )
        buffer = np.frombuffer(
            b"".join([*padded_texts, padding * (FILTER_WIDTH - 1)]), np.uint8
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            buffer, _CELL_BYTES + FILTER_WIDTH - 1
        )
        symbols = windows[::_CELL_BYTES].T.copy()
        symbols[_CELL_BYTES:, np.cumsum(cell_counts) - 1] = _PADDING_BYTE
        chunk_counts = np.maximum(cell_counts - 1, 1)
        left = concat_ranges(lengths_to_offsets(cell_counts)[:-1], chunk_counts)
        return cls(
            symbols, left, left + np.repeat(cell_counts > 1, chunk_counts), chunk_counts
        )

    @property
    def cells(self) -> int:
        return self.symbols.shape[1]

    @property
    def first_chunks(self) -> np.ndarray:
        return lengths_to_offsets(self.chunks)[:-1]
