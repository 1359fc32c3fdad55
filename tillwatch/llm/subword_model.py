"""A linear softmax text classifier over averaged, hashed subword embeddings."""

import unicodedata
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from tillwatch.llm.arrays import list_sums, lengths_to_offsets, window_hashes
from tillwatch.llm.words import Words

_SUBWORD_LENGTHS = (1, 2, 3, 4)
_SEPARATOR = 0

# Training segment lengths in subwords, varied so that the model also handles very short texts.
_SEGMENT_LENGTHS = (16, 32, 64, 128, 256)
_BATCH_SIZE = 32


def hash_subwords(words: Words, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each distinct word's character n-grams and return the bucket IDs and per-word offsets.

    Letters are lowercased, and anything but letters and combining marks becomes a separator. An
    n-gram may start or end with a separator, which marks a word boundary.
    """
    letters, offsets = words.spellings(_normalise_character)
    padded = np.insert(letters, offsets, _SEPARATOR)
    starts = offsets + np.arange(len(offsets))
    padded = np.append(padded, [_SEPARATOR] * max(_SUBWORD_LENGTHS))
    is_letter = padded != _SEPARATOR
    num_positions = starts[-1]

    hashes, is_valid = [], []
    for length in _SUBWORD_LENGTHS:
        hashes.append(
            (window_hashes(padded, length)[:num_positions] >> 32).astype(np.uint32)
            % num_buckets
        )
        masks = [is_letter[n : n + num_positions] for n in range(length)]
        is_valid.append(
            np.all(masks[1:-1], axis=0) if length > 2 else np.any(masks, axis=0)
        )
    ids = np.stack(hashes, axis=1)[np.stack(is_valid, axis=1)]
    return ids.view(np.int32), lengths_to_offsets(np.sum(is_valid, axis=0))[starts]


def _normalise_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SEPARATOR
    )


@dataclass(frozen=True)
class SubwordModel:
    """A subword classifier whose last class means "unknown" and is trained on random subwords.

    The logits of a text with ``n`` subwords are scaled by ``sharpness * n / (n + half_length)``.
    """

    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 1.0

    @classmethod
    def train(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        num_classes: int,
        num_buckets: int,
        dimensions: int = 16,
        epochs: int = 8,
        learning_rate: float = 0.5,
    ) -> "SubwordModel":
        """Train on rows of subword bucket IDs using SGD with linear learning rate decay."""
        rng = np.random.default_rng(0)
        embeddings = np.zeros((num_buckets, dimensions), np.float32)
        weights = rng.normal(0, 1, (dimensions, num_classes + 1)).astype(np.float32)
        targets = np.eye(num_classes + 1, dtype=np.float32)
        num_steps = max(500, epochs * len(examples) // _BATCH_SIZE)
        for rate in np.linspace(
            learning_rate, 0, num_steps, endpoint=False, dtype=np.float32
        ):
            batch_idx = rng.integers(len(examples), size=_BATCH_SIZE)
            length = int(rng.choice(_SEGMENT_LENGTHS))
            start = rng.integers(examples.shape[1] - length + 1)
            ids = examples[batch_idx, start : start + length]
            batch_labels = labels[batch_idx]
            ids[:2], batch_labels[:2] = (
                rng.integers(num_buckets, size=(2, length)),
                num_classes,
            )

            hidden = embeddings[ids].mean(axis=1)
            error = rate * (targets[batch_labels] - softmax(hidden @ weights))
            flat_idx = (ids[:, :, None] * dimensions + np.arange(dimensions)).ravel()
            update = np.repeat(error @ weights.T / length, length, axis=0)
            np.add.at(embeddings.ravel(), flat_idx, update.ravel())
            weights += hidden.T @ error / _BATCH_SIZE
        return cls(embeddings, weights)

    def calibrated(self, examples: np.ndarray, labels: np.ndarray) -> "SubwordModel":
        """Return a copy with the logit scaling that minimises log loss on held-out examples.

        Targets are smoothed as in Platt scaling to avoid overconfidence on a small, perfectly
        classified sample.
        """
        lengths = (4, 16, 64, 256, examples.shape[1])
        bucket_logits = self.embeddings @ self.weights
        logits = np.array(
            [bucket_logits[row[:n]].mean(axis=0) for n in lengths for row in examples]
        )
        counts = np.repeat(lengths, len(examples))
        num_classes = logits.shape[1]
        targets = np.eye(num_classes)[np.tile(labels, len(lengths))] * len(labels) + 1

        def loss(model: SubwordModel) -> float:
            return -(
                targets * np.log(model._probabilities(logits, counts) + 1e-12)
            ).sum()

        grid = product(np.geomspace(0.25, 8, 16), np.geomspace(1, 256, 9))
        return min(
            (replace(self, sharpness=s, half_length=h) for s, h in grid), key=loss
        )

    def probabilities(self, words: Words) -> np.ndarray:
        """Predict class probabilities for each text, embedding each distinct word only once."""
        ids, offsets = hash_subwords(words, len(self.embeddings))
        codes, ids = words.codes.astype(np.intp), ids.astype(np.intp)
        counts = list_sums(np.diff(offsets)[codes], words.offsets)
        # Averaging commutes with the linear layer, so sum in whichever space has fewer dimensions.
        project_first = self.weights.shape[1] < self.weights.shape[0]
        table = (
            self.weights.T @ self.embeddings.T if project_first else self.embeddings.T
        )
        sums = [
            list_sums(list_sums(row[ids], offsets)[codes], words.offsets)
            for row in table
        ]
        means = np.array(sums).T / np.maximum(counts, 1)[:, None]
        return self._probabilities(
            means if project_first else means @ self.weights, counts
        )

    def _probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(
            logits * (self.sharpness * counts / (counts + self.half_length))[:, None]
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
