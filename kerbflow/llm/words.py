"""Vectorized tokenization and 64-bit hashing of words and n-grams within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

SLICE_BYTES = 1 << 20
BOUNDARY_TOKEN = 0
BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's byte length plus one, so that empty texts have a nonzero size."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about ``limit`` bytes to bound a task's memory usage."""
    return slice_by_size(text_sizes(texts), limit)


def split_batches(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by applying :func:`text_slices` to their ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in text_slices(batch["text"], limit)
    )


class TokenizedTexts:
    """The ASCII-lowercased words of a batch of texts, in order, with per-text word ``counts``."""

    def __init__(self, texts: pa.Array):
        lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        # Padding terminates each text's last word and keeps 8-byte loads within a word in bounds.
        _, offsets, content = pc.binary_join_element_wise(
            lowercased, " " * 8, ""
        ).buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
        data = np.frombuffer(content, np.uint8, offsets[-1])
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._octets = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
        self.counts = np.diff(np.searchsorted(self._starts, offsets))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._load(self._starts, self._lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.heads()) + self._lengths.astype(np.uint64) * GOLDEN_GAMMA
        long_indices = np.flatnonzero(self._lengths > 8)
        tail_counts = (self._lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, tail_counts)
        offsets = 8 * spans(np.ones_like(tail_counts), tail_counts)
        tails = self._load(
            self._starts[word_indices] + offsets, self._lengths[word_indices] - offsets
        )
        tails = mix64(mix64(tails) + offsets.astype(np.uint64))
        hashes[long_indices] += np.add.reduceat(
            tails, lengths_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes)

    def with_ends(self, values: np.ndarray) -> np.ndarray:
        """Insert a ``BOUNDARY_TOKEN`` after each text in an array of per-word values."""
        return np.insert(values, np.cumsum(self.counts), BOUNDARY_TOKEN)

    def _load(self, positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return self._octets[positions] & BYTE_MASKS[np.minimum(remaining_bytes, 8)]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in order and the word count of each text."""
    words = TokenizedTexts(texts)
    return words.hashes(), words.counts


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`hash_words`, but append a ``BOUNDARY_TOKEN`` to each text."""
    words = TokenizedTexts(texts)
    return words.with_ends(words.hashes()), words.counts + 1


def lag_within_text(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one position within each text, using ``fill_value`` at the start of a text."""
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(lengths)[:-1]] = fill_value
    return shifted


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words forms a single shingle; a text with no words has none.
    """
    hashes, counts = hash_words(texts)
    starts = lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[spans(starts[:-1], counts)] = hashes
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        shingles = shingles * GOLDEN_GAMMA + padded[offset : offset + starts[-1]]
    shingles = mix64(shingles)

    sets = []
    for start, count in zip(starts, np.maximum(counts - width + 1, counts > 0)):
        sorted_shingles = np.sort(shingles[start : start + count])
        is_first = np.ones(count, bool)
        is_first[1:] = sorted_shingles[1:] != sorted_shingles[:-1]
        sets.append(sorted_shingles[is_first])
    return sets
