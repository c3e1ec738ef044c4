"""Bottom-k sketches and task-local near-duplicate detection on a bounded tile of documents."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbflow.llm.execution import Batches
from kerbflow.llm.words import (
    lengths_to_offsets,
    shingle_sets,
    split_batches,
    spans,
    text_slices,
)

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_digest binary, sketch array<long>"
LINK_SCHEMA = "node long, parent long"

_MISSING_HASH = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    ``percent`` is the minimum Jaccard similarity between sets of ``shingle_words``-word shingles.
    A sketch holds the ``sketch_size`` smallest hashes of a set. ``miss_rate`` bounds the sketch
    filter's false negative probability for a pair at the similarity threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 128
    miss_rate: float = 1e-9

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(f"not a usable similarity: {self}")

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of shared hashes required in a full union sketch (a binomial quantile)."""
        n, p = self.sketch_size, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(tail <= self.miss_rate for tail in accumulate(pmf)), 1)


def sketch_documents(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Convert batches of ``doc_id`` and ``text`` to ``SKETCH_SCHEMA`` batches.

    The 128-bit digest covers the full shingle set.
    """
    for batch in split_batches(batches):
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        sketches = [
            shingles[: similarity.sketch_size].view(np.int64) for shingles in sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "sketch": pa.array(sketches, pa.list_(pa.int64())),
            }
        )


def count_sketch_overlap(
    sketch: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared hash count and size of the union sketch with each of ``others``."""
    merged = np.sort(np.hstack([others, np.broadcast_to(sketch, others.shape)]))
    is_valid = merged != _MISSING_HASH
    is_duplicate = np.zeros_like(is_valid)
    is_duplicate[:, 1:] = (merged[:, 1:] == merged[:, :-1]) & is_valid[:, 1:]
    ranks = np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int32)
    overlap = np.count_nonzero(is_duplicate & (ranks <= len(sketch)), axis=1)
    return overlap, np.minimum(ranks[:, -1], len(sketch))


class _TileIndex:
    """A tile's inverted index, sketches and shingle sets, with documents keyed by row index."""

    def __init__(
        self, texts: pa.Array, listed: pa.ListArray, similarity: SimilarityConfig
    ):
        self.similarity = similarity
        sets = []
        for row_slice in text_slices(texts):
            sets += shingle_sets(texts[row_slice], similarity.shingle_words)
        self.sizes = np.array([len(shingles) for shingles in sets])
        self.starts = lengths_to_offsets(self.sizes)
        unique_shingles, self.shingles = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self.held_by = np.full(len(unique_shingles), -1, np.int32)

        self.sketches = np.full(
            (len(sets), similarity.sketch_size), _MISSING_HASH, np.uint64
        )
        for sketch, shingles in zip(self.sketches, sets):
            sketch[: len(shingles)] = shingles[: len(sketch)]

        keys = listed.flatten().to_numpy()
        key_counts = pc.list_value_length(listed).to_numpy()
        order = np.argsort(keys)
        self.postings = np.repeat(np.arange(len(sets)), key_counts)[order]
        self.list_starts = np.searchsorted(keys[order], keys)
        self.list_lengths = (
            np.searchsorted(keys[order], keys, "right") - self.list_starts
        )
        self.first_lists = lengths_to_offsets(key_counts)

    def near(self, doc_idx: int, eligible: np.ndarray) -> np.ndarray:
        """Return the indices of ``eligible`` documents that are near duplicates of ``doc_idx``."""
        candidates = self._overlapping(doc_idx, eligible)
        for predicate in (self._estimated_near, self._exactly_near):
            if len(candidates):
                candidates = candidates[predicate(doc_idx, candidates)]
        return candidates

    def _overlapping(self, doc_idx: int, eligible: np.ndarray) -> np.ndarray:
        lists = slice(*self.first_lists[doc_idx : doc_idx + 2])
        overlaps = np.zeros_like(eligible)
        overlaps[
            self.postings[spans(self.list_starts[lists], self.list_lengths[lists])]
        ] = True
        size = self.sizes[doc_idx]
        percent = self.similarity.percent
        size_mask = 100 * np.minimum(self.sizes, size) >= percent * np.maximum(
            self.sizes, size
        )
        return np.flatnonzero(overlaps & eligible & size_mask & (size > 0))

    def _estimated_near(self, doc_idx: int, candidates: np.ndarray) -> np.ndarray:
        overlap, size = count_sketch_overlap(
            self.sketches[doc_idx], self.sketches[candidates]
        )
        meets_threshold = 100 * overlap >= self.similarity.percent * size
        return meets_threshold | (overlap >= self.similarity.least_agreement)

    def _exactly_near(self, doc_idx: int, candidates: np.ndarray) -> np.ndarray:
        self.held_by[self.shingles[slice(*self.starts[doc_idx : doc_idx + 2])]] = (
            doc_idx
        )
        sizes = self.sizes[candidates]
        is_shared = (
            self.held_by[self.shingles[spans(self.starts[candidates], sizes)]]
            == doc_idx
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * overlap >= self.similarity.percent * (
            sizes + self.sizes[doc_idx] - overlap
        )


def link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return ``LINK_SCHEMA`` edges between a tile's ``component`` IDs as a forest, not all pairs.

    Query rows (``seeks``) are compared with candidate rows (``offered``) in other components. If
    two rows are both candidates and both act as queries in some tile, only the smaller ``doc_id``
    runs the comparison. ``settled`` rows are not queries in any tile.
    """
    doc_ids, initial_components, is_query, is_candidate, is_settled = (
        tile[name].to_numpy()
        for name in ("doc_id", "component", "seeks", "offered", "settled")
    )
    index = _TileIndex(
        tile["text"].combine_chunks(), tile["listed"].combine_chunks(), similarity
    )
    components = initial_components.copy()
    for doc_idx in np.flatnonzero(is_query)[np.argsort(doc_ids[is_query])]:
        in_other_component = components != components[doc_idx]
        eligible = (
            is_candidate
            & in_other_component
            & (is_settled | (doc_ids > doc_ids[doc_idx]))
        )
        if eligible.any() and len(matches := index.near(doc_idx, eligible)):
            to_merge = np.append(components[matches], components[doc_idx])
            components[np.isin(components, to_merge)] = to_merge.min()
    nodes, first_indices = np.unique(initial_components, return_index=True)
    parents = components[first_indices]
    return pa.table(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )
