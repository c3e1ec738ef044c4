"""Language model scoring with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of the uniform distribution and the maximum-likelihood
estimates of every order. The weights depend on a *bucket*, defined by the length of the token's
longest known context and the log2 of that context's count. They are fitted by expectation-
maximisation (EM) on leave-one-out counts: each training document is removed from the counts in turn
and predicted from the rest. Tokens are aggregated by their quantised estimates, so one pass over
the corpus produces a small table on which all iterations run.

Tokens are the ASCII-lowercased words plus one end token. A null or empty text has only the end
token, and texts are never truncated. Duplicate rows are all counted and get the same score, and a
null ``doc_id`` is passed through. Without training rows every score is 0. Empty input gives empty
output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from kerbflow.llm.corpus import doc_id, text_or_empty
from kerbflow.llm.execution import step_settings
from kerbflow.llm.ngram_counts import Chunk, CountedCorpus
from kerbflow.llm.words import slice_by_size, lengths_to_offsets, lag_within_text

SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"

_CELL_SCHEMA = "cell long, tokens long"
_OCTAVES = 64
_STEPS_PER_OCTAVE = 2
_ZERO_STEP = 255
_TOKENS_PER_BATCH = 1 << 17
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class _CorpusTotals:
    tokens: int
    documents: int
    vocabulary: int


class DeletedInterpolation:
    """An n-gram model of ``order`` 1 to 3, fitted on the rows of ``docs`` where ``trains`` is true.

    ``weights[k, b]`` holds the interpolation weights (uniform first, then by increasing order) for
    tokens with ``k`` known contexts, the longest of which occurred about 2^b times.
    ``chunk_tokens`` limits the tokens a task holds in memory, and ``fan_out`` limits the number of
    messages each chunk is split into. Neither affects the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        trains: Column,
        order: int = 2,
        chunk_tokens: int = 1_500_000,
        fan_out: int = 4096,
    ):
        if not 1 <= order <= 3:
            raise ValueError("order must be 1, 2 or 3")
        if chunk_tokens < 1 or fan_out < 2:
            raise ValueError("chunk_tokens must be positive and fan_out at least 2")
        rows = docs.select(
            doc_id(), trains.eqNullSafe(True).alias("trains"), text_or_empty()
        )
        self._corpus = corpus = CountedCorpus(rows, order, chunk_tokens, fan_out)
        self._totals = _CorpusTotals(
            corpus.train_tokens, corpus.train_documents, corpus.vocabulary_size
        )
        with step_settings(docs.sparkSession):
            cells = corpus.map_chunks(
                partial(_count_tokens_by_cell, totals=self._totals), _CELL_SCHEMA
            )
            histogram = cells.groupBy("cell").sum("tokens").toArrow().sort_by("cell")
        cells, token_counts = (column.to_numpy() for column in histogram)
        self.weights = _fit_weights(cells, token_counts, order, corpus.vocabulary_size)

    def scores(self) -> DataFrame:
        """Score every row, training or held-out, and return the result as ``SCORE_SCHEMA``.

        ``score`` is the text's log10 probability, and ``base_score`` is the same under an add-one
        unigram model. ``n_known`` is how many of its ``n_tokens`` occur in the training data, which
        has ``train_tokens`` tokens.
        """
        score_fn = partial(_score_chunk, totals=self._totals, weights=self.weights)
        return self._corpus.map_chunks(score_fn, SCORE_SCHEMA)


def _split_chunk(chunk: Chunk) -> Iterator[Chunk]:
    return (
        chunk[doc_slice]
        for doc_slice in slice_by_size(chunk.lengths, _TOKENS_PER_BATCH)
    )


def _compute_mle_estimates(
    counts: list[np.ndarray],
    lengths: np.ndarray,
    total_tokens: np.ndarray,
    num_docs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's maximum-likelihood estimate for every order, and its bucket.

    A context's count is the (n-1)-gram count at the previous token, or ``num_docs`` at the start of
    a document.
    """
    higher_order = [
        lag_within_text(lower_order, lengths, num_docs) for lower_order in counts[:-1]
    ]
    context_counts = np.stack([total_tokens, *higher_order])
    num_known = np.count_nonzero(context_counts > 0, axis=0)
    longest_count = np.maximum(
        np.take_along_axis(context_counts, num_known[None] - 1, axis=0)[0], 1
    )
    return (
        np.stack(counts) / np.maximum(context_counts, 1),
        num_known * _OCTAVES + np.frexp(longest_count)[1] - 1,
    )


def _count_tokens_by_cell(chunk: Chunk, totals: _CorpusTotals) -> pa.Table:
    """Count training tokens by *cell*: the bucket packed with a byte per leave-one-out estimate."""
    train_cells = []
    for batch in _split_chunk(chunk):
        doc_idx = np.repeat(np.arange(len(batch.lengths)), batch.lengths)
        leave_one_out_counts = []
        for ngrams, counts in zip(batch.ngrams, batch.counts):
            doc_ngram_keys = doc_idx << 32 | ngrams
            _, inverse, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            leave_one_out_counts.append(
                counts.astype(np.int64) - in_doc_counts[inverse]
            )
        other_tokens = totals.tokens - batch.lengths[doc_idx]
        estimates, cells = _compute_mle_estimates(
            leave_one_out_counts, batch.lengths, other_tokens, totals.documents - 1
        )
        for estimate in estimates:
            steps = -_STEPS_PER_OCTAVE * np.log2(np.where(estimate > 0, estimate, 1))
            cells = cells << 8 | np.where(
                estimate > 0, np.rint(steps).astype(np.int64), _ZERO_STEP
            )
        train_cells.append(cells[batch.trains[doc_idx]])
    cells, token_counts = np.unique(np.concatenate(train_cells), return_counts=True)
    return pa.table({"cell": cells, "tokens": token_counts})


def _fit_weights(
    cells: np.ndarray, token_counts: np.ndarray, order: int, vocabulary: int
) -> np.ndarray:
    """Fit weights for each number of known contexts, then refine them per bucket."""
    steps = (cells >> 8 * np.arange(order - 1, -1, -1)[:, None]) & 0xFF
    estimates = np.where(steps == _ZERO_STEP, 0, 0.5 ** (steps / _STEPS_PER_OCTAVE))
    estimates = np.vstack([np.full(len(cells), 1 / (vocabulary + 1)), estimates])
    buckets = cells >> 8 * order
    uniform_prior = np.tri(order + 1) / np.arange(1, order + 2)[:, None]
    coarse = _run_em(estimates, token_counts, buckets // _OCTAVES, uniform_prior)
    fine = _run_em(
        estimates, token_counts, buckets, np.repeat(coarse, _OCTAVES, axis=0)
    )
    return fine.reshape(order + 1, _OCTAVES, order + 1)


def _run_em(
    estimates: np.ndarray,
    token_counts: np.ndarray,
    groups: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit each group's weights with EM, giving its ``prior`` a pseudo-count of one token."""
    weights = prior
    for _ in range(_MAX_ITERATIONS):
        joint = estimates * weights[groups].T
        soft_counts = joint * (token_counts / joint.sum(axis=0))
        expected = prior + np.stack(
            [np.bincount(groups, c, len(prior)) for c in soft_counts], axis=1
        )
        weights, prev_weights = expected / expected.sum(axis=1, keepdims=True), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _score_chunk(chunk: Chunk, totals: _CorpusTotals, weights: np.ndarray) -> pa.Table:
    bucket_weights = weights.reshape(-1, weights.shape[-1]).T
    tables = []
    for batch in _split_chunk(chunk):
        counts = [order_counts.astype(np.int64) for order_counts in batch.counts]
        total_tokens = np.full(len(counts[0]), totals.tokens)
        estimates, buckets = _compute_mle_estimates(
            counts, batch.lengths, total_tokens, totals.documents
        )
        uniform_weight, *order_weights = bucket_weights[:, buckets]
        probs = uniform_weight / (totals.vocabulary + 1) + sum(
            map(np.multiply, order_weights, estimates)
        )
        add_one_probs = (counts[0] + 1) / (totals.tokens + totals.vocabulary + 1)
        starts = lengths_to_offsets(batch.lengths)[:-1]
        columns = {
            "doc_id": batch.doc_ids,
            "n_tokens": batch.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), totals.tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
            "score": np.add.reduceat(np.log10(probs), starts),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)
