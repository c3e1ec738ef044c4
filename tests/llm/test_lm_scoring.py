import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.llm.lm_scoring import DeletedInterpolation
from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, generate_text, words_of
from tests.support import assert_same_rows


def ngrams(text, order):
    """Return, for each token, the n-grams of length 1 to `order` that end with it."""
    tokens = [" start"] * (order - 1) + words_of(text) + [" end"]
    ends = range(order, len(tokens) + 1)
    return [[tuple(tokens[end - n : end]) for n in range(1, order + 1)] for end in ends]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        ngrams_per_token = (grams for text in texts for grams in ngrams(text, order))
        self.grams = Counter(gram for grams in ngrams_per_token for gram in grams)
        self.contexts = Counter()
        for gram, count in self.grams.items():
            self.contexts[gram[:-1]] += count
        self.vocabulary = sum(len(gram) == 1 for gram in self.grams)

    def estimates(self, text):
        """Yield each token's weight bucket and per-order probabilities, uniform first."""
        for grams in ngrams(text, self.order):
            context_counts = [self.contexts[gram[:-1]] for gram in grams]
            nonzero_counts = [count for count in context_counts if count]
            probs = [
                self.grams[gram] / max(count, 1)
                for gram, count in zip(grams, context_counts)
            ]
            yield (len(nonzero_counts), nonzero_counts[-1].bit_length() - 1), [
                1 / (self.vocabulary + 1),
                *probs,
            ]

    def row(self, doc_id, text, weights):
        unigram_counts = [self.grams[grams[0]] for grams in ngrams(text, self.order)]
        total = self.contexts[()]
        base_score = math.fsum(
            math.log10((count + 1) / (total + self.vocabulary + 1))
            for count in unigram_counts
        )
        score = math.fsum(
            math.log10(weights[bucket] @ p) for bucket, p in self.estimates(text)
        )
        return (
            doc_id,
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            total,
            base_score,
            score,
        )


def generate_phrase_corpus():
    rng = random.Random(1)
    phrases = [generate_text(rng, 3) for _ in range(30)]
    return [
        (
            n,
            " ".join(
                rng.choices([*phrases, generate_text(rng, 2)], k=rng.randrange(25))
            ),
        )
        for n in range(120)
    ]


@pytest.mark.parametrize(
    ("order", "chunk_tokens"), [(1, 10_000), (2, 10_000), (3, 150)]
)
def test_scores_match_reference_for_any_chunk_size(spark, order, chunk_tokens):
    rows = generate_phrase_corpus()
    model = DeletedInterpolation(
        create_corpus_df(spark, rows), F.col("doc_id") < 100, order, chunk_tokens
    )
    assert model.weights.sum(axis=2) == pytest.approx(1)
    reference = ReferenceNgramModel([text for _, text in rows[:100]], order)
    scores = model.scores().collect()
    assert_same_rows(scores, [reference.row(*row, model.weights) for row in rows])
    if order > 1:
        held_out = [row for row in scores if row.doc_id >= 100]
        assert sum(row.score for row in held_out) > 0.7 * sum(
            row.base_score for row in held_out
        )


def test_weights_maximize_leave_one_out_likelihood(spark):
    texts = [text for _, text in generate_phrase_corpus()]
    weights = DeletedInterpolation(
        create_corpus_df(spark, list(enumerate(texts))), F.lit(True)
    ).weights
    held_out_estimates = [
        estimate
        for n, text in enumerate(texts)
        for estimate in ReferenceNgramModel(texts[:n] + texts[n + 1 :], 2).estimates(
            text
        )
    ]
    frequent_buckets = [
        bucket
        for bucket, count in Counter(b for b, _ in held_out_estimates).items()
        if count > 200
    ]
    assert len(frequent_buckets) > 1
    for bucket in frequent_buckets:
        probs = np.array([p for b, p in held_out_estimates if b == bucket])
        em_weights = np.full(3, 1 / 3)
        for _ in range(500):
            em_weights = (probs * em_weights / (probs @ em_weights)[:, None]).mean(
                axis=0
            )
        assert weights[bucket] == pytest.approx(em_weights, abs=0.02)


def test_edge_case_rows_are_counted_and_scored(odd_docs):
    model = DeletedInterpolation(odd_docs, F.col("doc_id") != 6)
    reference = ReferenceNgramModel(
        [row[1] for row in EDGE_CASE_ROWS if row[0] not in (6, None)], 2
    )
    expected = [reference.row(*row[:2], model.weights) for row in EDGE_CASE_ROWS]
    assert_same_rows(model.scores().collect(), expected)


def test_scores_are_zero_without_training_rows(spark, no_docs):
    untrained = DeletedInterpolation(
        create_corpus_df(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert_same_rows(
        untrained.scores().collect(), [(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)]
    )
    assert DeletedInterpolation(no_docs, F.lit(True)).scores().collect() == []
