import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm.ngram_counts import CountedCorpus, shards_per_hop
from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, generate_text, words_of


def extract_ngrams(text, n):
    tokens = [None] * (n - 1) + words_of(text) + [None]
    return list(zip(*(tokens[offset:] for offset in range(n))))


@pytest.mark.parametrize("shards", [1, 2, 4096, 4097, 11_000_000, 4096**2 + 1])
def test_shards_per_hop_respects_fan_out_limit(shards):
    shard_counts = shards_per_hop(shards, 4096)
    assert shards <= shard_counts[-1] <= 1.05 * shards
    assert len(shard_counts) == 1 + (shards > 4096) + (shards > 4096**2)
    assert all(
        curr % prev == 0 and curr // prev <= 4096
        for prev, curr in pairwise([1, *shard_counts])
    )


@pytest.mark.parametrize(("fan_out", "hops"), [(1000, 1), (12, 2), (5, 3)])
def test_counts_are_exact_for_any_number_of_shuffle_hops(spark, fan_out, hops):
    rng, chunk_tokens = random.Random(1), 3_000
    rows = [(n, generate_text(rng, rng.randrange(300))) for n in range(100, 700)]
    rows += [row[:2] for row in EDGE_CASE_ROWS]
    num_tokens = sum(len(extract_ngrams(text, 1)) for _, text in rows)
    assert len(shards_per_hop(num_tokens // chunk_tokens + 1, fan_out)) == hops

    def split_counts_by_document(chunk):
        ends = np.cumsum(chunk.lengths)[:-1]
        unigram_counts, bigram_counts = (
            np.split(counts.astype(np.int64), ends) for counts in chunk.counts
        )
        return pa.table(
            {"doc_id": chunk.doc_ids, "words": unigram_counts, "pairs": bigram_counts}
        )

    docs_df = create_corpus_df(spark, rows).selectExpr(
        "doc_id", "NOT doc_id % 5 <=> 0 AS trains", "text"
    )
    corpus = CountedCorpus(docs_df, 2, chunk_tokens, fan_out)
    schema = "doc_id long, words array<long>, pairs array<long>"
    actual = corpus.map_chunks(split_counts_by_document, schema).collect()

    training_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 5]
    ngram_counts = Counter(
        ngram
        for text in training_texts
        for n in (1, 2)
        for ngram in extract_ngrams(text, n)
    )
    expected = Counter(
        (
            doc_id,
            *(
                tuple(ngram_counts[ngram] for ngram in extract_ngrams(text, n))
                for n in (1, 2)
            ),
        )
        for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(row.words), tuple(row.pairs)) for row in actual)
        == expected
    )
    assert corpus.vocabulary_size == sum(len(ngram) == 1 for ngram in ngram_counts)
