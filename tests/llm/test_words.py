import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm.words import TokenizedTexts, slice_by_size, hash_words, shingle_sets
from tests.llm.support import words_of

TEXTS = st.lists(
    st.none() | st.text("aAbé\x00 \t\n\r\x0b\x1f ", max_size=60), min_size=1
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in words_of(text)]
    assert counts.tolist() == [len(words_of(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte_and_position():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(hash_words(pa.array([" ".join(words)]))[0])) == len(words)


def test_heads_returns_eight_byte_word_prefixes():
    prefixes = TokenizedTexts(pa.array(["Ab abcdefghij"])).heads()
    assert prefixes.tobytes() == b"ab\0\0\0\0\0\0abcdefgh"


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    reference = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    hashed = [
        set(hashes) for hashes in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30)), st.integers(1, 50))
def test_slice_by_size_covers_all_items_and_splits_at_limit(sizes, limit):
    batches = [
        sizes[batch_slice] for batch_slice in slice_by_size(np.array(sizes, int), limit)
    ]
    assert sum(batches, []) == sizes and all(
        sum(batch[:-1]) < limit for batch in batches
    )
