import json
import math
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm import elias_fano, tokens
from kerbflow.llm.elias_fano import EliasFano
from kerbflow.llm.token_files import TokenFile, read_token_files, write_token_files
from kerbflow.llm.tokens import Vocabulary
from kerbflow.session import scoped_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    unpack_token_ids,
    make_reference_encoder,
    generate_text,
)

EDGE_CASE_TEXT = st.lists(
    st.sampled_from([*"aΣ'sé́1. \t\n\x0b\x01,\x1c  ", "<|endoftext|>"])
).map("".join)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 40)))
def test_elias_fano_select_returns_every_value(values):
    decoded = EliasFano(elias_fano.encode(np.array(sorted(values), np.uint64)))
    assert decoded.select(np.arange(len(values))[::-1]).tolist() == sorted(
        values, reverse=True
    )


def test_elias_fano_meets_space_bound_and_rejects_invalid_input():
    end_offsets = np.cumsum(
        np.random.default_rng(1).lognormal(6, 1.5, 50_000).astype(np.uint64)
    )
    encoded = elias_fano.encode(end_offsets)
    assert (
        8 * len(encoded) / len(end_offsets)
        < math.log2(end_offsets[-1] / len(end_offsets)) + 2.25
    )
    assert (EliasFano(encoded).select(np.arange(len(end_offsets))) == end_offsets).all()
    with pytest.raises(IndexError):
        EliasFano(encoded).select([len(end_offsets)])
    with pytest.raises(ValueError, match="must not fall"):
        elias_fano.encode(end_offsets[::-1])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 5_000)
    vocabulary = Vocabulary.load(name, end_id=1)
    encode = make_reference_encoder(vocabulary)

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.none() | st.text() | EDGE_CASE_TEXT, min_size=1))
    def assert_matches_reference(texts):
        ids, counts = vocabulary.encode(pa.array(["skipped", *texts], pa.string())[1:])
        ids_per_text = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert ids_per_text == list(map(encode, texts))

    assert_matches_reference()


def test_latin1_words_bypass_regex_with_same_token_ids(vocabulary, monkeypatch):
    letters = [
        chr(code) for code in (*range(65, 123), *range(192, 256)) if chr(code).isalpha()
    ]
    fast_path_words = [
        *letters,
        *(a + b for a in letters for b in letters),
        "".join(letters) * 50,
    ]
    fallback_words = [
        "it's",
        "a1",
        "a×b",
        "e\u0301",
        "ΟΔΟΣ",
        "İ",
        "a</w>",
        "<|endoftext|>",
    ]
    words = random.Random(4).sample(
        fast_path_words + fallback_words, len(fast_path_words) + len(fallback_words)
    )
    encoder = tokens._CachingEncoder(vocabulary.definition)
    recorded_words = []
    original_ids_of = encoder._ids_of
    encode = make_reference_encoder(vocabulary)

    def spy_ids_of(texts):
        recorded_words.extend(word for text in texts for word in text.split())
        return original_ids_of(texts)

    monkeypatch.setattr(encoder, "_ids_of", spy_ids_of)
    assert encoder.encode(pa.array(words)).to_pylist() == [
        encode(word)[:-1] for word in words
    ]
    assert set(recorded_words) & set(words) == set(fallback_words)


@pytest.mark.parametrize(
    "part", ["normalizer", "pre_tokenizer", "added_tokens", "model"]
)
def test_custom_tokenizer_config_applies_to_latin1_words(vocabulary, part):
    config = json.loads(vocabulary.definition)
    text = "Straße kalomi"
    if part == "normalizer":
        config[part]["normalizers"][0] = dict(
            type="Replace", pattern={"String": "ß"}, content="ss"
        )
    elif part == "pre_tokenizer":
        config[part]["pretokenizers"][0]["pattern"] = {"Regex": r"\p{L}{1,3}|\S"}
    elif part == "added_tokens":
        config[part].append({**config[part][0], "id": 49408, "content": "kalomi"})
    else:
        config[part]["end_of_word_suffix"] = None
    custom_vocabulary = Vocabulary(json.dumps(config), vocabulary.end_id)
    ids, _ = custom_vocabulary.encode(pa.array([text]))
    assert (
        ids.tolist()
        == make_reference_encoder(custom_vocabulary)(text)
        != make_reference_encoder(vocabulary)(text)
    )


def assert_round_trip(spark, folder, rows, vocabulary):
    def sort_key(row):
        signed_hash_order = xxhash.xxh64_intdigest((row[1] or "").encode(), 42) ^ 2**63
        return row[0] is not None, row[0], signed_hash_order

    sorted_rows = sorted(rows, key=sort_key)
    encoded = list(
        map(make_reference_encoder(vocabulary), (row[1] for row in sorted_rows))
    )
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(sorted_rows, offsets, encoded)
    ]
    actual = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in actual] == expected


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_rows_round_trip_in_order(
    spark, odd_docs, vocabulary, tmp_path, end_id
):
    vocabulary = Vocabulary(vocabulary.definition, end_id)
    write_token_files(odd_docs, vocabulary, str(tmp_path / "with space"))
    assert_round_trip(spark, tmp_path / "with space", EDGE_CASE_ROWS, vocabulary)


def test_multi_file_round_trip_ignores_files_from_failed_tasks(
    spark, vocabulary, tmp_path
):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, rng.randrange(40)))
        for n in rng.sample(range(10**9), 2_000)
    ]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            create_corpus_df(spark, rows),
            vocabulary,
            str(tmp_path),
            tokens_per_file=3_000,
        )
    first_file, *other_files = sorted((tmp_path / "parts").iterdir())
    assert len(other_files) > 16
    (tmp_path / "parts" / "lost-attempt.ids").write_bytes(first_file.read_bytes()[:100])
    assert_round_trip(spark, tmp_path, rows, vocabulary)

    with pa.OSFile(str(first_file)) as source:
        assert TokenFile(source)[5].tolist() == make_reference_encoder(vocabulary)(
            sorted(rows)[5][1]
        )
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFile(pa.BufferReader(first_file.read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(create_corpus_df(spark, rows), vocabulary, str(tmp_path))


def test_empty_input_writes_empty_dataset(spark, no_docs, vocabulary, tmp_path):
    write_token_files(no_docs, vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
