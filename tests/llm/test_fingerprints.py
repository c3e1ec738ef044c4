import random
import statistics

import pytest
import xxhash
from pyspark.sql import functions as F

from kerbflow.llm.fingerprints import OnePermutationMinHash, as_hex
from tests.llm.support import LONG_TEXT, generate_text
from tests.support import get_physical_plan


def reference_fingerprint(text, minhash, probes):
    words, bin_minima = text.lower().split(), {}
    for start in range(max(len(words) - 4, 1)):
        # Spark hashes an array by seeding each element's hash with the previous element's hash.
        hash_value = 42
        for word in words[start : start + 5]:
            hash_value = xxhash.xxh64_intdigest(word.encode(), hash_value)
        bin_index = hash_value * minhash.bins >> 64
        bin_minima[bin_index] = min(hash_value, bin_minima.get(bin_index, hash_value))
    packed = 0
    for bin_index, (start, stride) in enumerate(probes):
        if (hash_value := bin_minima.get(bin_index)) is None:
            probe_sequence = (
                (start + n * (stride | 1)) % minhash.bins for n in range(minhash.bins)
            )
            donor_hash = next(
                bin_minima[probe] for probe in probe_sequence if probe in bin_minima
            )
            seed = xxhash.xxh64_intdigest(donor_hash.to_bytes(8, "little"), 42)
            hash_value = xxhash.xxh64_intdigest(bin_index.to_bytes(4, "little"), seed)
        packed = packed << minhash.bits | hash_value % 2**minhash.bits
    return f"{packed:0{minhash.bins * minhash.bits // 4}x}"


@pytest.mark.parametrize(
    "minhash", [OnePermutationMinHash(), OnePermutationMinHash(64, 1)]
)
def test_fingerprints_match_reference_implementation(spark, minhash):
    rng = random.Random(1)
    texts = [
        generate_text(rng, num_words).title()
        for num_words in (0, 1, 4, 5, 6, 20, 150, 3000)
    ]
    probes = (
        spark.range(minhash.bins)
        .selectExpr("hash(int(id))", "hash(int(id), 1)")
        .collect()
    )
    df = spark.createDataFrame(zip(texts), "text string")
    result = df.select(as_hex(minhash.fingerprint(F.col("text"))))
    expected = [reference_fingerprint(text, minhash, probes) for text in texts]
    assert [row[0] for row in result.collect()] == expected
    assert not any(
        operator in get_physical_plan(result) for operator in ("EvalPython", "Exchange")
    )


def compute_similarities(spark, pairs, minhash=OnePermutationMinHash()):
    df = spark.createDataFrame(pairs, "a string, b string")
    similarity = minhash.likeness(
        minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b"))
    )
    return [row[0] for row in df.select(similarity).collect()]


@pytest.mark.parametrize(("bits", "shingles"), [(1, 400), (4, 20)])
def test_estimate_is_unbiased_with_few_bits_or_mostly_empty_bins(spark, bits, shingles):
    def make_text(pair_id, num_shingles):
        return " ".join(f"{pair_id}-{i}" for i in range(num_shingles + 4))

    pairs = [
        (make_text(pair_id, shingles), make_text(pair_id, shingles // 2))
        for pair_id in range(300)
    ]
    estimates = compute_similarities(spark, pairs, OnePermutationMinHash(bits=bits))
    assert statistics.fmean(estimates) == pytest.approx(0.5, abs=0.025)


def test_blank_texts_match_and_long_text_is_not_truncated(spark):
    pairs = [(None, " \n"), ("", "word"), (LONG_TEXT, LONG_TEXT[: len(LONG_TEXT) // 2])]
    blank, unrelated, half_overlap = compute_similarities(spark, pairs)
    assert (
        blank == 1 and unrelated < 0.15 and half_overlap == pytest.approx(0.5, abs=0.15)
    )


def test_short_unrelated_texts_have_low_similarity(spark):
    assert (
        max(
            compute_similarities(
                spark, [(f"one {n}", f"other {n}") for n in range(300)]
            )
        )
        < 0.2
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    hex_fingerprint = as_hex(OnePermutationMinHash().fingerprint(F.col("text")))
    rows = odd_docs.select("text", hex_fingerprint).collect()
    assert len(set(rows)) == len({text for text, _ in rows})
    assert {len(fingerprint) for _, fingerprint in rows} == {128}
    assert no_docs.select(hex_fingerprint).collect() == []


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        OnePermutationMinHash(bins=100)
