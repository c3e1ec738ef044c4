"""Tests for the toxicity classifier. The insults are invented words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm.kneser_ney import SmoothingConfig
from kerbflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows

INSULTS = ["grub", "zark", "fleem"]


def generate_toxic_text(rng, insults):
    words = generate_text(rng, rng.randint(20, 200)).split()
    words += rng.choices(insults, k=2 + len(words) // 50)
    return " ".join(rng.sample(words, len(words)))


def generate_examples(seed, count):
    """Generate (doc_id, text) rows in which every fifth text is toxic."""
    rng = random.Random(seed)
    return [
        (
            n,
            (
                generate_text(rng, rng.randint(20, 200))
                if n % 5
                else generate_toxic_text(rng, INSULTS)
            ),
        )
        for n in range(count)
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


TRAINING_EXAMPLES = generate_examples(seed=1, count=300)


@pytest.fixture(scope="module")
def model(spark):
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n, _ in TRAINING_EXAMPLES])
    return fit_toxicity(create_corpus_df(spark, TRAINING_EXAMPLES), labels_df)


def predict_toxicity(spark, model, texts):
    scored_df = score_toxicity(create_corpus_df(spark, list(enumerate(texts))), model)
    return [row.predicted for row in sorted(scored_df.collect())]


def test_classifies_held_out_texts(spark, model):
    held_out = generate_examples(seed=2, count=200)
    expected = [int(n % 5 == 0) for n, _ in held_out]
    assert predict_toxicity(spark, model, [text for _, text in held_out]) == expected


def test_detects_unseen_variants_and_insults_at_end_of_long_text(spark, model):
    variant_text = generate_toxic_text(
        random.Random(3), ["GRUBS!", "zarkish,", "fleemy"]
    )
    texts = [
        variant_text,
        LONG_TEXT + " grub" * 8_000,
        LONG_TEXT,
        "wholly unknown but harmless words",
    ]
    assert predict_toxicity(spark, model, texts) == [1, 1, 0, 0]


@pytest.mark.parametrize("history", ["ka", "grub", "unknown"])
def test_probabilities_sum_to_one_for_both_models(model, history):
    models = model.models.value
    training_words = {word for _, text in TRAINING_EXAMPLES for word in words_of(text)}
    stems = [
        int(stem).to_bytes(8, "little").rstrip(b"\0").decode() for stem in models.stems
    ]
    outcomes = [*training_words, "", *(f"{stem}#" for stem in stems), "#"]
    probabilities, lengths = models.probabilities(
        pa.array([f"{history} {w}" for w in outcomes])
    )
    second_token_indices = np.cumsum(lengths) - lengths + 1
    assert probabilities[second_token_indices].sum(axis=0) == pytest.approx([1, 1])


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark):
    rng = random.Random(4)
    passage = " ".join(f"{generate_text(rng, 2)} {n}{n}word" for n in range(50))
    near_duplicates = [
        (1000 + n * 5, f"{passage} grub zark fleem {generate_text(rng, 2)}")
        for n in range(100)
    ]
    rows = TRAINING_EXAMPLES + near_duplicates
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n, _ in rows])
    capped_model = fit_toxicity(
        create_corpus_df(spark, rows),
        labels_df,
        150,
        SmoothingConfig(max_entries=1_000),
    )
    assert len(capped_model.models.value.pairs.keys) <= 1_000
    assert predict_toxicity(
        spark, capped_model, [passage, generate_toxic_text(rng, INSULTS)]
    ) == [0, 1]


def test_edge_case_rows_are_scored_and_retained(odd_docs, model):
    scored_rows = score_toxicity(odd_docs, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in scored_rows
    )
    assert {row.score for row in scored_rows if row.doc_id in (1, 2, 3)} == {0}
    non_toxic_df = drop_toxic(odd_docs, model)
    assert non_toxic_df.dtypes == odd_docs.dtypes
    assert_same_rows([row[:4] for row in non_toxic_df.collect()], EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "known",
    [
        [],
        [(4, 0), (8, 0)],
        [(1, 1), (2, 0), (8, 1), (8, 0), (9, None), (None, 1), (77, 1)],
    ],
)
def test_scores_are_zero_without_usable_toxic_examples(spark, odd_docs, no_docs, known):
    model = fit_toxicity(odd_docs, labels(spark, known))
    assert {row.score for row in score_toxicity(odd_docs, model).collect()} == {0}
    assert score_toxicity(no_docs, model).collect() == []
