"""Language identification tests using synthetic languages."""

import random

import pytest

from kerbflow.llm.groups import sample_per_key
from kerbflow.llm.language_id import fit_dictionaries, identify_languages
from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, generate_text
from tests.support import assert_same_rows

SYLLABLES = {
    "aa": "ka lo mi nu re sa ti vo".split(),
    "bb": "sch ung keit ö lich ver".split(),
    "cc": "да но ми ру ска".split(),
}


def generate_labeled_texts(seed, count):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 2, 1], k=count)
    return [
        (
            doc_id,
            generate_text(rng, rng.randint(30, 200), SYLLABLES[language]),
            language,
        )
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(
        create_corpus_df(spark, generate_labeled_texts(1, 400)),
        50,
        dictionary_bytes=4096,
    )


def run_language_id(spark, rows, dictionaries):
    return sorted(
        identify_languages(create_corpus_df(spark, rows), dictionaries).collect()
    )


def test_classifies_held_out_texts_case_insensitively(spark, dictionaries):
    assert all(2_000 < len(content) <= 4096 for content in dictionaries.values())
    rows = [
        (n, text.upper() if n % 2 else text, lang)
        for n, text, lang in generate_labeled_texts(2, 200)
    ]
    assert [row.language for row in run_language_id(spark, rows, dictionaries)] == [
        r[2] for r in rows
    ]


def test_classifies_long_text_by_dominant_language_not_prefix(spark, dictionaries):
    rng = random.Random(3)
    text = f"{generate_text(rng, 20_000, SYLLABLES['aa'])} {generate_text(rng, 200_000, SYLLABLES['bb'])}"
    assert run_language_id(spark, [(0, text)], dictionaries)[0].language == "bb"


def test_low_margins_and_ties_are_undetermined(spark, dictionaries):
    [unknown] = run_language_id(
        spark, [(0, "これは どの 辞書にも ない 言葉 です")], dictionaries
    )
    assert unknown.closest in SYLLABLES and unknown.language == "und"
    identical_dictionaries = {"second": dictionaries["aa"], "first": dictionaries["aa"]}
    [tied] = run_language_id(
        spark, [(0, generate_text(random.Random(4), 100))], identical_dictionaries
    )
    assert tuple(tied) == (0, "first", 0.0, "und")


def test_only_texts_without_letters_have_no_closest_language(odd_docs):
    fitted_dictionaries = fit_dictionaries(odd_docs)
    assert list(fitted_dictionaries) == ["xx", "yy", "zz"]
    result = identify_languages(odd_docs, fitted_dictionaries).collect()
    assert all(0 <= row.score <= 1 for row in result)
    expected = [
        (row[0], not any(map(str.isalpha, row[1] or ""))) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows([(row.doc_id, row.closest == "und") for row in result], expected)


def test_handles_empty_input_and_empty_dictionaries(odd_docs, no_docs, dictionaries):
    assert fit_dictionaries(no_docs) == {}
    assert {row.closest for row in identify_languages(odd_docs, {}).collect()} == {
        "und"
    }
    assert identify_languages(no_docs, dictionaries).collect() == []


def test_sample_per_key_caps_large_groups_and_preserves_small_groups(spark):
    key_expr = "CASE WHEN id < 7 THEN 'a' WHEN id > 9 THEN 'b' END AS k"
    df = spark.range(9_000).selectExpr("id", key_expr)
    sample = sample_per_key(df, "k", 100).collect()
    assert sorted(row.k for row in sample) == ["a"] * 7 + ["b"] * 100
    assert_same_rows(sample_per_key(df.repartition(5), "k", 100).collect(), sample)
