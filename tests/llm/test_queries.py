"""Tests for the named corpus queries, run against the sample dataset."""

import zlib
from itertools import accumulate

import pyarrow as pa
import pytest

from kerbflow import cli
from kerbflow.llm import queries, queries_sql
from kerbflow.llm.__main__ import COMMAND_MODULES
from kerbflow.llm.tokens import Vocabulary
from tests.llm.support import run_corpus_sql, make_reference_encoder
from tests.support import assert_same_rows


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def checksum(token_ids):
    return zlib.crc32(
        b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
    )


def encode_documents(sample_dir, end_id):
    encode = make_reference_encoder(Vocabulary.load(queries.TOKENIZER_FILE, end_id))
    rows = run_corpus_sql(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    return {doc_id: encode(text) for doc_id, text in rows}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.exact_dedup, queries_sql.EQUAL_TEXT_GROUPS, id="exact"),
        pytest.param(
            queries.minhash_near_dedup, queries_sql.NEAR_DUPLICATE_COMPONENTS, id="near"
        ),
    ],
)
def test_dedup_queries_match_reference_sql(spark, sample_dir, query, statement):
    assert_same_rows(
        query(spark, sample_dir).collect(), run_corpus_sql(sample_dir, statement)
    )


def test_source_mix_approximately_preserves_total_word_count(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], run_corpus_sql(sample_dir, queries_sql.SOURCE_SIZES)
    )
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.02
    )
    assert all(row.taken <= 3 * row.size for row in rows)


def test_language_model_beats_baseline_on_held_out_documents(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    doc_ids = [
        doc_id for doc_id, in run_corpus_sql(sample_dir, "SELECT doc_id FROM documents")
    ]
    folds = pa.table(
        {"doc_id": doc_ids, "held_out": [assign_fold(i, 7) == 2 for i in doc_ids]}
    )
    expected = run_corpus_sql(
        sample_dir, queries_sql.ADD_ONE_UNIGRAM_SCORES, folds=folds
    )
    assert_same_rows([row[:-1] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_toxicity_is_predicted_for_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = dict(run_corpus_sql(data_dir, "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    assert all(
        row.predicted == (row.score >= 0.5) and 0 <= row.score <= 1 for row in rows
    )
    for label, min_recall in [(0, 0.99), (1, 0.9)]:
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        is_correct = [row.predicted == label for row in class_rows]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_languages_are_predicted_for_held_out_documents(spark, sample_dir):
    languages = dict(run_corpus_sql(sample_dir, "SELECT doc_id, lang FROM documents"))
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (i, assign_fold(i, 3) == 1) for i in sorted(languages)
    ]
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(
        row.lang_accepted in ("und", languages[row.doc_id])
        for row in rows
        if row.held_out
    )


def test_token_file_index_returns_document_offsets_and_checksums(spark, sample_dir):
    token_ids_by_doc = encode_documents(sample_dir, queries.TOKEN_FILE_END_ID)
    offsets = accumulate(map(len, token_ids_by_doc.values()), initial=0)
    expected = [
        (i, offset, len(ids), checksum(ids))
        for (i, ids), offset in zip(token_ids_by_doc.items(), offsets)
    ]
    assert_same_rows(queries.token_file_index(spark, sample_dir).collect(), expected)


def test_cli_writes_and_reads_token_files(spark, sample_dir, tmp_path):
    def run_cli(*argv):
        cli.execute(spark, cli.build_parser(COMMAND_MODULES).parse_args(argv))

    folder_args = "--folder", f"{tmp_path}/ids"
    run_cli("token_file_index", "--data-dir", sample_dir, *folder_args, "--show", "1")
    run_cli("read_token_files", *folder_args, "--output", f"{tmp_path}/rows")
    [(num_docs,)] = run_corpus_sql(sample_dir, "SELECT count(*) FROM documents")
    assert spark.read.parquet(f"{tmp_path}/rows").count() == num_docs
