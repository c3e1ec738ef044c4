import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kerbflow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.support import EDGE_CASE_ROWS, ascii_lower
from tests.support import assert_same_rows, get_physical_plan

COLLIDING_HASH = pytest.param(lambda content: F.length(content) % 2, id="colliding")


def expected_duplicate_groups():
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids_by_text[ascii_lower(text)].append(doc_id)
    return {
        text: (max((i for i in ids if i is not None), default=None), ids)
        for text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize("digest", [sha256, COLLIDING_HASH])
def test_groups_by_content_regardless_of_hash_collisions(odd_docs, digest):
    expected = [
        (i, keep_id, len(ids), i == keep_id)
        for keep_id, ids in expected_duplicate_groups().values()
        for i in ids
    ]
    assert_same_rows(
        find_exact_duplicates(odd_docs, digest).drop("digest").collect(), expected
    )


@pytest.mark.parametrize("digest", [sha256, COLLIDING_HASH])
def test_keeps_one_unmodified_row_per_text(odd_docs, digest):
    deduplicated = drop_exact_duplicates(odd_docs, digest)
    assert deduplicated.dtypes == odd_docs.dtypes
    rows = [tuple(row[:4]) for row in deduplicated.collect()]
    assert set(rows) <= set(EDGE_CASE_ROWS)
    expected = [
        (keep_id, text) for text, (keep_id, _) in expected_duplicate_groups().items()
    ]
    assert_same_rows([(row[0], ascii_lower(row[1])) for row in rows], expected)


def test_digest_is_sha256_of_lowercased_text(odd_docs):
    digests = {bytes(row.digest) for row in find_exact_duplicates(odd_docs).collect()}
    assert digests == {
        hashlib.sha256(text.encode()).digest() for text in expected_duplicate_groups()
    }


def test_skewed_text_is_partially_aggregated_before_each_shuffle(spark):
    docs = spark.range(30_000, numPartitions=5).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'Hot', string(id)) AS text"
    )
    duplicate_groups = (
        find_exact_duplicates(docs)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size")
        .count()
    )
    assert_same_rows(duplicate_groups.collect(), [(29_997, 10_000, 10_000)])
    plan = get_physical_plan(drop_exact_duplicates(docs))
    assert plan.count("Exchange hashpartitioning") == 2 and "Python" not in plan
    assert "partial_max_by" in plan.rpartition("Exchange")[2]


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )
