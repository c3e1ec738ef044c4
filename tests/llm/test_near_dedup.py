import random
from itertools import combinations

import numpy as np
import pytest

from kerbflow.llm import near_dedup
from kerbflow.llm.bottom_k import SimilarityConfig, count_sketch_overlap
from kerbflow.llm.components import find_component_roots
from kerbflow.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows


def get_component_min_ids(nodes, edges):
    min_ids = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if min_ids[a] != min_ids[b]]:
        for a, b in unmerged_edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


def brute_force_dedup(rows, percent):
    doc_shingles = []
    for doc_id, text, *_ in rows:
        words = words_of(text)
        starts = range(max(len(words) - 4, bool(words)))
        doc_shingles.append(
            (doc_id, {tuple(words[start : start + 5]) for start in starts})
        )
    eligible_docs = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(eligible_docs, 2)
        if 100 * len(a & b) >= percent * len(a | b)
    ]
    min_ids = get_component_min_ids([doc_id for doc_id, _ in doc_shingles], edges)
    return [
        (i, len(shingles), min_ids[i], i == min_ids[i]) for i, shingles in doc_shingles
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_near_duplicate_corpus():
    """Generate texts above and below the similarity threshold, an edit chain and shared passages."""
    rng = random.Random(7)
    base_text, passage, chain_text = (
        generate_text(rng, 300),
        generate_text(rng, 90),
        generate_text(rng, 200),
    )
    texts = [apply_random_edits(rng, base_text, rng.randrange(9)) for _ in range(150)]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 60))}" for _ in range(120)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(40)]
    for _ in range(80):
        original = generate_text(rng, rng.choice([3, 12, 30, 60, 140, 900]))
        texts += [
            original,
            f"{original} {generate_text(rng, len(original.split()) // 6)}".upper(),
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("percent", "block_documents"), [(85, 512), (80, 16)])
def test_components_match_brute_force_for_any_block_size(
    spark, percent, block_documents
):
    rows = generate_near_duplicate_corpus()
    result_df = find_near_duplicates(
        create_corpus_df(spark, rows), SimilarityConfig(percent), block_documents
    )
    assert_same_rows(result_df.collect(), brute_force_dedup(rows, percent))


def test_comparisons_stay_linear_with_shared_boilerplate(spark, monkeypatch):
    passage = " ".join(f"p{n}" for n in range(204))
    original_link = near_dedup._link
    tile_counts = []
    suffix_lengths = [5 + i % 80 for i in range(4_000)]
    rows = [
        (n, " ".join([passage, *[f"{n}-{w}" for w in range(length)]]))
        for n, length in enumerate(suffix_lengths)
    ]

    def spy_link(tiles_df, config):
        tile_counts.append(tiles_df.count())
        return original_link(tiles_df, config)

    monkeypatch.setattr(near_dedup, "_link", spy_link)
    result_df = find_near_duplicates(
        create_corpus_df(spark, rows), SimilarityConfig(85), block_documents=64
    )
    expected = [
        0 if 100 * 200 >= 85 * (205 + length) else n
        for n, length in enumerate(suffix_lengths)
    ]
    assert [row.component_id for row in sorted(result_df.collect())] == expected
    assert sum(tile_counts) < len(rows)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    first_half = LONG_TEXT[: len(LONG_TEXT) // 2]
    texts = [
        make_text("a", 1000),
        make_text("a", 850),
        make_text("b", 1000),
        make_text("b", 849),
    ]
    texts += [
        LONG_TEXT,
        f"{LONG_TEXT} more",
        f"{first_half} {generate_text(random.Random(2), 125_000)}",
    ]
    result_df = find_near_duplicates(
        create_corpus_df(spark, list(enumerate(texts))), SimilarityConfig(85)
    )
    assert [row.component_id for row in sorted(result_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_edge_case_rows_match_brute_force(odd_docs):
    expected = brute_force_dedup(EDGE_CASE_ROWS, 80)
    assert_same_rows(find_near_duplicates(odd_docs).collect(), expected)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    retained_rows = [
        row for row, (*_, is_retained) in zip(EDGE_CASE_ROWS, expected) if is_retained
    ]
    assert_same_rows([row[:4] for row in deduplicated_df.collect()], retained_rows)


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


def test_sketch_overlap_uses_bottom_k_of_union():
    rng = random.Random(3)
    k = 16
    padding = [2**64 - 1] * 16
    sets = [set(rng.sample(range(40), rng.randint(1, 30))) for _ in range(50)]
    sketches = np.array([(sorted(values) + padding)[:k] for values in sets], np.uint64)
    for left, sketch in zip(sets, sketches):
        unions = [set(sorted(left | right)[:k]) for right in sets]
        expected = [
            (len(union & left & right), len(union))
            for union, right in zip(unions, sets)
        ]
        assert list(zip(*count_sketch_overlap(sketch, sketches))) == expected


def test_finds_connected_components_of_long_chains_and_large_stars(spark):
    rng = random.Random(4)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = [(n + 1, n) for n in range(200)] + [(n, 500) for n in range(501, 900)]
    edges += [(max(pair), min(pair)) for pair in zip(shuffled, shuffled[1:])] * 2
    min_ids = get_component_min_ids({node for edge in edges for node in edge}, edges)
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert_same_rows(
        roots_df.collect(), [edge for edge in min_ids.items() if edge[0] != edge[1]]
    )
