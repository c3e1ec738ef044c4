import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from kerbflow.llm.mixing import MixtureConfig, mix_sources, plan_mix
from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, words_of
from tests.support import assert_same_rows, get_physical_plan


def reference_targets(sizes, config):
    weights = config.weights
    if not isinstance(weights, dict):
        weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle(weights)))
    targets, budget = dict.fromkeys(sizes, 0), config.volume * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        targets |= {
            s: budget * weights[s] / sum(weights[t] for t in uncapped) for s in uncapped
        }
        if not (
            capped := {s for s in uncapped if targets[s] > config.max_copies * sizes[s]}
        ):
            break
        targets |= {source: config.max_copies * sizes[source] for source in capped}
        budget, uncapped = (
            budget - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


def generate_skewed_corpus():
    rng = random.Random(1)
    counts = {"Z": 4, "a": 2500, "b": 400, "é": 120, "🙂": 900, "￿": 30, None: 300}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * int(rng.expovariate(1 / 40)), "xx", s) for n, s in enumerate(sources)
    ]
    return [*rows, (-1, "", "xx", "wordless")]


@pytest.mark.parametrize(
    "mixture",
    [
        MixtureConfig((5, 2, 1)),
        MixtureConfig({"a": 1, "b": 3, None: 0.5, "absent": 9}, volume=0.6),
        MixtureConfig((1,), volume=9.0, max_copies=2),
    ],
)
def test_sampled_source_sizes_are_within_half_a_document_of_target(spark, mixture):
    rows = generate_skewed_corpus()
    rows_by_source = defaultdict(list)
    plan_by_id = {
        row.doc_id: row
        for row in plan_mix(create_corpus_df(spark, rows), mixture).collect()
    }
    for doc_id, text, _, source in rows:
        assert plan_by_id[doc_id].size == len(words_of(text))
        rows_by_source[source].append(plan_by_id[doc_id])
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes, mixture).items():
        source_rows = rows_by_source[source]
        [source_stats] = {(row.source_size, row.target) for row in source_rows}
        assert source_stats == (sizes[source], pytest.approx(target))
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        full_copies = int(target / (sizes[source] or 1))
        allowed_copies = {full_copies, min(full_copies + 1, mixture.max_copies)}
        assert {row.copies for row in source_rows if row.size} <= allowed_copies


def test_sampling_follows_odds_and_is_deterministic(spark):
    rows = [(n, "w " * (4 if n % 2 else 1), "xx", "a") for n in range(20_000)]
    mixture = MixtureConfig((1,), volume=0.4, odds=lambda size: size)
    plan_rows = plan_mix(create_corpus_df(spark, rows), mixture).collect()
    sampled_counts = Counter(row.size for row in plan_rows if row.copies)
    odds = {size: count / (10_000 - count) for size, count in sampled_counts.items()}
    assert odds[4] / odds[1] == pytest.approx(4, rel=0.1)
    assert_same_rows(
        plan_mix(create_corpus_df(spark, rows[::-1], partitions=7), mixture).collect(),
        plan_rows,
    )


def test_mix_replicates_unchanged_rows_according_to_plan(odd_docs):
    mixture = MixtureConfig((5, 2, 1))
    plan_rows = plan_mix(odd_docs, mixture).collect()
    mixed_df = mix_sources(odd_docs, mixture)
    assert_same_rows(
        [row[:2] for row in plan_rows],
        [(r[0], len(words_of(r[1]))) for r in EDGE_CASE_ROWS],
    )
    assert all(row.copies == 0 for row in plan_rows if not row.size)
    assert mixed_df.dtypes == odd_docs.dtypes and "Python" not in get_physical_plan(
        mixed_df
    )
    rows = [tuple(row[:4]) for row in mixed_df.collect()]
    assert set(rows) <= set(EDGE_CASE_ROWS)
    expected = Counter(row.doc_id for row in plan_rows for _ in range(row.copies))
    assert Counter(row[0] for row in rows) == expected


def test_empty_input_returns_no_rows(no_docs):
    for transform in (plan_mix, mix_sources):
        assert transform(no_docs, MixtureConfig((1,))).collect() == []


def test_rejects_empty_or_negative_weights():
    for weights in ((), {"a": -1}):
        with pytest.raises(ValueError, match="not a usable mixture"):
            MixtureConfig(weights)
