"""Interpolated Kneser-Ney bigram models for two classes, with backoff to shared counts.

All orders use continuation counts: an n-gram is counted once per distinct preceding word, so
duplicate documents add nothing. An n-gram gets class-specific counts only if it is significantly
associated with (*typical* of) class 1. All other n-grams, especially rare ones, are pooled, and
both classes back off to the pooled counts::

    P(w | h, class) = specific(h, w) + backoff(h) * (shared(h, w) + shared_backoff(h) * P(w | class))

A pooled n-gram is about equally likely under both models, so topic, language and noise cancel out
of the likelihood ratio. The unigram model has the same form. It backs off to the word's *stem*, its
longest typical prefix, which lets rare and unseen forms of a word share statistics.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.execution import (
    Batches,
    map_batches,
    checkpoint,
    checkpoint_with_metrics,
)
from kerbflow.llm.words import (
    BOUNDARY_TOKEN,
    BYTE_MASKS,
    TokenizedTexts,
    lengths_to_offsets,
    lag_within_text,
    split_batches,
)

_CLASSES = (0, 1)
_COUNT_COLUMNS = ("count", "holders")
_WORD_MASK = 0xFFFFFFFF
# A stem is the first three to eight bytes of a word.
_STEM_MASKS = BYTE_MASKS[3:].view(np.int64)
_TRIGRAM_SCHEMA = (
    "label int, before int, key long, head long, pair_holders long, word_holders long"
)


@dataclass(frozen=True)
class SmoothingConfig:
    """Absolute ``discount``, model size limit, and thresholds for class-specific n-grams.

    An n-gram is class-specific if it is at least ``least_ratio`` times as frequent in class 1, with
    a G statistic of at least ``least_evidence``, by both continuation count and document frequency.
    Each order keeps up to ``max_entries`` of its most frequent n-grams; the probability mass of
    pruned n-grams goes to the backoff distribution.
    """

    discount: float = 0.75
    least_evidence: float = 15.0
    least_ratio: float = 8.0
    max_entries: int = 500_000


@dataclass(frozen=True)
class _NgramTable:
    """Per-class probabilities of known n-grams and backoff weights of contexts.

    The last row of each array is the fallback for unknown keys.
    """

    keys: pd.Index
    direct: np.ndarray
    backoff: np.ndarray


@dataclass(frozen=True)
class ClassModels:
    """The two fitted models, which take less than ``100 * max_entries`` bytes.

    ``by_stem`` holds the per-word probability for each of ``stems``; its last row is for words
    without a stem.
    """

    pairs: _NgramTable
    words: _NgramTable
    stems: pd.Index
    by_stem: np.ndarray

    def probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-class probabilities of all words and end tokens, and token counts per text."""
        tokens, prefixes, lengths = _tokenize(texts)
        word_idx = self.words.keys.get_indexer(tokens)
        context_idx = lag_within_text(
            word_idx, lengths, self.words.keys.get_indexer([BOUNDARY_TOKEN])[0]
        )
        bigram_idx = self.pairs.keys.get_indexer(
            lag_within_text(tokens, lengths, BOUNDARY_TOKEN) << 32 | tokens
        )
        stem_probs = self.by_stem.take(_find_longest_stem(self.stems, prefixes), axis=0)
        unigram_probs = (
            self.words.direct.take(word_idx, axis=0)
            + self.words.backoff[0] * stem_probs
        )
        backoff_probs = self.pairs.backoff.take(context_idx, axis=0) * unigram_probs
        return self.pairs.direct.take(bigram_idx, axis=0) + backoff_probs, lengths

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean natural log-likelihood per token by class, and its word count."""
        probabilities, lengths = self.probabilities(texts)
        sums = np.add.reduceat(np.log(probabilities), lengths_to_offsets(lengths)[:-1])
        return sums / lengths[:, None], lengths - 1


def fit_class_models(
    examples: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> ClassModels:
    """Fit a smoothed model for each ``label`` (0 or 1) on the full ``text`` of all examples."""
    orders, totals = _count(examples, smoothing)
    bigrams, words, stems = (
        _collect_top_ngrams(order, smoothing.max_entries) for order in orders
    )
    context_idx = pd.Index(words["key"]).get_indexer(
        (bigrams["key"].to_numpy() >> 32) & _WORD_MASK
    )
    bigrams = bigrams[context_idx >= 0]
    context_idx = context_idx[context_idx >= 0]

    stem_keys = pd.Index(stems["key"])
    has_stem = _find_longest_stem(stem_keys, words["head"].to_numpy()) >= 0
    is_specific_word = words["is_typical"].to_numpy() | has_stem
    ends_in_specific_word = np.isin(
        bigrams["key"] & _WORD_MASK, words["key"][is_specific_word]
    )
    is_specific_bigram = bigrams["is_typical"].to_numpy() | ends_in_specific_word

    empty_context = np.zeros(len(words), int), _to_class_matrix(totals, "count")
    return ClassModels(
        _smooth(
            bigrams,
            is_specific_bigram,
            context_idx,
            _to_class_matrix(words, "followers"),
            smoothing.discount,
        ),
        _smooth(words, is_specific_word, *empty_context, smoothing.discount),
        stem_keys,
        _compute_stem_probabilities(stems, totals),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return 32-bit hashes and prefixes of lowercased words and end tokens, and counts per text."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    tokens = words.with_ends(words.hashes() >> 32).view(np.int64)
    prefixes = words.with_ends(words.heads()).view(np.int64)
    return tokens, prefixes, words.counts + 1


def _count_trigrams(batches: Batches) -> Batches:
    """Yield the distinct trigrams of each batch slice, with partial document frequencies.

    A document is counted on the trigram where a bigram or word first occurs in it. Only one row
    per word carries its prefix in ``head``.
    """
    for batch in split_batches(batches):
        tokens, prefixes, lengths = _tokenize(batch["text"])
        prev_tokens = lag_within_text(tokens, lengths, BOUNDARY_TOKEN)
        rows = pd.DataFrame(
            {
                "label": np.repeat(batch["label"].to_numpy(), lengths),
                "before": lag_within_text(prev_tokens, lengths, BOUNDARY_TOKEN).astype(
                    np.int32
                ),
                "key": prev_tokens << 32 | tokens,
                "word": tokens,
                "document": np.repeat(np.arange(len(lengths)), lengths),
            }
        )
        rows["head"] = prefixes * ~rows.duplicated("word")
        rows["pair_holders"] = ~rows.duplicated(["document", "key"])
        rows["word_holders"] = ~rows.duplicated(["document", "word"])
        grouped = rows.groupby(["label", "before", "key"], as_index=False, sort=False)
        yield pa.RecordBatch.from_pandas(
            grouped[["head", "pair_holders", "word_holders"]].sum()
        )


def _count(
    examples: DataFrame, smoothing: SmoothingConfig
) -> tuple[list[DataFrame], pd.DataFrame]:
    """Return per-class counts of bigrams, words and typical stems, plus the word totals."""

    def per_class(**templates: str) -> list[Column]:
        return [
            F.expr(template.format(c=c)).alias(f"{name}_{c}")
            for name, template in templates.items()
            for c in _CLASSES
        ]

    prefix_agg = F.expr("zeroifnull(max(nullif(head, 0))) AS head")

    def sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in df.columns
            if name not in (*keys, "head")
        ]
        return df.groupBy(*keys).agg(prefix_agg, *sums)

    sums = {
        f"{m}_{c}": F.zeroifnull(F.sum(f"{m}_{c}"))
        for m in _COUNT_COLUMNS
        for c in _CLASSES
    }
    trigrams = map_batches(
        examples.select("label", "text"), _count_trigrams, _TRIGRAM_SCHEMA
    )
    bigram_counts = per_class(
        count="count_if(label = {c})",
        holders="sum(if(label = {c}, pair_holders, 0))",
        word_holders="sum(if(label = {c}, word_holders, 0))",
    )
    distinct_trigrams = sum_by_keys(
        trigrams.repartition("key"), "key", "before", "label"
    )
    bigrams, bigram_totals = checkpoint_with_metrics(
        distinct_trigrams.groupBy("key").agg(prefix_agg, *bigram_counts), **sums
    )

    word_counts = bigrams.select(
        F.col("key").bitwiseAND(_WORD_MASK).alias("key"),
        "head",
        *per_class(count="least(count_{c}, 1)", holders="word_holders_{c}"),
    )
    context_counts = bigrams.select(
        F.shiftrightunsigned("key", 32).alias("key"), *per_class(followers="count_{c}")
    )
    combined_counts = word_counts.unionByName(
        context_counts, allowMissingColumns=True
    ).fillna(0)
    words, word_totals = checkpoint_with_metrics(
        sum_by_keys(combined_counts, "key"), **sums
    )

    prefixes = F.array(
        *(F.col("head").bitwiseAND(mask) for mask in _STEM_MASKS.tolist())
    )
    forms = words.withColumns(
        {"key": F.explode(F.array_distinct(prefixes)), "forms": F.lit(1)}
    )
    is_typical_bigram, is_typical_word = (
        _is_typical(totals, smoothing) for totals in (bigram_totals, word_totals)
    )
    counts = per_class(count="count_{c}")
    orders = [
        bigrams.select("key", *counts, is_typical_bigram),
        words.select(
            "key",
            *counts,
            is_typical_word,
            "head",
            *per_class(followers="followers_{c}"),
        ),
        checkpoint(
            sum_by_keys(forms, "key")
            .where(is_typical_word)
            .select("key", *counts, "forms")
        ),
    ]
    return orders, pd.DataFrame([{**word_totals, "forms": word_totals["rows_stored"]}])


def _is_typical(totals: Mapping[str, int], smoothing: SmoothingConfig) -> Column:
    is_typical = F.lit(True)
    for measure in _COUNT_COLUMNS:
        observed = [F.col(f"{measure}_{c}") for c in _CLASSES]
        class_totals = [totals[f"{measure}_{c}"] for c in _CLASSES]
        expected = [
            sum(observed) * (total / max(sum(class_totals), 1))
            for total in class_totals
        ]
        ratios = [F.zeroifnull(F.try_divide(*pair)) for pair in zip(observed, expected)]
        g_statistic = 2 * sum(
            F.zeroifnull(n * F.log(ratio)) for n, ratio in zip(observed, ratios)
        )
        is_typical &= g_statistic >= smoothing.least_evidence
        is_typical &= ratios[1] >= smoothing.least_ratio * ratios[0]
    return is_typical.alias("is_typical")


def _collect_top_ngrams(ngrams: DataFrame, limit: int) -> pd.DataFrame:
    """Collect all n-grams above a count cutoff, chosen so that at most ``limit`` remain."""
    pooled_count = (F.col("count_0") + F.col("count_1")).alias("pooled")
    histogram = ngrams.groupBy(pooled_count).count()
    cumulative = histogram.withColumn(
        "all", F.sum("count").over(Window.orderBy(F.desc("pooled")))
    )
    cutoff = cumulative.where(F.col("all") > limit).agg(F.max("pooled")).first()[0] or 0
    return ngrams.where(pooled_count > cutoff).toArrow().sort_by("key").to_pandas()


def _to_class_matrix(table: pd.DataFrame, name: str) -> np.ndarray:
    return table[[f"{name}_{c}" for c in _CLASSES]].to_numpy(float)


def _smooth(
    ngrams: pd.DataFrame,
    is_specific: np.ndarray,
    context_idx: np.ndarray,
    context_totals: np.ndarray,
    discount: float,
) -> _NgramTable:
    """Smooth one n-gram order of both models, given each context's total count per class."""

    def remaining_mass(probs: np.ndarray) -> np.ndarray:
        return 1 - np.stack(
            [np.bincount(context_idx, p, len(context_totals) + 1) for p in probs.T],
            axis=1,
        )

    def apply_discount(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return np.maximum(counts - discount, 0) / np.maximum(totals[context_idx], 1)

    counts = _to_class_matrix(ngrams, "count")
    specific = apply_discount(counts, context_totals) * is_specific[:, None]
    pooled = apply_discount(
        counts.sum(axis=1, keepdims=True), context_totals.sum(axis=1, keepdims=True)
    )
    shared = pooled * ~is_specific[:, None]
    direct = np.vstack(
        [
            specific + remaining_mass(specific)[context_idx] * shared,
            np.zeros(len(_CLASSES)),
        ]
    )
    return _NgramTable(
        pd.Index(ngrams["key"]),
        direct,
        remaining_mass(specific) * remaining_mass(shared),
    )


def _find_longest_stem(
    stems: pd.Index, prefixes: np.ndarray, proper: bool = False
) -> np.ndarray:
    """Return the index of each prefix's longest stem, or -1; ``proper`` excludes exact matches."""
    longest = np.full(len(prefixes), -1)
    rows = np.flatnonzero(
        pd.Index(prefixes & _STEM_MASKS[0]).isin(stems.to_numpy() & _STEM_MASKS[0])
    )
    for mask in _STEM_MASKS:
        stem_idx = stems.get_indexer(prefixes[rows] & mask)
        found = (stem_idx >= 0) & ~(proper & (prefixes[rows] & mask == prefixes[rows]))
        longest[rows[found]] = stem_idx[found]
    return longest


def _compute_stem_probabilities(
    stems: pd.DataFrame, totals: pd.DataFrame
) -> np.ndarray:
    """Estimate P(stem | class) from word counts, split evenly over known forms plus one unseen."""
    columns = [*(f"count_{c}" for c in _CLASSES), "forms"]
    stem_counts = np.vstack(
        [stems[columns].to_numpy(float), totals[columns].to_numpy(float)]
    )
    parent_idx = _find_longest_stem(
        pd.Index(stems["key"]), stems["key"].to_numpy(), proper=True
    )
    np.subtract.at(stem_counts, parent_idx, stems[columns].to_numpy(float))
    counts = stem_counts[:, :-1] + 0.5
    forms = stem_counts[:, -1:]
    return counts / counts.sum(axis=0) / (forms + 1)
