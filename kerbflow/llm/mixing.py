"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997), in built-in functions.

A source with a target of 2.3 times its words gives two certain copies of every document, and a
sample for the remaining 0.3. For that, each document draws a uniform number u from a hash and is
ranked by its random odds u / (1 - u) divided by its inclusion odds. The sample is the head of that
order. Its size is fixed in words, the unit of the targets, so a source misses its target by at most
half a document.

No source is sorted in one task: n documents are cut by rank into about sqrt(n) bands, and only the
bands' totals meet.

A null text has no words, and a document without words is never taken. Texts of any length count
whole. Null is a source and an id like any other. Rows equal in id, source and text are drawn as one
document and get the same number of copies. An empty table gives an empty result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.corpus import WORD_PATTERN, doc_id, text_or_empty
from kerbflow.llm.execution import checkpoint
from kerbflow.operators.lookup import LookupTable

_DOCUMENT_KEYS = ["id_key", "content_key"]


def substantial_first(size: Column) -> Column:
    """Inclusion odds that grow with the logarithm of the size, so that stubs are drawn less."""
    return F.log2(size + 1)


@dataclass(frozen=True)
class MixtureConfig:
    """What a mix should be made of.

    ``weights`` maps sources to weights, with 0 for the others, or is a sequence that is dealt out,
    repeating, to the sources in code point order with null last. Together they share ``volume``
    times the corpus's words. No source gives more than ``max_copies`` times its own; the excess is
    reshared by weight. ``odds`` gives a document's relative inclusion odds from its size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 3
    odds: Callable[[Column], Column] = substantial_first
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(f"not a usable mixture: {self}")


def plan_mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """For every row: ``doc_id``, ``size`` in words, ``source_size``, ``target`` and ``copies``."""
    sized = _compute_document_sizes(docs, mixture)
    planned = sized.select("doc_id", "size", *_DOCUMENT_KEYS).join(
        _compute_copy_counts(sized, mixture), _DOCUMENT_KEYS
    )
    return planned.drop(*_DOCUMENT_KEYS)


def mix_sources(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """The mix itself: every row, with all its columns, as often as :func:`plan_mix` says."""
    taken = (
        _compute_copy_counts(_compute_document_sizes(docs, mixture), mixture)
        .filter("copies > 0")
        .select(*_DOCUMENT_KEYS, "copies")
    )
    rows = docs.select(F.struct("*").alias("row"), *_document_key_columns()).join(
        taken, _DOCUMENT_KEYS
    )
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def _source_key() -> Column:
    """The source in a form that is never null and sorts null last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _document_key_columns() -> list[Column]:
    content = F.xxhash64(doc_id(), _source_key(), text_or_empty())
    return [
        F.coalesce(doc_id(), F.lit(0)).alias("id_key"),
        content.alias("content_key"),
    ]


def _compute_document_sizes(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sized = docs.select(
        doc_id(), *_document_key_columns(), _source_key().alias("source_key"), size
    )
    return checkpoint(
        sized.withColumn("odds", mixture.odds(F.col("size")).cast("double"))
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        sources = F.lit(["1" if source is None else f"0{source}" for source in weights])
        by_source = F.map_from_arrays(
            sources, F.lit([float(w) for w in weights.values()])
        )
        return F.zeroifnull(F.try_element_at(by_source, "source_key"))
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    return F.get(F.lit([float(weight) for weight in weights]), place % len(weights))


def _compute_source_targets(sized: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """One row per source, with its ``target``, its ``whole`` copies and the words ``to_sample``.

    A target is the lesser of the source's cap and its weight times a common level. Sources reach
    their caps in the order of cap per weight. Capping too few or too many of them both understate
    the level, so it is the greatest that any number of capped sources gives.
    """
    sources = sized.groupBy("source_key").agg(
        F.sum("size").alias("source_size"),
        F.try_divide(F.sum(F.col("odds") * F.col("size")), F.sum("size")).alias(
            "mean_odds"
        ),
        F.ceil(F.sqrt(F.count("*"))).alias("bands"),
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.when(weight > 0, size * mixture.max_copies).otherwise(0)
    filling = Window.orderBy(F.try_divide(cap, weight), "source_key")
    capped = F.zeroifnull(
        F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1))
    )
    open_weight = F.sum(weight).over(
        Window.orderBy(F.try_divide(cap, weight).desc(), F.desc("source_key"))
    )
    budget = F.sum(size).over(Window.partitionBy()) * mixture.volume
    return (
        sources.withColumn("weight", _source_weight(mixture.weights))
        .withColumn("level", F.try_divide(budget - capped, open_weight))
        .withColumn(
            "target", F.least(cap, weight * F.max("level").over(Window.partitionBy()))
        )
        .withColumn("whole", F.zeroifnull(F.floor(F.try_divide("target", size))))
        .withColumn("to_sample", F.col("target") - F.col("whole") * size)
        .drop("weight", "level")
    )


def _compute_copy_counts(sized: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """``source_size``, ``target`` and ``copies`` for each different document."""
    units = sized.groupBy(*_DOCUMENT_KEYS, "source_key", "odds").agg(
        F.sum("size").alias("words")
    )
    units = LookupTable(_compute_source_targets(sized, mixture), ["source_key"]).join(
        units, "inner"
    )

    bits = F.shiftrightunsigned(F.xxhash64("content_key", F.lit(mixture.seed)), 12)
    draw = (bits + 0.5) / 2.0**52
    source_odds = F.try_divide("to_sample", F.col("source_size") - F.col("to_sample"))
    relative_odds = F.try_divide("odds", "mean_odds")
    rank = F.try_divide(draw / (1 - draw), source_odds * relative_odds)
    # This grows with the rank and is close to uniform, so the bands come out even.
    quantile = draw / (
        draw + (1 - draw) * F.when(relative_odds > 0, relative_odds).otherwise(1)
    )
    ranked = units.withColumns(
        {"rank": rank, "band": F.floor(quantile * F.col("bands"))}
    )
    words = F.when(F.col("rank").isNotNull(), F.col("words")).otherwise(0)

    band_totals = ranked.groupBy("source_key", "band").agg(F.sum(words).alias("total"))
    running = F.sum("total").over(Window.partitionBy("source_key").orderBy("band"))
    band_starts = band_totals.withColumn("start", running - F.col("total")).drop(
        "total"
    )
    in_band = Window.partitionBy("source_key", "band").orderBy("rank", *_DOCUMENT_KEYS)
    midpoint = F.col("start") + F.sum(words).over(in_band) - words / 2
    is_sampled = (words > 0) & (midpoint < F.col("to_sample"))
    copies = F.when(
        F.col("words") > 0, F.col("whole") + is_sampled.cast("int")
    ).otherwise(0)
    return ranked.join(band_starts, ["source_key", "band"]).select(
        *_DOCUMENT_KEYS, "source_size", "target", copies.cast("int").alias("copies")
    )
