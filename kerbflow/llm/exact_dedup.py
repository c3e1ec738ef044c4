"""Exact deduplication that avoids data skew when one text dominates the corpus.

Duplicates are aggregated in three stages. Each stage groups by both digest and full content, so
a hash collision never merges different texts:

1. each task runs a partial aggregation before the shuffle;
2. the partial results are merged in groups salted by partition ID;
3. the per-salt results, at most ``NUM_SALTS`` per text, are merged.

Texts are duplicates if they are identical after lowercasing A to Z. Null text is treated as empty,
and texts are compared in full regardless of length. The largest ``doc_id`` is kept; a null ID is
kept only if the group has no other. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.corpus import ascii_lower, doc_id, text_or_empty
from kerbflow.llm.execution import checkpoint_with_metrics
from kerbflow.llm.groups import NUM_SALTS, explode_salts, compute_salt

ColumnFunction = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of UTF-8 text."""
    return F.unhex(F.sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame, hash_fn: ColumnFunction = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every input row.

    Repeated rows are all counted and returned. ``kept`` is true for every row whose ID equals its
    duplicate group's ``keep_id``.
    """
    df = _with_content_digest(docs, hash_fn, doc_id()).withColumn(
        "salt", compute_salt("doc_id")
    )
    singletons = df.selectExpr(
        "digest",
        "content",
        "doc_id AS keep_id",
        "1L AS group_size",
        "shiftleft(1L, salt) AS salts",
    )
    groups = _aggregate_by_content(
        singletons, keep_id=F.max, group_size=F.sum, salts=F.bit_or
    )

    # Join rows to their group by digest. Content is only reshuffled if there is a hash collision.
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = groups.withColumn(
        "only_for", F.when(has_collision, F.col("content"))
    ).drop("content")
    groups, metrics = checkpoint_with_metrics(groups, collisions=F.count("only_for"))
    joined = df.join(explode_salts(groups), ["digest", "salt"])
    if metrics["collisions"]:
        joined = joined.filter("only_for IS NULL OR only_for = content")
    return joined.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, hash_fn: ColumnFunction = sha256
) -> DataFrame:
    """Keep exactly one row per distinct text, with all columns unchanged.

    Ties on ``doc_id`` are broken by a hash of the row, so the result is deterministic.
    """
    row = F.struct("*")
    rank = F.struct(doc_id(), F.xxhash64(row.cast("string")).alias("tie_break"))
    df = _with_content_digest(
        docs, hash_fn, F.struct(rank.alias("rank"), row.alias("row")).alias("best")
    )
    return _aggregate_by_content(
        df, best=lambda col: F.max_by(col, col["rank"])
    ).select("best.row.*")


def _with_content_digest(
    docs: DataFrame, hash_fn: ColumnFunction, payload: Column
) -> DataFrame:
    df = docs.select(payload, ascii_lower(text_or_empty()).alias("content"))
    return df.withColumn("digest", hash_fn(F.col("content")))


def _aggregate_by_content(df: DataFrame, **agg_fns: ColumnFunction) -> DataFrame:
    """Group by ``digest`` and ``content``, aggregating each named column with its function."""
    agg_exprs = [agg_fn(F.col(name)).alias(name) for name, agg_fn in agg_fns.items()]
    salted = df.withColumn("task_salt", F.spark_partition_id() % NUM_SALTS)
    partial_aggs = salted.groupBy("digest", "task_salt", "content").agg(*agg_exprs)
    return (
        partial_aggs.repartition("digest").groupBy("digest", "content").agg(*agg_exprs)
    )
