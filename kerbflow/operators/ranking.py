"""Sorting and top-N ranking, with consecutive ranks and no ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_order(df: DataFrame, key: Column | str) -> DataFrame:
    """Sort all rows by ``key``.

    The input partition ID breaks ties, so that a skewed key still spreads over many tasks.
    """
    return (
        df.withColumn("_split", F.spark_partition_id())
        .orderBy(key, "_split")
        .drop("_split")
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add ``rank``, the row number within each group. Intended for already aggregated data."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``rank``.

    Spark limits each partition to ``n`` rows per group before the shuffle.
    """
    return with_rank(df, group_cols, order).filter(F.col("rank") <= n)


def top_overall(
    df: DataFrame, order: Sequence[Column], n: int, place: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows in order, with their rank in a first column named by ``place``.

    Each task computes a local top N, so only the rows left after the limit are ranked.
    """
    top_df = df.orderBy(*order).limit(n)
    return top_df.select(F.row_number().over(Window.orderBy(*order)).alias(place), "*")
