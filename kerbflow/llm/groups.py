"""Grouped operations that tolerate heavily skewed keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.operators.lookup import LookupTable

NUM_SALTS = 64


def compute_salt(value: Column | str) -> Column:
    """Hash ``value``, which should vary within a group, to a salt in ``[0, NUM_SALTS)``."""
    return F.pmod(F.hash(value), F.lit(NUM_SALTS))


def salt_bitmask() -> Column:
    """Aggregate a group's ``salt`` values into a bitmask column named ``salts``."""
    return F.expr("bit_or(shiftleft(1L, salt)) AS salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Explode each group's ``salts`` bitmask into one row per ``salt``, for a salted join."""
    salts = F.expr(
        f"filter(sequence(0, {NUM_SALTS - 1}), bit -> bit_get(salts, bit) = 1)"
    )
    return groups.withColumn("salt", F.explode(salts)).drop("salts")


def filter_duplicate_keys(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Return rows with a duplicate ``key``, adding the group size (``members``) and ``aggregates``.

    Groups are partially aggregated before the shuffle, then joined back with a salt on ``doc_id``.
    """
    salted = df.withColumn("salt", compute_salt("doc_id"))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted.groupBy(key).agg(
        F.count("*").alias("members"), salt_bitmask(), *agg_exprs
    )
    return salted.join(explode_salts(groups.filter("members > 1")), [key, "salt"]).drop(
        "salt"
    )


def sample_per_key(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows per non-null ``key``, selected by row hash.

    Large groups are downsampled map-side to about twice the limit before any row is shuffled.
    """
    sizes = LookupTable(df.groupBy(key).agg(F.count("*").alias("group_size")), [key])
    row_hash = F.xxhash64(*df.columns)
    downsampled = sizes.join(df, "inner").filter(
        F.pmod(row_hash, F.col("group_size")) < 2 * limit
    )
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(row_hash))
    ranked = downsampled.select(*df.columns).distinct().withColumn("place", row_number)
    return ranked.filter(F.col("place") <= limit).drop("place")
