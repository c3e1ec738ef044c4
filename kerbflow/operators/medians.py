"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.operators.lookup import LookupTable
from kerbflow.operators.sequences import running_sum

# Bands (histogram buckets) are about 0.4% wide. Fewer than 400,000 cover all finite doubles.
_BANDS_PER_LOG_UNIT = 256


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Compute ``count``, ``lower_median`` and ``upper_median`` of each group's non-null values.

    The two medians are the two middle values, and are equal for an odd count. Null keys form their
    own groups. The columns listed in ``sums`` are also summed over the same rows.

    Spark's built-in exact percentile collects all of a group's values in one task. To avoid that, a
    first pass builds a histogram of narrow bands to find the one or two that contain the medians.
    A second pass filters out all other values map-side and sorts only those bands.
    """
    values = df.filter(F.col(value_col).isNotNull()).select(
        F.struct(*keys).alias("group"),
        F.floor(F.asinh(value_col) * _BANDS_PER_LOG_UNIT).alias("band"),
        F.col(value_col).alias("value"),
        *sums,
    )
    group_window = Window.partitionBy("group")
    bands = (
        values.groupBy("group", "band")
        .agg(F.count("*").alias("size"), *(F.sum(name).alias(name) for name in sums))
        .withColumns(
            {
                "count": F.sum("size").over(group_window),
                "below": running_sum("size", ["group"], "band") - F.col("size"),
                **{name: F.sum(name).over(group_window) for name in sums},
            }
        )
    )

    def contains_rank(rank: Column) -> Column:
        return (F.col("below") < rank) & (rank <= F.col("below") + F.col("size"))

    has_lower = contains_rank(F.expr("(count + 1) div 2"))
    has_upper = contains_rank(F.expr("count div 2 + 1"))
    median_bands = LookupTable(
        bands.filter(has_lower | has_upper).drop("size"), ["group", "band"]
    )
    offset_in_band = running_sum("size", ["group", "band"], "value") - F.col("size")
    return (
        median_bands.join(values.drop(*sums), "inner")
        .groupBy("group", "band", "count", *sums, "below", "value")
        .agg(F.count("*").alias("size"))
        .withColumn("below", F.col("below") + offset_in_band)
        .groupBy("group", "count", *sums)
        .agg(
            F.max(F.when(has_lower, F.col("value"))).alias("lower_median"),
            F.max(F.when(has_upper, F.col("value"))).alias("upper_median"),
        )
        .select("group.*", "count", *sums, "lower_median", "upper_median")
    )
