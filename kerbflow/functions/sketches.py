"""Mergeable HyperLogLog sketches for columns of any type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^16 registers use at most 64 KiB and give a standard error of 0.41%.
REGISTER_BITS = 16


def distinct_sketch(value: Column, register_bits: int = REGISTER_BITS) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch.

    Values are hashed first because Spark's sketch rejects timestamps and skips empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), register_bits)


def distinct_estimate(value: Column, register_bits: int = REGISTER_BITS) -> Column:
    """Aggregate non-null values into an approximate distinct count."""
    return F.hll_sketch_estimate(distinct_sketch(value, register_bits)).cast("double")


def merged_estimate(sketch: Column) -> Column:
    """Aggregate sketches of equal precision into an approximate distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double")
