"""Join a large, possibly skewed table or stream with a lookup table that is usually small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from kerbflow.workspace import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.kerbflow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
NUM_SALTS = 32


class LookupTable:
    """A materialized lookup table whose estimated size determines the join strategy.

    Tables up to ``spark.kerbflow.broadcastLimitBytes`` are broadcast to avoid shuffling the other
    side. Larger tables use a salted sort-merge join with ``NUM_SALTS`` salts per join key.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        row_bytes_sql = " + ".join(
            _estimate_bytes_sql(f"`{field.name}`", field.dataType)
            for field in df.schema
        )
        self.rows, metrics = materialize_with_metrics(
            df, size=F.expr(f"sum({row_bytes_sql})")
        )
        self.size_bytes = metrics["size"] or 0

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` (the left side) with the lookup table on its join keys."""
        limit = facts.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        if self.size_bytes <= int(limit):
            return facts.join(F.broadcast(self.rows), self.keys, how)
        # Salt by input partition id: it distributes even identical rows and is stable on retry.
        salted = facts.withColumn("_salt", F.spark_partition_id() % NUM_SALTS)
        replicated = self.rows.withColumn(
            "_salt", F.explode(F.lit(list(range(NUM_SALTS))))
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )


def _estimate_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a Spark row."""
    match data_type:
        case StringType() | BinaryType():
            content_size = f"octet_length({value_sql})"
        case StructType():
            content_size = " + ".join(
                _estimate_bytes_sql(f"{value_sql}.`{f.name}`", f.dataType)
                for f in data_type
            )
        case ArrayType():
            item_size = _estimate_bytes_sql("item", data_type.elementType)
            content_size = (
                f"aggregate({value_sql}, 16L, (total, item) -> total + {item_size})"
            )
        case MapType():
            content_size = f"octet_length(to_json({value_sql}))"
        case _:
            return "8"
    return f"if({value_sql} IS NULL, 8, 16 + {content_size})"
