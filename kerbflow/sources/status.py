"""Validation helpers. Decoders never drop rows; they set ``status`` to 'ok' or an error code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OK = "ok"
IS_OK = f"status = '{OK}'"


def with_validation_status(
    decoded_df: DataFrame, status_sql: str, schema: StructType
) -> DataFrame:
    """Add a ``status`` column from ``status_sql`` and null the decoded fields of invalid rows."""
    excluded_columns = ", ".join(["is_object", "mistyped", *schema.names])
    field_exprs = (f"if({IS_OK}, {name}, NULL) AS {name}" for name in schema.names)
    validated_df = decoded_df.selectExpr("*", f"{status_sql} AS status")
    return validated_df.selectExpr(f"* EXCEPT ({excluded_columns})", *field_exprs)


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep only valid rows and drop the ``status`` column."""
    return df.filter(IS_OK).drop("status")


def sum_counts_by_status(count_col: str, *statuses: str) -> dict[str, Column]:
    """Build one aggregate expression per status that sums ``count_col`` over its rows."""
    return {
        name: F.expr(f"zeroifnull(sum(if(status = '{name}', {count_col}, 0)))")
        for name in statuses
    }
