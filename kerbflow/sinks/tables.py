"""Time-partitioned Parquet tables that support appends, partial aggregates and upserts."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kerbflow import filesystem
from kerbflow.functions import times
from kerbflow.sinks.commits import FolderWriter
from kerbflow.sources.warehouse import catalog_name

# Sequence number of the write that upserted a row. It keeps increasing across runs.
VERSION_COLUMN = "version"

_PERIODS = {"day": times.day_text, "hour": times.hour_text}


@dataclass(frozen=True)
class Table:
    """A Parquet folder or catalog table (``table:NAME``) with the DDL schema in ``columns``.

    The table is created if missing, partitioned by the ``period`` of the ``time`` column.
    Without a ``key``, it is append-only. With one, :meth:`read` returns one row per key, using the
    SQL aggregates in ``totals`` if given and the latest version otherwise. In the catalog, NAME is
    then a view that applies this merge to the backing table ``NAME_history``.
    """

    path: str
    columns: str
    key: tuple[str, ...] = ()
    time: str | None = None
    totals: Mapping[str, str] = field(default_factory=dict)
    period: str = "day"

    optional_columns = ()

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.columns)

    @cached_property
    def stored_schema(self) -> StructType:
        """The schema of the data files, including the version column for upsert tables."""
        version_ddl = f", {VERSION_COLUMN} bigint" if self.upserts else ""
        return StructType.fromDDL(self.columns + version_ddl)

    @property
    def upserts(self) -> bool:
        """Whether newer rows replace older ones."""
        return bool(self.key) and not self.totals

    @property
    def has_view(self) -> bool:
        """Whether a view is needed to derive the current rows from the stored rows."""
        return bool(self.key) or self.upserts

    def partition_of(self, timestamp: Column) -> Column:
        """Return the partition value for a timestamp."""
        return _PERIODS[self.period](timestamp)

    def write(self, df: DataFrame, commit_id: str | None = None) -> None:
        """Write ``df`` with a one-off call to :meth:`TableWriter.write`."""
        TableWriter(df.sparkSession, self).write(df, commit_id)

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``, e.g. ``["2022-03-01"]``."""
        return spark.sql(
            self.current_rows_sql(), history=self.history(spark, partitions)
        )

    def history(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the raw stored rows, listing files only in the requested partitions."""
        layout = _find_table_layout(spark, self)
        folders = [layout.folder] if layout else []
        if partitions is not None and layout and layout.is_partitioned:
            partition_paths = (
                f"{layout.folder}/{self.period}={name}" for name in partitions
            )
            folders = [
                folder for folder in partition_paths if filesystem.exists(spark, folder)
            ]
        if not folders:
            return create_empty_df(spark, self.stored_schema)
        df = spark.read.schema(self.stored_schema).parquet(
            *folders, recursiveFileLookup=True
        )
        if partitions is None or layout.is_partitioned:
            return df
        return df.filter(self.partition_of(F.col(self.time)).isin(*partitions))

    def combined_rows_sql(self) -> str:
        """Build the query that merges the stored rows in ``{history}`` into one row per key."""
        value_columns = [
            name for name in self.stored_schema.names if name not in self.key
        ]
        agg_exprs = [
            (
                f"{self.totals[name]}({name})"
                if self.totals
                else f"max_by({name}, {VERSION_COLUMN})"
            )
            for name in value_columns
        ]
        columns = [
            *self.key,
            *(f"{agg} AS {name}" for agg, name in zip(agg_exprs, value_columns)),
        ]
        return f"SELECT {', '.join(columns)} FROM {{history}} GROUP BY {', '.join(self.key)}"

    def current_rows_sql(self) -> str:
        """Build the query that selects the current rows from ``{history}``."""
        relation = f"({self.combined_rows_sql()})" if self.key else "{history}"
        return f"SELECT {', '.join(self.schema.names)} FROM {relation}"


class FullRefreshTable(Table):
    """A table that every write replaces whole. Its first column must not be null."""

    upserts = True

    def write(self, df: DataFrame, commit_id: str | None = None) -> None:
        # Add an all-null marker row so that even an empty load is recorded.
        marker_df = df.sparkSession.range(1, numPartitions=1).drop("id")
        super().write(df.unionByName(marker_df, allowMissingColumns=True), commit_id)

    def write_if_changed(self, df: DataFrame) -> None:
        """Write ``df`` unless it matches the last load. ``df`` must already be materialized."""
        spark = df.sparkSession
        df = df.select(*self.schema.names)
        current_df = self.read(spark)
        diff_df = df.exceptAll(current_df).union(current_df.exceptAll(df))
        if self.history(spark).isEmpty() or diff_df.take(1):
            self.write(df)

    def current_rows_sql(self) -> str:
        is_latest = (
            f"{VERSION_COLUMN} = (SELECT max({VERSION_COLUMN}) FROM {{history}})"
        )
        is_marker = f"{self.schema[0].name} IS NULL"
        return f"{super().current_rows_sql()} WHERE {is_latest} AND NOT {is_marker}"


class TableWriter:
    """Writes to a table during one run, creating or validating it once on initialization.

    For keyed tables, the small files produced by the run are compacted incrementally.
    """

    def __init__(self, spark: SparkSession, table: Table):
        self._spark = spark
        self._table = table
        self._name = _get_storage_table_name(table)
        if self._name:
            _create_in_catalog(spark, table)
        layout = _find_table_layout(spark, table) or _Layout(
            table.path, table.time is not None
        )
        self._fields = _resolve_write_fields(spark, table, layout)
        self.column_names = [column.name for column in self._fields]
        self._period = table.period if layout.is_partitioned else None
        self.folder = layout.folder
        self.files = FolderWriter(spark, layout.folder, "parquet", self._period)
        self._registered: set[str] = set()
        self._version = 0
        if table.upserts and filesystem.exists(spark, layout.folder):
            self.files.undo_unfinished_merge()
            self._version = (
                table.history(spark).agg(F.max(VERSION_COLUMN)).first()[0] or 0
            )

    def write(self, df: DataFrame, commit_id: str | None = None) -> None:
        """Write ``df`` idempotently per ``commit_id``.

        A null in a NOT NULL column fails the write, and no rows are committed.
        """
        table, spark = self._table, df.sparkSession

        def compact(files: list[str]) -> DataFrame:
            stored_df = spark.read.schema(table.stored_schema).parquet(*files)
            return self._conform(
                spark.sql(table.combined_rows_sql(), history=stored_df)
            )

        if table.key:
            self.files.merge_small_files(compact)
        self._version += 1
        output_df = self._conform(df.withColumn(VERSION_COLUMN, F.lit(self._version)))
        if self._period:
            output_df = output_df.withColumn(
                self._period, table.partition_of(F.col(table.time))
            )
        partitions = self.files.append(output_df, commit_id)
        if self._name:
            self._register(partitions - self._registered)

    def _conform(self, df: DataFrame) -> DataFrame:
        def build_cast_expr(column: StructField) -> str:
            expr = f"cast({column.name} AS {column.dataType.simpleString()})"
            if not column.nullable:
                expr = (
                    f"coalesce({expr}, raise_error('{column.name} must not be null'))"
                )
            return f"{expr} AS {column.name}"

        return df.selectExpr(*map(build_cast_expr, self._fields))

    def _register(self, partitions: set[str]) -> None:
        if partitions:
            specs = " ".join(
                "PARTITION ({}='{}')".format(*name.split("=")) for name in partitions
            )
            self._spark.sql(f"ALTER TABLE {self._name} ADD IF NOT EXISTS {specs}")
            self._registered |= partitions
        self._spark.catalog.refreshTable(self._name)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


@dataclass(frozen=True)
class _Layout:
    folder: str
    is_partitioned: bool


def _get_storage_table_name(table: Table) -> str | None:
    name = catalog_name(table.path)
    return f"{name}_history" if name and table.has_view else name


def _find_table_layout(spark: SparkSession, table: Table) -> _Layout | None:
    """Return the table's location and partitioning, or None if it does not exist.

    An existing table must be Parquet, and either partitioned as declared or unpartitioned.
    """
    if name := _get_storage_table_name(table):
        if not spark.catalog.tableExists(name):
            return None
        description = spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        metadata = {row.col_name: row.data_type for row in description}
        if (
            metadata.get("Provider", "").lower() != "parquet"
            or "Num Buckets" in metadata
        ):
            raise ValueError(f"{name} exists and is not a plain Parquet table")
        folder = metadata["Location"]
        columns = spark.catalog.listColumns(name)
        partition_cols = {column.name for column in columns if column.isPartition}
    elif entry := filesystem.first_data_entry(spark, table.path):
        folder = table.path
        partition_cols = set(entry.split("=")[:-1])
    else:
        return None
    if partition_cols - ({table.period} if table.time else set()):
        raise ValueError(
            f"{table.path} exists and is partitioned by {', '.join(partition_cols)}"
        )
    return _Layout(folder, bool(partition_cols))


def _resolve_write_fields(
    spark: SparkSession, table: Table, layout: _Layout
) -> list[StructField]:
    """Return the fields to write, validating their names and types against any existing table."""
    if name := _get_storage_table_name(table):
        existing_types = dict(spark.table(name).dtypes)
    elif entry := filesystem.first_data_entry(spark, layout.folder):
        sample_path = f"{layout.folder}/{entry}"
        if layout.is_partitioned and not filesystem.first_data_entry(
            spark, sample_path
        ):
            return table.stored_schema.fields
        existing_types = dict(spark.read.parquet(sample_path).dtypes)
    else:
        return table.stored_schema.fields
    missing_optional = set(table.optional_columns) - set(existing_types)
    fields = [
        column for column in table.stored_schema if column.name not in missing_optional
    ]
    for column in fields:
        if existing_types.get(column.name) != (dtype := column.dataType.simpleString()):
            raise ValueError(
                f"{table.path} exists and has no column {column.name} of type {dtype}"
            )
    return fields


def _create_in_catalog(spark: SparkSession, table: Table) -> None:
    name = catalog_name(table.path)
    storage_name = _get_storage_table_name(table)
    if table.has_view and spark.catalog.tableExists(name):
        is_view = spark.catalog.getTable(name).tableType == "VIEW"
        if not is_view or not spark.catalog.tableExists(storage_name):
            raise ValueError(
                f"{name} exists and is not a view of {storage_name}, as this job needs"
            )
    partitioning = f"PARTITIONED BY ({table.period} string)" if table.time else ""
    columns = table.stored_schema.toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {storage_name} ({columns}) USING parquet {partitioning}"
    )
    if table.has_view:
        view_sql = table.current_rows_sql().format(history=storage_name)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {view_sql}")
