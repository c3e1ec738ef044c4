"""Fixity audits of WARC replicas using Merkle trees.

Each replica is hashed once, where it is stored, into a *manifest*: the SHA-256 of every record and
a Merkle tree per file. A leaf covers the records that start in one offset range, and an inner node
hashes its children in order. An audit compares the roots and descends only into mismatched nodes,
so shuffle volume scales with the amount of corruption rather than the size of the archive.

Records of any size are included, even if they are empty or have no id. Duplicate records are
distinguished by offset. An empty file is equivalent to a missing one, and two empty archives match.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.llm.warc import SPAN_SCHEMA, read_spans
from kerbflow.operators.lookup import LookupTable

# Merkle tree parameters. Manifests are only comparable if they were built with the same values.
RANGE_BYTES = 1 << 14
FAN_OUT = 16
ROOT_LEVEL = 4

_NODE_SCHEMA = "file string, position long, sha256 string, level int"


def write_manifest(spark: SparkSession, archive: str, manifest: str) -> None:
    """Hash the WARC files in ``archive`` and write the result to the new directory ``manifest``."""
    read_spans(spark, archive).write.parquet(f"{manifest}/spans")
    spans = spark.read.schema(SPAN_SCHEMA).parquet(f"{manifest}/spans")
    build_merkle_trees(spans).write.partitionBy("level").parquet(f"{manifest}/nodes")


def build_merkle_trees(spans: DataFrame) -> DataFrame:
    """Return each node's ``sha256`` by ``file``, ``level`` and ``position``; leaves are level 0."""
    levels = [spans.selectExpr("file", "offset AS position", "sha256")]
    children = F.sort_array(F.collect_list(F.struct("position", "sha256")))
    child_entries = F.transform(
        children, lambda c: F.concat_ws(":", c["position"], c["sha256"])
    )
    for level in range(ROOT_LEVEL + 1):
        parents = levels[-1].groupBy(
            "file", F.expr(_parent_position_sql("position", level)).alias("parent")
        )
        hashed = parents.agg(F.sha2(F.concat_ws(" ", F.lit(level), child_entries), 256))
        levels.append(
            hashed.toDF("file", "position", "sha256").withColumn("level", F.lit(level))
        )
    return reduce(DataFrame.union, levels[1:])


def audit_replica(
    spark: SparkSession, primary_manifest: str, replica_manifest: str
) -> DataFrame:
    """Return one row per record that differs between two replicas, or no rows if they match.

    ``finding`` is ``altered`` (different bytes at the same offset), ``moved`` (the same bytes at
    another offset), ``missing`` or ``unexpected``. Each row also has ``file``, ``record_id``, and
    each side's ``offset``, ``length`` and ``sha256``, prefixed with ``primary_`` or ``replica_``.
    """

    def read_manifests(table: str, schema: str) -> DataFrame:
        primary, replica = (
            spark.read.schema(schema)
            .parquet(f"{path}/{table}")
            .withColumn("side", F.lit(side))
            for side, path in (
                ("primary", primary_manifest),
                ("replica", replica_manifest),
            )
        )
        return primary.union(replica)

    nodes = read_manifests("nodes", _NODE_SCHEMA)
    candidates = nodes.filter(F.col("level") == ROOT_LEVEL)
    for level in range(ROOT_LEVEL, -1, -1):
        compared = candidates.groupBy("file", F.col("position").alias("parent")).agg(
            F.expr("count(*) < 2 OR min(sha256) != max(sha256) AS differs")
        )
        mismatched = LookupTable(
            compared.filter("differs").drop("differs"), ["file", "parent"]
        )
        if level:
            children = nodes.filter(F.col("level") == level - 1)
        else:
            children = read_manifests("spans", SPAN_SCHEMA).withColumn(
                "position", F.col("offset")
            )
        children = children.withColumn(
            "parent", F.expr(_parent_position_sql("position", level))
        )
        candidates = mismatched.join(children, "left_semi").drop("parent")
    return _classify_differences(candidates)


def _parent_position_sql(position: str, level: int) -> str:
    """Return a SQL expression mapping a child position to its parent's position at ``level``."""
    if level == ROOT_LEVEL:
        return "0L"
    return f"{position} div {FAN_OUT if level else RANGE_BYTES}"


def _classify_differences(spans: DataFrame) -> DataFrame:
    """Classify spans of mismatched leaves, pairing on offset and hash, then hash, then offset."""

    def has_match(*keys: str):
        return F.count("*").over(Window.partitionBy("file", "sha256", *keys)) == 2

    occurrence = F.row_number().over(
        Window.partitionBy("file", "sha256", "side").orderBy("offset")
    )
    mismatched = spans.withColumn("intact", has_match("offset")).filter("NOT intact")
    flagged = mismatched.withColumn("turn", occurrence).withColumn(
        "moved", has_match("turn")
    )
    match_key = F.expr("if(moved, concat_ws(' ', sha256, turn), string(offset))")
    span = F.struct("record_id", "offset", "length", "sha256")
    sides = ("primary", "replica")
    pairs = flagged.groupBy("file", "moved", match_key).agg(
        *(F.max(F.when(F.col("side") == side, span)).alias(side) for side in sides)
    )
    finding = (
        F.when(F.col("moved"), "moved")
        .when(F.isnull("replica"), "missing")
        .when(F.isnull("primary"), "unexpected")
        .otherwise("altered")
    )
    return pairs.select(
        "file",
        F.coalesce("primary.record_id", "replica.record_id").alias("record_id"),
        finding.alias("finding"),
        *(
            F.col(s)[c].alias(f"{s}_{c}")
            for s in sides
            for c in ("offset", "length", "sha256")
        ),
    )
