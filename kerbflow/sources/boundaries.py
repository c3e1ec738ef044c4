"""Readers for boundary files, which contain named borough or district polygons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import schemas
from kerbflow.operators.polygons import PolygonIndex
from kerbflow.sources.warehouse import is_table, read_table, table_path

# GeoJSON feature properties that hold the borough and district names.
BOROUGH_NAME = "boro_name"
DISTRICT_NAME = "district_name"

_POLYGONS = """
    CASE get_json_object(geometry, '$.type')
    WHEN 'Polygon' THEN array(from_json(
        geometry, 'coordinates array<array<array<double>>>', map('mode', 'FAILFAST')).coordinates)
    WHEN 'MultiPolygon' THEN from_json(
        geometry, 'coordinates array<array<array<array<double>>>>', map('mode', 'FAILFAST')
    ).coordinates
    END
"""


def read_boundaries(
    spark: SparkSession, source: str, name_property: str = BOROUGH_NAME
) -> DataFrame:
    """Read one row per feature: ``feature_no`` (its index in the file), ``name`` and ``polygons``.

    ``source`` is a single GeoJSON FeatureCollection or a table of its features. A Polygon is read
    as a single-element MultiPolygon. Other geometry types cover no area and get null ``polygons``.
    """
    if is_table(source):
        features = read_table(spark, source, schemas.shapes(name_property))
    else:
        features = _read_feature_collection(spark, source, name_property)
    renamed_df = features.withColumnRenamed(name_property, "name")
    return renamed_df.selectExpr("feature_no", "name", f"{_POLYGONS} AS polygons")


def borough_index(spark: SparkSession, data_dir: str) -> PolygonIndex:
    """Build a point-in-polygon index of the boroughs in a dataset folder."""
    source = table_path(data_dir, "borough_shapes")
    return PolygonIndex(read_boundaries(spark, source, BOROUGH_NAME))


def district_index(spark: SparkSession, data_dir: str) -> PolygonIndex:
    """Build a point-in-polygon index of the districts in a dataset folder."""
    source = table_path(data_dir, "district_shapes")
    return PolygonIndex(read_boundaries(spark, source, DISTRICT_NAME))


def _read_feature_collection(
    spark: SparkSession, path: str, name_property: str
) -> DataFrame:
    schema = f"features array<struct<properties struct<`{name_property}` string>, geometry string>>"
    collection = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    if len(collection.inputFiles()) != 1:
        raise ValueError(
            f"{path} must be one file: the order of its features settles overlaps"
        )
    return collection.select(F.posexplode("features").alias("place", "feature")).select(
        F.col("place").cast("bigint").alias("feature_no"),
        F.col("feature.properties")[name_property].alias(name_property),
        "feature.geometry",
    )
