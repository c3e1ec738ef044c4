"""Models trained on bike trips: station clustering and trip duration prediction."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import rules
from kerbflow.functions import times
from kerbflow.functions.geometry import great_circle_km
from kerbflow.operators.regression import fit_linear
from kerbflow.plans.fleet import dock_events
from kerbflow.sources.warehouse import bike_trips
from kerbflow.workspace import materialize

# Default end of the training period (exclusive) for the trip_duration_model query.
DURATION_CUTOFF = datetime(2016, 3, 1)

_CLUSTERING_SEEDS = range(20)

# Prior weights for the duration model: about six minutes per kilometre.
_DURATION_PRIOR = {
    "constant": 5.9,
    "log_km": 1.0,
    "log_long_km": 0.0,
    "comes_back": 0.0,
    "casual": 0.0,
    "casual_comes_back": 0.0,
    "at_peak": 0.0,
    "at_weekend": 0.0,
}


def build_usage_profiles(trips: DataFrame) -> DataFrame:
    """Return each station's event count and hourly shares (24 departure, then 24 arrival slots)."""
    slot = F.hour("instant") + F.when(F.col("is_departure"), 0).otherwise(24)
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(47)),
        lambda slot_idx: F.zeroifnull(F.col("by_slot")[slot_idx]) / F.col("events"),
    )
    return (
        dock_events(trips)
        .groupBy("station_id", slot.alias("slot"))
        .count()
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("events"),
            F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias(
                "by_slot"
            ),
        )
        .select("station_id", "events", shares.alias("profile"))
    )


def cluster_stations(trips: DataFrame, clusters: int) -> DataFrame:
    """Cluster stations by usage profile, running k-means to convergence."""
    profiles = materialize(build_usage_profiles(trips))
    effective_k = profiles.select("profile").distinct().limit(clusters).count()
    if effective_k < 2:
        return profiles.select("station_id", "events", F.lit(0).alias("cluster"))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    for seed in _CLUSTERING_SEEDS:
        kmeans = KMeans(
            k=effective_k, seed=seed, maxIter=500, tol=1e-9, predictionCol="cluster"
        )
        model = kmeans.fit(vectors)
        # A poor initialization can leave a cluster empty; if so, retry with the next seed.
        if sum(size > 0 for size in model.summary.clusterSizes) == effective_k:
            return model.transform(vectors).select("station_id", "events", "cluster")
    raise RuntimeError(f"no start of k-means filled all {effective_k} clusters")


def _with_duration_features(trips: DataFrame) -> DataFrame:
    """Add model features that are available at departure time, given the destination."""
    km = F.col("km")
    is_casual = F.col("usertype").eqNullSafe("casual")
    is_round_trip = km < 0.001
    features = {
        "constant": F.lit(1),
        "log_km": F.log(km + 0.1),
        "log_long_km": F.log1p(km),
        "comes_back": is_round_trip,
        "casual": is_casual,
        "casual_comes_back": is_casual & is_round_trip,
        "at_peak": times.is_peak_hour(F.hour("starttime")),
        "at_weekend": F.weekday(F.to_date("starttime")) >= 5,
    }
    distance = great_circle_km(*rules.start_position(), *rules.end_position())
    return trips.withColumn("km", F.nanvl(distance, F.lit(0.0))).withColumns(
        {name: feature.cast("double") for name, feature in features.items()}
    )


def predict_durations(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on trips that start before ``cutoff`` and predict the duration of the rest.

    The model is a single-pass linear regression on log duration, so errors are relative and
    predictions are positive. The log transform also reduces the influence of outliers such as
    false starts and bikes left undocked, so they can stay in the training data.
    """
    is_valid = F.col("tripduration") > 0
    for coordinate in (*rules.start_position(), *rules.end_position()):
        is_valid &= coordinate != 0
    trip_features = _with_duration_features(trips.filter(is_valid))
    is_training = F.col("starttime") < times.time_literal(cutoff)
    weights = fit_linear(
        trip_features.filter(is_training), "ln(tripduration)", _DURATION_PRIOR
    )
    log_duration = sum(F.col(feature) * weight for feature, weight in weights.items())
    return trip_features.filter(~is_training).select(
        "starttime",
        "bikeid",
        "start_station_id",
        "end_station_id",
        "tripduration",
        F.exp(log_duration).alias("predicted_duration"),
    )


def station_usage_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster stations by hourly usage pattern, e.g. into commuter and leisure stations."""
    return cluster_stations(bike_trips(spark, data_dir), clusters)


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DURATION_CUTOFF
) -> DataFrame:
    """Return trips from ``cutoff`` onwards, with durations predicted from earlier trips."""
    return predict_durations(bike_trips(spark, data_dir), cutoff)
