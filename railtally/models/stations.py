"""Cluster stations by hourly departure profile, such as morning-peaked or uniform."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.times import parse_timestamp
from railtally.plans.stops import distinct_stops_with_metric
from railtally.sources.inputs import read_table
from railtally.workspace import materialize, materialize_measuring

_SEEDS = range(1, 21)


def station_profiles(stops: DataFrame) -> DataFrame:
    """Return each station's ``departures``, ``peak_hour`` and ``profile`` of 24 hourly shares."""
    departures = distinct_stops_with_metric(
        stops, "hour", F.hour(parse_timestamp("trn_dptre_dt"))
    )
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    hourly_counts = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0)),
    )
    return (
        departures.groupBy("stn_nm", "hour")
        .count()
        .groupBy("stn_nm")
        .agg(F.sum("count").alias("departures"), by_hour.alias("by_hour"))
        .withColumn("counts", hourly_counts)
        .select(
            "stn_nm",
            "departures",
            (F.array_position("counts", F.array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("departures")).alias(
                "profile"
            ),
        )
    )


def station_profile_clusters(stops: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign ``cluster_no`` by k-means on the station profiles, weighting all stations equally."""
    stations = materialize(station_profiles(stops))
    profiles, metrics = materialize_measuring(
        stations.groupBy("profile").count(), shapes=F.count("*")
    )
    if metrics["shapes"] < 2:
        clustered = stations.withColumn("cluster_no", F.lit(0))
    else:
        model = _fit_kmeans(
            _with_features(profiles), min(num_clusters, metrics["shapes"])
        )
        clustered = model.transform(_with_features(stations))
    return clustered.select("stn_nm", "departures", "peak_hour", "cluster_no")


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("profile")))


def _fit_kmeans(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Cluster the distinct profiles, retrying with a new seed in the rare case of an empty cluster."""
    kmeans = KMeans(
        k=num_clusters, weightCol="count", predictionCol="cluster_no", maxIter=50
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(profiles)
        if all(model.summary.clusterSizes):
            break
    return model


def query_station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stations to four clusters by hourly departure profile."""
    return station_profile_clusters(read_table(spark, data_dir, "run_stops"))
