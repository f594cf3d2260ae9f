"""Cluster plants into peer groups with similar daily load shapes."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    transform,
    when,
)

from wattledger.functions import exact
from wattledger.functions.dates import SLOTS_PER_DAY, slot_of_day
from wattledger.reports.generation import filter_with_plant_and_time
from wattledger.session import run_concurrently
from wattledger.sources.scratch import Saved


def compute_daily_shapes(readings: DataFrame) -> DataFrame:
    """Compute the zero-centred mean load per slot for each plant that has load in every slot of the day."""
    with_load = (
        filter_with_plant_and_time(readings)
        .filter(col("load_factor_pct") > 0)
        .withColumn("slot", slot_of_day("reading_timestamp"))
    )
    slot_means = [
        exact.mean(when(col("slot") == slot, col("load_factor_pct")))
        for slot in range(SLOTS_PER_DAY)
    ]
    plants = with_load.groupBy("plant_id").agg(
        count("*").alias("readings"),
        array(*slot_means).alias("loads"),
        (sum(slot_means) / SLOTS_PER_DAY).alias("level"),
    )
    shape = transform("loads", lambda load: load - col("level"))
    return plants.dropna(subset="level").select(
        "plant_id", "readings", shape.alias("shape")
    )


def load_shape_clusters(
    readings: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each plant a k-means `cluster_id` and compute its `distance` from the cluster centroid.

    Args:
        num_runs: Number of k-means runs with different seeds. The run with the lowest training cost is used.
    """
    assignments = _assign_clusters(
        Saved(compute_daily_shapes(readings)), num_clusters, num_runs
    )
    slots = range(SLOTS_PER_DAY)
    shape, centroid = col("shape"), col("centre")
    centroids = assignments.groupBy("cluster_id").agg(
        array(*(avg(shape[slot]) for slot in slots)).alias("centre")
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of plants.
    return assignments.join(broadcast(centroids), "cluster_id").select(
        "plant_id",
        "readings",
        (array_max(shape) - array_min(shape)).alias("swing_pct"),
        "cluster_id",
        sqrt(sum((shape[slot] - centroid[slot]) ** 2 for slot in slots)).alias(
            "distance"
        ),
    )


def _assign_clusters(shapes: Saved, num_clusters: int, num_runs: int) -> DataFrame:
    if shapes.figures["rows"] < 2:
        return shapes.rows.withColumn("cluster_id", lit(0))
    features_df = shapes.rows.withColumn("features", array_to_vector(col("shape")))
    # The default block solver fails when there are fewer distinct shapes than clusters.
    estimators = [
        KMeans(k=num_clusters, seed=seed, solver="row", predictionCol="cluster_id")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
