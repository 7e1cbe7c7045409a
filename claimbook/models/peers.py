"""K-means clustering of operators into peer groups with similar expense profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    hypot,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    struct,
    xxhash64,
)

from claimbook.functions.amounts import zero_if_null
from claimbook.models.profiles import build_expense_profiles, with_feature_vector
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import lookup_join
from claimbook.workspace import materialize_with_metrics

NUM_CLUSTERS = 6


def cluster_operators(facts: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Assign each operator with a positive balance to a cluster and compute its distance to the centroid."""
    profile_hash = xxhash64(map_entries("shares"))
    profiles, metrics = materialize_with_metrics(
        build_expense_profiles(facts.filter(col("vl_saldo_final") > 0)),
        differ=F.min(profile_hash) != F.max(profile_hash),
    )
    # Spark's k-means fails unless there are at least two distinct points.
    if metrics["differ"]:
        profiles = with_feature_vector(profiles)
        kmeans = KMeans(
            k=num_clusters, maxIter=100, tol=1e-4, seed=1, predictionCol="peer_cluster"
        )
        assignments = kmeans.fit(profiles).transform(profiles)
    else:
        assignments = profiles.withColumn("peer_cluster", lit(0))

    centroid_diffs = map_zip_with(
        "shares",
        "share_sums",
        lambda _, share, share_sum: zero_if_null(share)
        - share_sum / col("cluster_size"),
    )
    distance = aggregate(
        map_values(centroid_diffs), lit(0.0), lambda acc, diff: hypot(acc, diff)
    )
    return lookup_join(
        assignments, _aggregate_clusters(assignments), "peer_cluster", "inner"
    ).select(
        "reg_ans",
        "main_group",
        "peer_cluster",
        "cluster_size",
        distance.alias("distance"),
    )


def _aggregate_clusters(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's size and summed shares, since the model's centroids predate the final assignment."""
    return (
        assignments.select(
            "peer_cluster", posexplode("shares").alias("position", "group", "share")
        )
        .groupBy("peer_cluster", "group")
        .agg(
            *alias_columns(
                share=F.sum("share"), operators=count_if(col("position") == 0)
            )
        )
        .groupBy("peer_cluster")
        .agg(
            F.sum("operators").alias("cluster_size"),
            map_from_entries(collect_list(struct("group", "share"))).alias(
                "share_sums"
            ),
        )
    )
