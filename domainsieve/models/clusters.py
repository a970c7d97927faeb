"""K-means clustering of graded domains by metric ntiles, as a learned counterpart to the rule-based grades."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from domainsieve.jobs.context import QuerySource
from domainsieve.jobs.grading import METRICS, ROW_KEY, load_or_compute_grades
from domainsieve.models.common import feature_vector
from domainsieve.operators.joins import lookup_join
from domainsieve.operators.snapshots import materialize, snapshot
from domainsieve.sources.frames import literal_frame
from domainsieve.sources.schemas import DOUBLE, INT, schema

NTILE_COLUMNS = tuple(f"{metric}_ntile" for metric in METRICS)

_CENTROID_SCHEMA = schema(
    cluster=INT, prediction=INT, **{f"mean_{ntile}": DOUBLE for ntile in NTILE_COLUMNS}
)
# Seeded k-means depends on the input partitioning, so fix the partition count for reproducibility.
_POINT_PARTITIONS = 4
_MAX_STARTS = 50


def cluster_domains(
    graded_df: DataFrame, num_clusters: int = 3, seed: int = 0
) -> DataFrame:
    """Assign each graded row a ``cluster``, numbered by descending lead rate, and its ``distance`` to the centroid.

    Five deciles give at most 100,000 distinct points regardless of the number of domains, so k-means runs on the
    distinct points, weighted by row count.
    """
    domains_df = materialize(
        graded_df.selectExpr("month", *ROW_KEY, "risk_group", *NTILE_COLUMNS)
    )
    weighted_df = domains_df.groupBy(*NTILE_COLUMNS).agg(expr("count(*) AS weight"))
    points = snapshot(
        weighted_df.repartition(_POINT_PARTITIONS, *NTILE_COLUMNS).sortWithinPartitions(
            *NTILE_COLUMNS
        )
    )
    k = min(num_clusters, points.count)
    mean_exprs = [
        expr(f"sum({ntile} * weight) / sum(weight) AS mean_{ntile}")
        for ntile in NTILE_COLUMNS
    ]

    # K-means occasionally produces an empty cluster; retry with the next seed when it does.
    for attempt_seed in range(seed, seed + _MAX_STARTS):
        assigned_df = _assign_clusters(points.rows, k, attempt_seed)
        centroids = assigned_df.groupBy("prediction").agg(*mean_exprs).collect()
        if len(centroids) == k:
            break
    else:
        raise RuntimeError(
            f"k-means left one of {k} clusters empty in {_MAX_STARTS} starts"
        )

    centroids.sort(key=lambda row: (-row.mean_lead10k_all_prod_ntile, *row[1:]))
    centroids_df = literal_frame(
        domains_df.sparkSession,
        [(rank, *row) for rank, row in enumerate(centroids, 1)],
        _CENTROID_SCHEMA,
    )
    squared_distance = " + ".join(
        f"pow({ntile} - mean_{ntile}, 2)" for ntile in NTILE_COLUMNS
    )
    clustered_df = assigned_df.join(centroids_df, "prediction").selectExpr(
        *NTILE_COLUMNS, "cluster", f"sqrt({squared_distance}) AS distance"
    )
    return lookup_join(domains_df, snapshot(clustered_df), NTILE_COLUMNS).drop(
        *NTILE_COLUMNS
    )


def _assign_clusters(points_df: DataFrame, k: int, seed: int) -> DataFrame:
    if k < 2:
        return points_df.withColumn("prediction", lit(0))
    features_df = points_df.select("*", feature_vector(NTILE_COLUMNS))
    return (
        KMeans(k=k, seed=seed, weightCol="weight", maxIter=100, tol=1e-3)
        .fit(features_df)
        .transform(features_df)
    )


def domain_performance_clusters(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Cluster the graded domains of all months into three groups by their five deciles."""
    return cluster_domains(load_or_compute_grades(QuerySource.of(spark, data_dir)))
