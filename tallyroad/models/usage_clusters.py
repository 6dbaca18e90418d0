"""Cluster employees by their discount usage across channels."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyroad.models.vectors import sparse_vector_agg
from tallyroad.operators.joins import lookup_join
from tallyroad.operators.ordered import running_sum, with_running_aggregates
from tallyroad.sources.scratch import materialize, materialize_with_count
from tallyroad.sources.store import Store, Table

CLUSTER_MEMBERS = Table(
    "usage_cluster",
    {"employee_cd": "string", "row_count": "bigint", "cluster_id": "int"},
)
CLUSTER_PROFILES = Table(
    "usage_cluster_profile",
    {"cluster_id": "int", "channel": "string", "mean_share": "double"},
)


def cluster_employees(
    usage: DataFrame,
    employee: DataFrame,
    store: Store,
    num_clusters: int = 5,
    num_runs: int = 2,
) -> None:
    """Run k-means on purchase shares by channel, and save the assignments and each cluster's mean shares.

    Features are sparse vectors with one dimension per channel.
    """
    counts = materialize(
        usage.where(col("channel").isNotNull())
        .groupBy("employee_cd", "channel")
        .count()
        .join(employee.select("employee_cd"), "employee_cd")
    )
    indexed = with_running_aggregates(
        counts.select("channel").distinct(), [], ["channel"], number=running_sum(lit(1))
    )
    channel_index, num_channels = materialize_with_count(
        indexed.select("channel", (col("number") - 1).alias("dimension"))
    )
    with store.release() as release:
        release.clear(CLUSTER_MEMBERS)
        if num_channels:
            vectors = materialize(
                _build_feature_vectors(
                    counts, channel_index, num_channels
                ).sortWithinPartitions("employee_cd")
            )
            estimator = KMeans(k=num_clusters, tol=1e-3, predictionCol="cluster_id")
            models = [
                estimator.fit(vectors, {estimator.seed: seed})
                for seed in range(num_runs)
            ]
            release.append(
                CLUSTER_MEMBERS,
                min(models, key=lambda m: m.summary.trainingCost).transform(vectors),
            )
        release.replace(
            CLUSTER_PROFILES,
            _compute_cluster_profiles(counts, release.read(CLUSTER_MEMBERS)),
        )


def _build_feature_vectors(
    counts: DataFrame, channel_index: DataFrame, num_channels: int
) -> DataFrame:
    row_count = F.sum("count")
    shares = sparse_vector_agg(num_channels, "dimension", "count", divisor=row_count)
    indexed_counts = lookup_join(counts, channel_index, ["channel"])
    return indexed_counts.groupBy("employee_cd").agg(
        row_count.alias("row_count"), shares.alias("features")
    )


def _compute_cluster_profiles(counts: DataFrame, members: DataFrame) -> DataFrame:
    shares = (
        counts.join(members, "employee_cd")
        .groupBy("cluster_id", "channel")
        .agg(F.sum(col("count") / col("row_count")).alias("shares"))
    )
    cluster_sizes = members.groupBy("cluster_id").agg(count(lit(1)).alias("members"))
    with_sizes = lookup_join(shares, cluster_sizes, ["cluster_id"], costly=True)
    return with_sizes.withColumn("mean_share", col("shares") / col("members"))
