"""Recommend items using cluster-based collaborative filtering.

Employees are clustered by purchase history, and the full catalogue is ranked once per cluster. For an
employee who has bought n items, the cluster's top n + 10 contain ten new ones. Cost is therefore
linear in the number of purchases, with no all-pairs user-item or item-item scoring.
"""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tallyroad.functions.money import null_to_zero
from tallyroad.models.quality import save_model_metrics
from tallyroad.models.vectors import sparse_vector_agg
from tallyroad.operators.joins import lookup_join, with_merge_join_hint
from tallyroad.operators.ordered import running_sum, with_running_aggregates
from tallyroad.operators.ranking import top_per_group
from tallyroad.sources.scratch import materialize, materialize_with_count
from tallyroad.sources.store import Store, Table

MODEL_NAME = "goods_recommendation"
RECOMMENDATIONS = Table(
    MODEL_NAME, {"employee_cd": "string", "place": "int", "goods_id": "bigint"}
)
BESTSELLERS = Table("bestseller_recommendation", RECOMMENDATIONS.columns)

_USER_ITEM_KEYS = ["employee_cd", "goods_id"]
_NO_CLUSTER = -1
_NUM_FEATURES = 1 << 15


def generate_recommendations(
    purchases: DataFrame, store: Store, top_n: int = 10, num_clusters: int = 24
) -> None:
    """Save each buyer's top unpurchased items, along with a bestseller baseline."""
    user_items = materialize(purchases.select(*_USER_ITEM_KEYS).distinct())
    buyers, num_buyers = materialize_with_count(
        user_items.groupBy("employee_cd").agg(count(lit(1)).alias("owns"))
    )
    items = user_items.groupBy("goods_id").agg(count(lit(1)).alias("buyers"))
    members = materialize(
        with_merge_join_hint(buyers).join(
            _cluster_buyers(user_items, items, num_buyers, num_clusters), "employee_cd"
        )
    )

    cluster_and_baseline = posexplode(array("taste", lit(_NO_CLUSTER))).alias(
        "list", "taste"
    )
    list_depths = members.select(
        "employee_cd", (col("owns") + top_n).alias("depth"), cluster_and_baseline
    )
    candidate_ranks = list_depths.withColumn("rank", explode(sequence(lit(1), "depth")))
    max_depths = materialize(
        list_depths.groupBy("taste").agg(F.max("depth").alias("depth"))
    )
    top_items = (
        _rank_items_by_cluster(user_items, members, items, num_clusters)
        .join(max_depths, "taste")
        .where(col("rank") <= col("depth"))
    )
    candidates = lookup_join(
        candidate_ranks, materialize(top_items.drop("depth")), ["taste", "rank"]
    )
    recommended = top_per_group(
        candidates.join(with_merge_join_hint(user_items), _USER_ITEM_KEYS, "left_anti"),
        ["employee_cd", "list"],
        ["rank"],
        top_n,
    )
    with store.release() as release:
        release.clear(RECOMMENDATIONS)
        release.clear(BESTSELLERS)
        release.split(recommended, col("list") == 0, RECOMMENDATIONS, BESTSELLERS)


def evaluate_recommendations(later_purchases: DataFrame, store: Store) -> None:
    """Save hit counts against later purchases for the stored recommendations and the bestseller baseline."""
    snapshot = store.snapshot()
    recommended = snapshot.read(RECOMMENDATIONS).withColumn("by_taste", lit(True))
    recommended = recommended.unionByName(
        snapshot.read(BESTSELLERS).withColumn("by_taste", lit(False))
    )
    hits = recommended.join(
        with_merge_join_hint(later_purchases.select(*_USER_ITEM_KEYS).distinct()),
        _USER_ITEM_KEYS,
    ).agg(
        count_if("by_taste").alias("hits"),
        count_if(~col("by_taste")).alias("bestseller_hits"),
    )
    save_model_metrics(store, MODEL_NAME, hits.first().asDict())


def _cluster_buyers(
    user_items: DataFrame, items: DataFrame, num_buyers: int, num_clusters: int
) -> DataFrame:
    """Cluster employees by their purchased items, hashed into a sparse vector.

    Items are weighted by inverse frequency, so popular items have little influence. Items with
    fewer buyers than there are clusters are also downweighted, as they are mostly noise.
    """
    if not num_buyers:
        return user_items.select("employee_cd", lit(_NO_CLUSTER).alias("taste"))
    weight = (
        log((num_buyers + 1) / col("buyers"))
        * col("buyers")
        / (col("buyers") + num_clusters)
    )
    feature_index = pmod(xxhash64("goods_id"), lit(_NUM_FEATURES))
    vectors = materialize(
        lookup_join(user_items, items, ["goods_id"])
        .groupBy("employee_cd", feature_index.alias("slot"))
        .agg(F.max(weight).alias("weight"))
        .groupBy("employee_cd")
        .agg(sparse_vector_agg(_NUM_FEATURES, "slot", "weight").alias("features"))
        .sortWithinPartitions("employee_cd")
    )
    model = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        maxIter=10,
        seed=0,
        predictionCol="taste",
    ).fit(vectors)
    return model.transform(vectors).select("employee_cd", "taste")


def _rank_items_by_cluster(
    user_items: DataFrame, members: DataFrame, items: DataFrame, num_clusters: int
) -> DataFrame:
    """Rank every item per cluster by its buyer count in that cluster, then by its overall buyer count."""
    clustered = lookup_join(user_items, members, ["employee_cd"], grows=True)
    sort_keys = (
        items.withColumn(
            "taste", explode(sequence(lit(_NO_CLUSTER), lit(num_clusters - 1)))
        )
        .join(
            with_merge_join_hint(clustered.groupBy("taste", "goods_id").count()),
            ["taste", "goods_id"],
            "left",
        )
        .select(
            "taste",
            "goods_id",
            (-null_to_zero("count")).alias("here"),
            (-col("buyers")).alias("overall"),
        )
    )
    ranked = with_running_aggregates(
        sort_keys, ["taste"], ["here", "overall", "goods_id"], rank=running_sum(lit(1))
    )
    return ranked.select("taste", "rank", "goods_id")
