"""Dish recommendations based on popularity among similar diners.

Diners are clustered by the dishes they have ordered, and dishes are ranked within each cluster.
There is no pairwise comparison of diners or dishes, so cost scales only with the number of orders.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    struct,
)

from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.plans.ordered import row_position, with_window_measures
from stayledger.plans.ranking import top_n_per_key

NUM_CLUSTERS = 16

# The feature space scales with the menu, so about one in this many dishes has a hash collision.
FEATURES_PER_DISH = 32

# Identifies the global ranking, the fallback for diners who have tried all their cluster's dishes.
GLOBAL_CLUSTER_ID = -1


def menu_recommendations(dishes_ordered: DataFrame, top_n: int) -> DataFrame:
    """Recommend to each ``partner_id`` the ``top_n`` dishes that only other diners have ordered."""
    diner_dishes = checkpointed(dishes_ordered.select("partner_id", "dish").distinct())
    if diner_dishes.isEmpty():
        return diner_dishes.select("partner_id", lit(0).alias("place"), "dish")
    diners = _cluster_diners(diner_dishes).withColumn(
        "taste", explode(array("taste", lit(GLOBAL_CLUSTER_ID)))
    )
    popularity = (
        diner_dishes.join(diners, "partner_id")
        .groupBy("taste", "dish")
        .agg((-count("*")).alias("fewer_diners"))
    )
    rankings = with_window_measures(
        checkpointed(popularity),
        ["taste"],
        ["fewer_diners", "dish"],
        rank=row_position(),
    )
    # The first (dishes already ordered + top_n) ranks always provide enough candidates.
    candidate_ranks = sequence(lit(1).cast("long"), col("dishes") + top_n)
    preference = struct(
        (col("taste") == GLOBAL_CLUSTER_ID).alias("is_fallback"), "rank"
    )
    candidates = (
        diners.withColumn("rank", explode(candidate_ranks))
        .transform(lookup, rankings, ["taste", "rank"], "inner")
        .groupBy("partner_id", "dish")
        .agg(F.min(preference).alias("preference"))
        .join(diner_dishes, ["partner_id", "dish"], "left_anti")
    )
    recommendations = top_n_per_key(candidates, ["partner_id"], ["preference"], top_n)
    return recommendations.select("partner_id", "place", "dish")


def _cluster_diners(diner_dishes: DataFrame) -> DataFrame:
    """Return each diner's cluster id (``taste``) and distinct dish count (``dishes``)."""
    diners = checkpointed(
        diner_dishes.groupBy("partner_id").agg(
            count("*").alias("dishes"), collect_list("dish").alias("tried")
        )
    )
    num_features = FEATURES_PER_DISH * diner_dishes.select("dish").distinct().count()
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="tried", outputCol="features"
    )
    vectors = hashing_tf.transform(diners)
    model = KMeans(
        k=NUM_CLUSTERS, distanceMeasure="cosine", seed=1, maxIter=10, tol=0.001
    ).fit(vectors)
    return model.transform(vectors).select(
        "partner_id", "dishes", col("prediction").alias("taste")
    )
