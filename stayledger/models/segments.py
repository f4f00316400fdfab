"""Guest segmentation by stay frequency, length of stay and booking lead time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from stayledger.functions.columns import null_safe_not_equal
from stayledger.functions.dates import days_between
from stayledger.plans.lineage import checkpointed

GUEST_FEATURES = ("stays", "mean_days", "mean_lead")

# A standard deviation below this is floating-point noise in a constant feature.
MIN_SPREAD = 1e-9


def guest_stay_features(folios: DataFrame) -> DataFrame:
    """Compute each guest's stay count, mean length of stay and mean lead time (both in days)."""
    lead_days = greatest(days_between("date_order", "checkin_date"), lit(0.0))
    return (
        folios.where(
            null_safe_not_equal("state", "cancel") & col("partner_id").isNotNull()
        )
        .where(col("checkin_date") < col("checkout_date"))
        .groupBy("partner_id")
        .agg(
            count("*").alias("stays"),
            avg(days_between("checkin_date", "checkout_date")).alias("mean_days"),
            avg(lead_days).alias("mean_lead"),
        )
    )


def guest_segments(folios: DataFrame, num_segments: int) -> DataFrame:
    """Return each guest's features and ``segment``, using k-means on standardised log features.

    Segments are numbered in ascending order of stay frequency.
    """
    guests = checkpointed(guest_stay_features(folios))
    log_features = [log1p(feature) for feature in GUEST_FEATURES]
    guest_count, *feature_stats = guests.agg(
        count("*"), *(array(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    if guest_count == 0:
        return guests.withColumn("segment", lit(0))
    scaled_features = [
        (value - mean) / stddev if stddev > MIN_SPREAD else lit(0.0)
        for value, (mean, stddev) in zip(log_features, feature_stats)
    ]
    vectors = guests.withColumn("features", array_to_vector(array(*scaled_features)))
    model = KMeans(k=num_segments, seed=1, maxIter=50, tol=0.01).fit(vectors)
    frequencies = [centroid[0] for centroid in model.clusterCenters()]
    cluster_order = lit(sorted(range(len(frequencies)), key=frequencies.__getitem__))
    segment = array_position(cluster_order, col("prediction")) - 1
    return model.transform(vectors).select(
        *guests.columns, segment.cast("int").alias("segment")
    )
