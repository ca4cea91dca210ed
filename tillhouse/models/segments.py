"""Customer segmentation by purchase frequency, sales channel and offer usage."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
    zeroifnull,
)

from tillhouse.workspace import checkpoint


def segment_customers(sales: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each customer's purchase profile and k-means ``segment``.

    Most customers have few sales, so many profiles are identical. K-means therefore runs on the
    distinct profiles, weighted by customer count, which leaves the objective unchanged.
    """
    customers = checkpoint(
        sales.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("sale_count"),
            (count_if("is_online") / count("*")).alias("online_share"),
            (count("offer") / count("*")).alias("offer_share"),
        )
    )
    features = [log("sale_count"), col("online_share"), col("offer_share")]
    stats = customers.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    standardized = [
        zeroifnull((feature - mean) / stddev) if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
    customer_features = customers.withColumn("features", array(*standardized))
    profiles = checkpoint(customer_features.groupBy("features").count())
    k = min(segments, profiles.count())
    if k < 2:
        return customers.withColumn("segment", lit(0))
    model = KMeans(k=k, weightCol="count", maxIter=50, tol=0.01, seed=seed).fit(
        profiles
    )
    return (
        model.setPredictionCol("segment").transform(customer_features).drop("features")
    )
