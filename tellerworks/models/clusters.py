"""K-means clustering of customers on the same metrics as the rule-based segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.plans.reuse import checkpoint, map_concurrently

NUM_CLUSTERS = 5
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)

FEATURES = {
    "wealth": "log1p(total_assets)",
    "income": "log1p(greatest(avg_monthly_income, 0))",
    "traffic": "log1p(total_txns)",
    "thrift": "double(least(greatest(savings_rate_pct, -100), 100))",
}


def _standardize_features(features_df: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    moments = features_df.selectExpr(
        *(
            f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
            for name in FEATURES
        )
    ).first()
    scaled_columns = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
    }
    return features_df.withColumns(scaled_columns)


def customer_clusters(segments: DataFrame, n_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each segmented customer's `cluster_id` and `distance` from the cluster centroid."""
    features_df = checkpoint(
        segments.selectExpr(
            "customer_id",
            "segment",
            *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
        )
    )
    n_clusters = features_df.select(*FEATURES).distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return features_df.selectExpr(
            "customer_id", "segment", "0 AS cluster_id", "0D AS distance"
        )

    scaled_df = _standardize_features(features_df).withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    estimator = KMeans(k=n_clusters, maxIter=20, tol=0.02, predictionCol="cluster_id")
    models = map_concurrently(
        scaled_df.sparkSession,
        lambda seed: estimator.fit(scaled_df, {estimator.seed: seed}),
        SEEDS,
    )
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        scaled_df
    )

    centroids = assignments.groupBy("cluster_id").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in FEATURES)
    )
    squared_distance_sql = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in FEATURES
    )
    return assignments.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "customer_id",
        "segment",
        "cluster_id",
        f"sqrt({squared_distance_sql}) AS distance",
    )
