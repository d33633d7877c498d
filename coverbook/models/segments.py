"""Customer segmentation by payment behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from coverbook.models.fitting import WEIGHT_COLUMN, deduplicate_with_weights
from coverbook.plans.views import get_settled_payments
from coverbook.runtime import materialize

# Clustering features, before standardisation.
_FEATURE_EXPRS = (
    "late_share",
    "log1p(payments)",
    "log1p(mean_days_late)",
    "log1p(mean_amount)",
)


def build_payment_features(transactions: DataFrame) -> DataFrame:
    """Aggregate payment count, lateness and mean amount for each paying customer."""
    return (
        get_settled_payments(transactions)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS payments"),
            expr("count_if(days_late > 0) / count(*) AS late_share"),
            expr("sum(days_late) / count(*) AS mean_days_late"),
            expr(
                "double(zeroifnull(sum(abs(transaction_amt)))) / count(*) AS mean_amount"
            ),
        )
    )


def assign_clusters(features_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a k-means ``cluster_no`` to the output of `build_payment_features`.

    Centroids are fitted on features quantised to a grid of 0.1 standard deviations, with each point
    weighted by its customer count. Customers are then assigned using their unrounded features.
    """
    features_df = materialize(features_df)
    moments = [
        f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURE_EXPRS
    ]
    count, *moments = features_df.selectExpr("count(*)", *moments).first()
    if count == 0:
        return features_df.withColumn("cluster_no", lit(0))

    scaled_cols = [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURE_EXPRS, moments, strict=True)
    ]
    grid = deduplicate_with_weights(
        features_df.select(
            array(*[F.round(col, 1) for col in scaled_cols]).alias("point")
        )
    )
    kmeans = KMeans(
        k=k, seed=seed, tol=0.01, weightCol=WEIGHT_COLUMN, predictionCol="cluster_no"
    )
    model = kmeans.fit(grid.withColumn("features", array_to_vector("point")))
    assembled_df = features_df.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    return model.transform(assembled_df).drop("features")
