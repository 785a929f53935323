"""Clusters customers by activity and billing error rates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from feeproof.functions.classification import IS_OVERCHARGED, IS_UNDERCHARGED
from feeproof.functions.statistics import DEFAULT_SEED
from feeproof.sources.scratch import checkpoint

FEATURES = {
    "log_operations": "ln(count(*))",
    "log_amount": "avg(log1p(abs(amount)))",
    "undercharge_share": f"avg(int({IS_UNDERCHARGED}))",
    "overcharge_share": f"avg(int({IS_OVERCHARGED}))",
}

# A standard deviation below this is only floating-point noise, which scaling must not amplify.
MIN_SPREAD = 1e-12


def cluster_customers(
    control: DataFrame, num_clusters: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each customer's four features and k-means `cluster`, fitted on the features scaled to unit variance."""
    features_df = control.groupBy("customer_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in FEATURES.items())
    )
    customers_df = checkpoint(features_df.sortWithinPartitions("customer_id"))

    stddevs = (
        customers_df.selectExpr(*(f"stddev_pop({name}) AS {name}" for name in FEATURES))
        .first()
        .asDict()
    )
    scaled_cols = [
        col(name) / stddev
        for name, stddev in stddevs.items()
        if stddev and stddev > MIN_SPREAD
    ]
    if not scaled_cols:
        return customers_df.withColumn("cluster", lit(0))

    vectors_df = customers_df.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=30, tol=0.01, predictionCol="cluster"
    ).fit(vectors_df)
    return model.transform(vectors_df).drop("features")
