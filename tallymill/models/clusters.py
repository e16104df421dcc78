"""Customer segmentation by clustering on recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.customers import recency_frequency_spend

_RFM_COLUMNS = ("recency_days", "num_orders", "total_spent")


def cluster_customers(sales: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Assign each customer with positive spend to one of ``k`` segments using k-means.

    The RFM features are heavily skewed, so they are log-transformed and standardised before
    clustering. Segments are numbered from 0 in ascending order of spend.
    """
    customers = recency_frequency_spend(sales).where(F.col("total_spent") > 0)
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))

    features = customers.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, _RFM_COLUMNS)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    model = Pipeline(
        stages=[scaler, KMeans(k=k, seed=seed, maxIter=100, tol=2e-3)]
    ).fit(features)
    centroids = model.stages[-1].clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features).select(
        *customers.columns, segment.cast("int").alias("segment")
    )
