"""Cluster ads into performance segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, log

from adloom.functions.numbers import safe_ratio, sum_columns
from adloom.runtime import stage_dataframe

_FEATURES = ("spend", "ctr", "cpm")


def segment_ads(facts: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each ad's spend, CTR and CPM, with a k-means ``segment`` based on those features.

    All three span orders of magnitude, so they are log-transformed and standardized before
    clustering. Segments are numbered in ascending order of spend.
    """
    totals = (
        facts.filter("ad_id IS NOT NULL")
        .groupBy("client_id", "ad_id")
        .agg(*sum_columns("spend", "impressions", "clicks"))
        .filter("spend > 0 AND impressions > 0 AND clicks > 0")
        .withColumn("ctr", safe_ratio("clicks", "impressions", 100))
        .withColumn("cpm", safe_ratio("spend", "impressions", 1000))
    )
    ads = stage_dataframe(totals.select("client_id", "ad_id", *_FEATURES), "ad_totals")
    if ads.isEmpty():
        return ads.withColumn("segment", lit(0))
    log_columns = {f"log_{name}": log(name) for name in _FEATURES}
    assembler = VectorAssembler(inputCols=list(log_columns), outputCol="logs")
    features = assembler.transform(ads.withColumns(log_columns))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    features = scaler.fit(features).transform(features)
    model = KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.005).fit(features)
    centroid_spends = [center[0] for center in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(features).select(
        *ads.columns, segment.cast("int").alias("segment")
    )
