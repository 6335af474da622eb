"""Segment agents as a basis for limit tiers."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.session import materialize, run_concurrently

_KMEANS_RUNS = 3


def client_segments(
    spark: SparkSession, source: Source, *, segments: int = 4
) -> DataFrame:
    """Cluster agents by deposit frequency, mean amount and failure rate.

    K-means runs with several seeds on the standardised features, and the model with the lowest
    training cost is used. Segments are numbered from the least to the most active.
    """
    books = Books.open(spark, source)
    clients = materialize(
        books.table("request_log")
        .filter(F.isnotnull("client_id") & (F.col("amount") > 0))
        .groupBy("client_id")
        .agg(
            F.count("*").alias("request_count"),
            F.avg(F.col("amount").cast("decimal(28,12)"))
            .cast("double")
            .alias("mean_amount"),
            (F.count_if(books.profile.failed) / F.count("*")).alias("failure_share"),
        )
    )
    features = _standardise_features(
        clients, [F.log("request_count"), F.log("mean_amount"), F.col("failure_share")]
    )
    if not features:
        return clients.withColumn("segment", F.lit(0))
    features_df = clients.withColumn("features", array_to_vector(F.array(*features)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, initSteps=3, maxIter=50, tol=0.02).fit(
            features_df
        )

    models = run_concurrently(
        spark, [partial(fit, seed) for seed in range(_KMEANS_RUNS)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = [tuple(centre) for centre in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centres).index(centre) for centre in centres])
    return best_model.transform(features_df).select(
        *clients.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping any that are constant."""
    stats = df.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    return [
        (x - mean) / stddev
        for x, (mean, stddev, varies) in zip(features, stats)
        if varies
    ]
