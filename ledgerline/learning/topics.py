"""Cluster article embeddings into topics with k-means."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.similarity import with_unit_vector
from ledgerline.sources.scratch import store, store_with_metrics

log = logging.getLogger(__name__)

# Training converges when no centroid moves further than this; the vectors have unit length.
CENTRE_TOLERANCE = 0.005


def cluster_topics(
    vectors: DataFrame, num_topics: int = 8, seed: int = 0, most_passes: int = 1000
) -> DataFrame:
    """Return each article's ``cluster_id``, squared distance to the centroid, and cluster size.

    The vectors must be valid and have the same dimension. They are L2-normalized first. Training
    runs until convergence, and logs a warning if it reaches `most_passes` iterations.
    """
    stored, metrics = store_with_metrics(vectors.select("article_id", "embedding"))
    unit_vectors = with_unit_vector(stored).selectExpr("article_id", "unit AS features")
    if metrics["count"]:
        kmeans = KMeans(
            k=num_topics, seed=seed, maxIter=most_passes, tol=CENTRE_TOLERANCE
        )
        model = kmeans.setPredictionCol("cluster_id").fit(unit_vectors)
        if model.summary.numIter >= most_passes:
            log.warning(
                "the topics may not have settled after %d pass(es)", most_passes
            )
        assignments = model.transform(unit_vectors)
    else:
        assignments = unit_vectors.withColumn("cluster_id", F.lit(0))

    # The model's centroids lag its assignments by one iteration, so recompute the cluster means.
    centroids = store(
        assignments.groupBy("cluster_id").agg(
            vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
            F.count("*").alias("cluster_size"),
        )
    )
    squared_diffs = "zip_with(unit, centre, (a, b) -> (a - b) * (a - b))"
    return (
        assignments.withColumn("unit", vector_to_array(F.col("features")))
        .join(F.broadcast(centroids), "cluster_id")  # At most `num_topics` rows.
        .selectExpr(
            "article_id",
            "cluster_id",
            f"aggregate({squared_diffs}, 0D, (total, gap) -> total + gap) AS squared_distance",
            "cluster_size",
        )
    )
