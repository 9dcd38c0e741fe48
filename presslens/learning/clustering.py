"""Cluster publishers by their distribution of articles across news sections."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.defaults import SEED
from presslens.operators.articles import filter_not_null
from presslens.operators.grouping import count_by
from presslens.operators.joins import lookup
from presslens.sources.workspace import materialize


def cluster_publishers(
    articles: DataFrame,
    k: int = 6,
    min_articles: int = 10,
    restarts: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Cluster publishers by section shares with k-means, keeping the lowest-cost restart.

    ``distance`` is the Euclidean distance from a publisher's vector to its cluster centroid.
    """
    shares = materialize(_compute_section_shares(articles, min_articles), "shares")
    if shares.isEmpty():
        assignments = shares.select("publisher", F.lit(0).alias("cluster"))
    else:
        vectors = materialize(_build_feature_vectors(shares), "profiles")
        kmeans = KMeans(k=k, predictionCol="cluster", maxIter=50, tol=1e-3)
        models = [
            kmeans.setSeed(seed + restart).fit(vectors) for restart in range(restarts)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = materialize(
            best_model.transform(vectors).drop("features"), "clusters"
        )

    members = shares.join(assignments, "publisher")
    share = F.col("share")
    centroid = F.col("centre")
    share_sums = members.groupBy("cluster", "category").agg(F.sum(share).alias("share"))
    centroids = lookup(share_sums, count_by(assignments, "cluster"), "cluster")
    centroids = centroids.select(
        "cluster", "category", (share / F.col("n")).alias("centre")
    )
    centroids = materialize(centroids, "centres")
    squared_norms = centroids.groupBy("cluster").agg(F.sum(centroid**2).alias("square"))
    # Sections missing for a publisher contribute the remainder of the centroid's squared norm.
    missing_sq_distance = F.greatest(F.max("square") - F.sum(centroid**2), F.lit(0.0))
    return (
        lookup(
            lookup(members, centroids, "cluster", "category"), squared_norms, "cluster"
        )
        .groupBy("publisher", "n_articles", "cluster")
        .agg(
            F.sqrt(F.sum((share - centroid) ** 2) + missing_sq_distance).alias(
                "distance"
            )
        )
    )


def _compute_section_shares(articles: DataFrame, min_articles: int) -> DataFrame:
    """Compute the article ``share`` per section for publishers with at least ``min_articles``."""
    counts = count_by(
        filter_not_null(articles, "publisher", "category"), "publisher", "category"
    )
    totals = counts.withColumn(
        "n_articles", F.sum("n").over(Window.partitionBy("publisher"))
    )
    share = (F.col("n") / F.col("n_articles")).alias("share")
    eligible = totals.filter(F.col("n_articles") >= min_articles)
    return eligible.select("publisher", "n_articles", "category", share)


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Build sparse ``features`` vectors, so each row stores only its publisher's sections."""
    indexer = StringIndexer(
        inputCol="category", outputCol="at", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(shares)
    n_sections = len(indexer_model.labels)
    to_vector = F.udf(lambda entries: SparseVector(n_sections, entries), VectorUDT())
    entries = F.collect_list(F.struct(F.col("at").cast("int"), "share"))
    profiles = (
        indexer_model.transform(shares)
        .groupBy("publisher")
        .agg(entries.alias("entries"))
    )
    features = profiles.select("publisher", to_vector("entries").alias("features"))
    return features.sortWithinPartitions("publisher")
