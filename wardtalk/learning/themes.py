"""Cluster posts into themes using k-means on their mean word vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    lit,
    struct,
    transform,
    zip_with,
)

from wardtalk.operators.embeddings import encode_texts, mean_vector, vector_width
from wardtalk.operators.joins import broadcast_if_small
from wardtalk.operators.posts import is_recent, post_texts
from wardtalk.sources.formats import PARQUET
from wardtalk.sources.storage import materialize, new_shared_path
from wardtalk.sources.tables import Days, read_table

CENTRES_SCHEMA = "theme int, centre array<double>, posts bigint"
NUM_THEMES = 12
MAX_ITERATIONS = 30


def learned_post_themes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    themes: int = NUM_THEMES,
) -> DataFrame:
    """Fit and save centroids; return each post's theme and squared distance to its centroid."""
    path = f"{output_dir or new_shared_path(spark, 'models')}/theme_centres"
    texts = post_texts(read_table(spark, data_dir, "posts"))
    return _fit_themes(materialize(_post_vectors(spark, data_dir, texts)), themes, path)


def assign_themes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    themes: int = NUM_THEMES,
) -> DataFrame:
    """Fit and save themes on all but the last seven days, then assign recent posts to the nearest.

    Recent posts don't affect the centroids, so their distances measure topic drift.
    """
    path = f"{output_dir or new_shared_path(spark, 'models')}/theme_centres"
    posts = read_table(spark, data_dir, "posts")
    vectors = materialize(
        _post_vectors(spark, data_dir, post_texts(posts, is_recent(posts)))
    )
    train_assignments = _fit_themes(vectors.filter(~col("is_recent")), themes, path)
    return train_assignments.unionByName(
        _assign_nearest_themes(vectors.filter("is_recent"), path)
    )


def assign_stored_themes(
    spark: SparkSession, data_dir: str, centres_path: str, days: Days = None
) -> DataFrame:
    """Assign each post to the theme of the nearest saved centroid, without refitting."""
    texts = post_texts(read_table(spark, data_dir, "posts", days))
    return _assign_nearest_themes(_post_vectors(spark, data_dir, texts), centres_path)


def _fit_themes(vectors: DataFrame, themes: int, path: str) -> DataFrame:
    """Fit and save centroids, and replace ``embedding`` with ``theme`` and ``distance``."""
    passthrough_cols = vectors.drop("embedding").columns
    if vectors.isEmpty():
        clustered = vectors.withColumn("theme", lit(0))
    else:
        vectors = vectors.withColumn("features", array_to_vector(col("embedding")))
        # The block solver fails if there are fewer distinct vectors than themes.
        kmeans = KMeans(
            k=themes,
            maxIter=MAX_ITERATIONS,
            solver="row",
            seed=0,
            predictionCol="theme",
        )
        clustered = kmeans.fit(vectors).transform(vectors)
    # The fitted centroids lag one iteration behind the final assignment, so recompute the means.
    centroid = mean_vector("embedding", vector_width(vectors)).alias("centre")
    PARQUET.writer(
        clustered.groupBy("theme").agg(centroid, count("*").alias("posts"))
    ).save(path)
    centroids = broadcast_if_small(
        PARQUET.read(vectors.sparkSession, path, CENTRES_SCHEMA)
    )
    distance = _squared_distance(col("embedding"), col("centre")).alias("distance")
    return clustered.join(centroids, "theme").select(
        *passthrough_cols, "theme", distance
    )


def _assign_nearest_themes(vectors: DataFrame, path: str) -> DataFrame:
    """Replace ``embedding`` with ``theme`` and ``distance``; null if no centroids are saved."""
    saved_centroids = vectors.sparkSession.read.schema(CENTRES_SCHEMA).parquet(path)
    centroids = saved_centroids.agg(collect_list(struct("theme", "centre"))).scalar()

    def distance_and_theme(centroid: Column) -> Column:
        distance = _squared_distance(col("embedding"), centroid["centre"])
        return struct(distance.alias("distance"), centroid["theme"].alias("theme"))

    return (
        vectors.withColumn("centres", centroids)
        .withColumn("nearest", array_min(transform("centres", distance_and_theme)))
        .select(*vectors.drop("embedding").columns, "nearest.theme", "nearest.distance")
    )


def _post_vectors(spark: SparkSession, data_dir: str, texts: DataFrame) -> DataFrame:
    vectors = encode_texts(texts, read_table(spark, data_dir, "word_vectors"))
    return vectors.filter(col("known_tokens") > 0).drop("tokens", "known_tokens")


def _squared_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
