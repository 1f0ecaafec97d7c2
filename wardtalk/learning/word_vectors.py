"""Word vectors trained on the posts with Hellinger PCA (Lebret and Collobert, 2014).

Each word is represented by its context co-occurrence distribution, and PCA is applied to the square
roots of those probabilities. The text is scanned once and all counting is a distributed
aggregation. The only matrix held on one machine is contexts by contexts, for any vocabulary size.
"""

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    map_from_entries,
    pmod,
    posexplode_outer,
    sequence,
    sqrt,
    struct,
    transform,
)

from wardtalk.functions.text import WORD, extract_lowercase_matches
from wardtalk.operators.chunks import get_drug_terms
from wardtalk.operators.joins import broadcast_if_small, lookup_join
from wardtalk.operators.posts import post_texts
from wardtalk.sources.formats import PARQUET
from wardtalk.sources.storage import materialize, new_shared_path
from wardtalk.sources.tables import read_table, table_path

DIMENSIONS = 16
# A context is a neighbouring word together with its offset, hashed into a fixed number of buckets.
CONTEXT_OFFSETS = (-2, -1, 1, 2)
CONTEXT_BUCKETS = 256
# Additive smoothing, so that no profile contains a zero.
SMOOTHING = 1e-4


def fit_word_vectors(
    texts: DataFrame, min_occurrences: int, dimensions: int
) -> DataFrame:
    """Return ``word``, ``occurrences`` and ``embedding`` for words meeting ``min_occurrences``."""
    profiles = materialize(_context_profiles(texts, min_occurrences))
    if profiles.limit(2).count() < 2:
        # PCA needs at least two words to estimate variance.
        reduced = profiles.withColumn("embedding", F.slice("profile", 1, dimensions))
    else:
        profiles = profiles.withColumn("profile", array_to_vector(col("profile")))
        pca_model = PCA(k=dimensions, inputCol="profile", outputCol="reduced").fit(
            profiles
        )
        embedding = vector_to_array(col("reduced"), "float32")
        reduced = pca_model.transform(profiles).withColumn("embedding", embedding)
    return reduced.select("word", "occurrences", "embedding")


def _context_profiles(texts: DataFrame, min_occurrences: int) -> DataFrame:
    neighbour = get("words", col("position") + col("offset"))
    bucket = pmod(F.hash("offset", neighbour), lit(CONTEXT_BUCKETS))
    counts = (
        texts.select(extract_lowercase_matches("text", WORD).alias("words"))
        .select("words", posexplode_outer("words").alias("position", "word"))
        .filter(col("word").isNotNull())
        .withColumn("offset", explode(lit(list(CONTEXT_OFFSETS))))
        .groupBy("word", bucket.alias("bucket"))
        .count()
    )
    profile = transform(
        sequence(lit(0), lit(CONTEXT_BUCKETS - 1)),
        lambda bucket: sqrt(
            (coalesce(col("counts")[bucket], lit(0)) + SMOOTHING) / col("contexts")
        ),
    )
    return (
        counts.groupBy("word")
        .agg(
            map_from_entries(collect_list(struct("bucket", "count"))).alias("counts"),
            F.sum("count").alias("contexts"),
        )
        .withColumn(
            "occurrences", (col("contexts") / len(CONTEXT_OFFSETS)).cast("long")
        )
        .filter(col("occurrences") >= min_occurrences)
        .select("word", "occurrences", profile.cast("array<float>").alias("profile"))
    )


def learned_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_occurrences: int = 5,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Train vectors on the archive and write them as a table that can replace ``word_vectors``.

    The result flags drugs from the lexicon as a sanity check: their vectors should be similar.
    """
    path = table_path(
        output_dir or new_shared_path(spark, "word-vectors"), "word_vectors"
    )
    texts = post_texts(read_table(spark, data_dir, "posts"))
    vectors = fit_word_vectors(texts, min_occurrences, dimensions)
    PARQUET.writer(vectors).save(path)

    drugs = get_drug_terms(read_table(spark, data_dir, "entity_lexicon"))
    drugs = broadcast_if_small(drugs.select(col("term").alias("word"), "entity"))
    return lookup_join(
        PARQUET.read(spark, path, vectors.schema.toDDL()), drugs, "word"
    ).select(
        "word", "occurrences", col("entity").isNotNull().alias("is_drug"), "embedding"
    )
