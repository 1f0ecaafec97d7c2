"""Text classification architectures and their feature extractors."""

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    size,
    sqrt,
    transform,
    zip_with,
)

from wardtalk.functions.text import TOKEN, extract_matches
from wardtalk.learning.classifier import Architecture
from wardtalk.operators.embeddings import (
    encode_texts,
    coalesce_to_zero_vector,
    vector_width,
)

HASHED_FEATURES = 2**15
HIDDEN_UNITS = 16


def _hashed_terms(texts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Hash unigrams and bigrams into binary features. Bigrams let the model learn negation."""
    next_terms = F.slice("terms", 2, size("terms"))
    bigrams = zip_with(
        "terms", next_terms, lambda left, right: concat_ws(" ", left, right)
    )
    texts = texts.withColumn("terms", extract_matches(lower("text"), TOKEN))
    texts = texts.withColumn("terms", concat("terms", bigrams))
    hashing_tf = HashingTF(numFeatures=HASHED_FEATURES, binary=True)
    return hashing_tf.setParams(inputCol="terms", outputCol="features").transform(texts)


def _pooled_vectors(texts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Build features by mean, max and min pooling of each text's word vectors.

    Max and min pooling preserve the signal of a single strong word in a long text. The mean is
    scaled by the square root of the known token count so that it doesn't shrink with length.
    """
    width = vector_width(word_vectors)
    values = [col("embedding")[dim] for dim in range(width)]
    extremes = [
        coalesce(pool(value), lit(0.0)) for pool in (F.max, F.min) for value in values
    ]
    texts = texts.withColumn("kept_text", col("text"))
    encoded = encode_texts(texts, word_vectors, array(*extremes).alias("extremes"))
    scaled_mean = transform(
        coalesce_to_zero_vector("embedding", width),
        lambda value: value * sqrt("known_tokens"),
    )
    features = array_to_vector(concat(scaled_mean, "extremes"))
    return encoded.withColumns({"text": col("kept_text"), "features": features})


TERM_REGRESSION = Architecture(
    "term_regression",
    _hashed_terms,
    lambda *_: LogisticRegression(maxIter=25, regParam=3e-4, standardization=False),
    LogisticRegressionModel,
    reads_vectors=False,
)
TEXT_NETWORK = Architecture(
    "text_network",
    _pooled_vectors,
    lambda num_labels, width: MultilayerPerceptronClassifier(
        layers=[3 * width, HIDDEN_UNITS, num_labels], maxIter=60, seed=0
    ),
    MultilayerPerceptronClassificationModel,
)
TEXT_ARCHITECTURES = (TERM_REGRESSION, TEXT_NETWORK)
