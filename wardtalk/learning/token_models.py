"""Token classification architectures and their context feature extractors."""

from collections.abc import Sequence

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, concat, concat_ws, lead, lit, right

from wardtalk.learning.classifier import Architecture
from wardtalk.operators.embeddings import (
    attach_vectors,
    coalesce_to_zero_vector,
    vector_width,
)
from wardtalk.operators.tokens import located_text_tokens

HASHED_FEATURES = 2**13
HIDDEN_UNITS = 32
# Shape features: whether a token starts with an uppercase letter, any letter, or a number.
SHAPE_PATTERNS = (r"\A\p{Lu}", r"\A\p{L}", r"\A\p{N}")
_NEIGHBOUR_OFFSETS = {"previous": -1, "next": 1}
# The only token columns that a tagger uses as input.
CONTEXT_COLUMNS = ("token", "word", *_NEIGHBOUR_OFFSETS)


def tokenize_with_context(texts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Tokenise with ``located_text_tokens`` and add each token's ``previous`` and ``next`` word."""
    window = Window.partitionBy(*key).orderBy("token_no")
    context = {
        name: lead("word", offset, "").over(window)
        for name, offset in _NEIGHBOUR_OFFSETS.items()
    }
    return located_text_tokens(texts).withColumns(context)


def _shape_features(token_col: str) -> Column:
    return array(
        *[col(token_col).rlike(pattern).cast("float") for pattern in SHAPE_PATTERNS]
    )


def _hashed_context(tokens: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Combine hashed context words, suffixes and bigrams with the token's embedding and shape."""
    templates = {
        "word": ["word"],
        "ending": [right("word", lit(3))],
        "previous": ["previous"],
        "next": ["next"],
        "previous_ending": [right("previous", lit(3))],
        "next_ending": [right("next", lit(3))],
        "with_previous": ["previous", "word"],
        "with_next": ["word", "next"],
    }
    terms = array(
        *[concat_ws(" ", lit(name), *parts) for name, parts in templates.items()]
    )
    width = vector_width(word_vectors)
    dense = array_to_vector(
        concat(coalesce_to_zero_vector("embedding", width), _shape_features("token"))
    )
    df = attach_vectors(tokens, word_vectors).withColumns(
        {"terms": terms, "dense": dense}
    )
    for stage in (
        HashingTF(numFeatures=HASHED_FEATURES, inputCol="terms", outputCol="hashed"),
        VectorSizeHint(
            inputCol="dense",
            size=width + len(SHAPE_PATTERNS),
            handleInvalid="optimistic",
        ),
        VectorAssembler(inputCols=["hashed", "dense"], outputCol="features"),
    ):
        df = stage.transform(df)
    return df


def _context_vectors(tokens: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Concatenate the shape features and embeddings of the token and its two neighbours."""
    width = vector_width(word_vectors)
    parts = [_shape_features(column) for column in ("token", *_NEIGHBOUR_OFFSETS)]
    for column in ("word", *_NEIGHBOUR_OFFSETS):
        tokens = attach_vectors(
            tokens, word_vectors, word=column, embedding=f"{column}_embedding"
        )
        parts.append(coalesce_to_zero_vector(f"{column}_embedding", width))
    return tokens.withColumn("features", array_to_vector(concat(*parts)))


TOKEN_REGRESSION = Architecture(
    "token_regression",
    _hashed_context,
    lambda *_: LogisticRegression(
        maxIter=30, regParam=3e-5, standardization=False, weightCol="weight"
    ),
    LogisticRegressionModel,
)
TOKEN_NETWORK = Architecture(
    "token_network",
    _context_vectors,
    lambda num_tags, width: MultilayerPerceptronClassifier(
        layers=[3 * (width + len(SHAPE_PATTERNS)), HIDDEN_UNITS, num_tags],
        maxIter=80,
        seed=0,
    ),
    MultilayerPerceptronClassificationModel,
)
TOKEN_ARCHITECTURES = (TOKEN_REGRESSION, TOKEN_NETWORK)
