"""A Spark ML classifier for string labels, with save and load support.

Its weights are dense, which suits a fixed label set. Use ``term_bayes`` for open-ended label sets.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, get, lit, when

from wardtalk.operators.embeddings import vector_width
from wardtalk.sources.storage import materialize, read_text_file, write_text_file


@dataclass(frozen=True)
class Architecture:
    """A model type, defined by its feature extraction and Spark ML stages."""

    name: str
    featurize: Callable[[DataFrame, DataFrame], DataFrame]
    # Takes the number of labels and the word vector dimension.
    estimator: Callable[[int, int | None], Estimator]
    model_class: type[Model]
    reads_vectors: bool = True


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier. With fewer than two labels, fitting is skipped and ``model`` is None."""

    architecture: Architecture
    labels: list[str]
    model: Model | None
    vector_width: int | None = None

    @classmethod
    def fit(
        cls, architecture: Architecture, examples: DataFrame, word_vectors: DataFrame
    ) -> Self:
        """Fit on examples with a non-null ``label`` column and an optional ``weight`` column."""
        labels = sorted(
            row.label for row in examples.select("label").distinct().collect()
        )
        if len(labels) < 2:
            return cls(architecture, labels, None)
        train_df = architecture.featurize(examples, word_vectors).select(
            "features",
            (array_position(_label_array(labels), col("label")) - 1.0).alias("label"),
            *[column for column in examples.columns if column == "weight"],
        )
        vector_dim = vector_width(word_vectors) if architecture.reads_vectors else None
        estimator = architecture.estimator(len(labels), vector_dim)
        return cls(
            architecture, labels, estimator.fit(materialize(train_df)), vector_dim
        )

    def predict(self, df: DataFrame, word_vectors: DataFrame) -> DataFrame:
        """Add the predicted ``label`` and its probability as ``confidence``.

        Both are null if the classifier has no labels.
        """
        if self.model is None:
            label = get(_label_array(self.labels), 0)
            return df.withColumns(
                {"label": label, "confidence": when(label.isNotNull(), 1.0)}
            )
        if self.vector_width and self.vector_width != vector_width(word_vectors):
            raise ValueError(
                f"The model was fitted on word vectors of {self.vector_width} values."
            )
        predictions = self.model.transform(
            self.architecture.featurize(df, word_vectors)
        )
        return predictions.select(
            *df.columns,
            _label_array(self.labels)[col("prediction").cast("int")].alias("label"),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        if self.model is not None:
            self.model.write().overwrite().save(f"{path}/weights")
        metadata = {
            "architecture": self.architecture.name,
            "labels": self.labels,
            "vector_width": self.vector_width,
        }
        write_text_file(spark, f"{path}/classifier.json", json.dumps(metadata))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, architectures: Iterable[Architecture]
    ) -> Self:
        """Load a saved classifier, which must have one of the given architectures."""
        metadata = json.loads(read_text_file(spark, f"{path}/classifier.json"))
        name = metadata["architecture"]
        labels = metadata["labels"]
        architecture = next((arch for arch in architectures if arch.name == name), None)
        if architecture is None:
            raise ValueError(
                f"The model in {path} is a {name}, which doesn't fit this job."
            )
        model = (
            architecture.model_class.load(f"{path}/weights")
            if len(labels) > 1
            else None
        )
        return cls(architecture, labels, model, metadata.get("vector_width"))


def _label_array(labels: list[str]) -> Column:
    return lit(labels).cast("array<string>")
