"""Entity taggers trained on manually annotated spans, one per model name.

A tagger uses each token's context to classify it as ``B-<entity>``, ``I-<entity>`` or ``O``. The
BIO tags are then merged into chunks. Each tagger is saved in its own subdirectory of ``model_dir``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lag,
    lit,
    mode,
    sort_array,
    struct,
    substr,
    when,
)

from wardtalk.functions.evaluation import once
from wardtalk.functions.text import trim_white_space
from wardtalk.learning.classifier import Architecture, Classifier
from wardtalk.learning.reporting import report_scores
from wardtalk.learning.token_models import (
    CONTEXT_COLUMNS,
    TOKEN_ARCHITECTURES,
    TOKEN_NETWORK,
    TOKEN_REGRESSION,
    tokenize_with_context,
)
from wardtalk.operators.annotations import (
    ANNOTATION_KEY,
    annotation_texts,
    filter_annotated,
    gold_spans,
    score_spans,
)
from wardtalk.operators.chunks import get_model_names
from wardtalk.operators.joins import lookup_join, union_all
from wardtalk.session import run_concurrently
from wardtalk.sources.partitions import (
    TASK_NO,
    estimate_exploded_bytes,
    partition_path,
    repartition_by_day,
    estimate_task_count,
)
from wardtalk.sources.storage import materialize, new_shared_path
from wardtalk.sources.tables import read_table

OUTSIDE = "O"


def train_taggers(
    spark: SparkSession, data_dir: str, model_dir: str, neural: bool = False
) -> DataFrame:
    """Fit and save each model's tagger on the ``train`` fold; return F1 on the ``test`` fold.

    Uses logistic regression by default, or a neural network over word vectors if ``neural`` is set.
    """
    _fit_taggers(
        spark, data_dir, model_dir, TOKEN_NETWORK if neural else TOKEN_REGRESSION
    )
    return _report_f1(
        spark, data_dir, _tag_test_fold(spark, data_dir, model_dir), model_dir
    )


def learned_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the taggers, then return their predicted spans for the test fold."""
    model_dir = f"{output_dir or new_shared_path(spark, 'models')}/taggers"
    _fit_taggers(spark, data_dir, model_dir, TOKEN_REGRESSION)
    spans = materialize(_tag_test_fold(spark, data_dir, model_dir))
    _report_f1(spark, data_dir, spans, model_dir)
    return spans


def predict_chunks(
    texts: DataFrame,
    key: Sequence[str],
    model_dir: str,
    models: Sequence[str],
    word_vectors: DataFrame,
) -> DataFrame:
    """Run saved taggers and return chunks with ``model_name``, ``ner_label`` and character offsets.

    If ``texts`` has a ``model_name`` column, each row is tagged only by that model. ``text`` is
    dropped and the other columns are passed through. Inference is far more expensive than a join,
    so each model runs once per distinct context and the tags are joined back to the tokens.

    Chunks are materialized so that reusing the result doesn't reshuffle the tokens, and are
    aggregated to one row per text before being joined back. The output is range-partitioned by
    ``key``, and therefore by day if the leading key column is a date. If ``key`` includes the
    ``TASK_NO`` column from ``repartition_by_text_size``, that is used as the partition ID instead.
    """
    spark = texts.sparkSession
    model_cols = [column for column in texts.columns if column == "model_name"]
    tokens = materialize(
        tokenize_with_context(texts.select(*key, *model_cols, "text"), key)
    )
    contexts = materialize(tokens.select(*model_cols, *CONTEXT_COLUMNS).distinct())

    def predict_tags(model_name: str) -> DataFrame:
        tagger = Classifier.load(
            spark, _folder(model_dir, model_name), TOKEN_ARCHITECTURES
        )
        input_df = (
            contexts.filter(col("model_name") == model_name) if model_cols else contexts
        )
        tags = tagger.predict(input_df, word_vectors).select(
            *CONTEXT_COLUMNS, once("label").alias("label")
        )
        return tags.filter(col("label") != OUTSIDE).withColumn(
            "model_name", lit(model_name)
        )

    empty_df = contexts.limit(0).withColumns(
        {"label": lit(OUTSIDE), "model_name": lit("")}
    )
    tag_dfs = run_concurrently(
        spark, *[partial(predict_tags, model) for model in models]
    )
    entity_tokens = lookup_join(
        tokens, materialize(union_all([empty_df, *tag_dfs])), contexts.columns, "inner"
    )
    chunks = merge_bio_tags(entity_tokens.repartition(*key), key)
    chunk_list = collect_list(struct(*chunks.drop(*key).columns)).alias("chunks")
    chunks_by_text = materialize(chunks.groupBy(*key).agg(chunk_list))

    passthrough_df = texts.drop("model_name", "text")
    num_tasks = estimate_task_count(texts, estimate_exploded_bytes("text"))
    joined_df = chunks_by_text.hint("merge").join(passthrough_df, list(key))
    if TASK_NO in key:
        joined_df = joined_df.repartitionById(
            num_tasks or spark.sparkContext.defaultParallelism, TASK_NO
        )
    else:
        joined_df = repartition_by_day(joined_df, *key, tasks=num_tasks)
    return joined_df.select(*key, inline("chunks"), *passthrough_df.drop(*key).columns)


def merge_bio_tags(tagged_tokens: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge BIO tags into chunks. An ``I-`` tag that doesn't continue an entity acts as ``B-``."""
    group_cols = [*key, "model_name", "ner_label"]
    window = Window.partitionBy(*group_cols).orderBy("token_no")
    is_consecutive = lag("token_no").over(window).eqNullSafe(col("token_no") - 1)
    sorted_tokens = sort_array(collect_list(struct("token_no", "spaced")))["spaced"]
    return (
        tagged_tokens.filter(col("label") != OUTSIDE)
        .withColumn("ner_label", substr("label", lit(3)))
        .withColumn("opens", col("label").startswith("B-") | ~is_consecutive)
        .withColumn("span_no", count_if("opens").over(window))
        .groupBy(*group_cols, "span_no")
        .agg(
            F.min("first_char").alias("first_char"),
            F.max("last_char").alias("last_char"),
            trim_white_space(array_join(sorted_tokens, "")).alias("chunk"),
        )
        .drop("span_no")
    )


def _gold_tags(annotations: DataFrame) -> DataFrame:
    """Tokenize annotated texts and add each token's gold BIO tag as ``label``.

    Spans and tokens are unioned and ordered by offset to match each token to the latest span
    starting at or before it (an as-of join).
    """
    tokens = tokenize_with_context(annotation_texts(annotations), ANNOTATION_KEY)
    span = struct("first_char", "last_char", "ner_label").alias("span")
    spans = gold_spans(annotations).select(*ANNOTATION_KEY, "first_char", span)
    running_window = Window.partitionBy(*ANNOTATION_KEY).orderBy("first_char")
    prefix = when(col("first_char") == col("span.first_char"), "B-").otherwise("I-")
    tag = when(
        col("last_char") <= col("span.last_char"), concat(prefix, "span.ner_label")
    )
    return (
        tokens.unionByName(spans, allowMissingColumns=True)
        .withColumn("span", F.max("span").over(running_window))
        .filter(col("token").isNotNull())
        .withColumn("label", coalesce(tag, lit(OUTSIDE)))
        .drop("span")
    )


def _fit_taggers(
    spark: SparkSession, data_dir: str, model_dir: str, architecture: Architecture
) -> None:
    annotations = read_table(spark, data_dir, "annotated_posts")
    word_vectors = read_table(spark, data_dir, "word_vectors")
    # Aggregate tokens with the same context into one weighted example. Using the most frequent tag
    # also reduces label noise from missed or mislabelled spans.
    examples = materialize(
        _gold_tags(filter_annotated(annotations).filter(col("fold") == "train"))
        .groupBy("model_name", *CONTEXT_COLUMNS)
        .agg(
            mode("label", deterministic=True).alias("label"), count("*").alias("weight")
        )
    )

    def fit(model_name: str) -> None:
        train_df = examples.filter(col("model_name") == model_name)
        Classifier.fit(architecture, train_df, word_vectors).save(
            spark, _folder(model_dir, model_name)
        )

    run_concurrently(
        spark,
        *[partial(fit, model_name) for model_name in get_model_names(annotations)],
    )


def _folder(model_dir: str, model_name: str) -> str:
    """Return a model's directory. Names come from data, so escape them to stop path traversal."""
    return partition_path(model_dir, ["model_name"], (model_name,))


def _read_test_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annotated_posts").filter(col("fold") == "test")


def _tag_test_fold(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    test_df = _read_test_fold(spark, data_dir)
    spans = predict_chunks(
        annotation_texts(test_df),
        ANNOTATION_KEY,
        model_dir,
        get_model_names(test_df),
        read_table(spark, data_dir, "word_vectors"),
    )
    columns = ["first_char", "last_char", "model_name", "chunk", "ner_label"]
    return spans.select(*ANNOTATION_KEY, *columns)


def _report_f1(
    spark: SparkSession, data_dir: str, spans: DataFrame, model_dir: str
) -> DataFrame:
    annotations = filter_annotated(_read_test_fold(spark, data_dir))
    predicted = spans.join(annotations, list(ANNOTATION_KEY), "left_semi")
    return report_scores(
        score_spans(predicted, gold_spans(annotations), ["model_name"]), model_dir
    )
