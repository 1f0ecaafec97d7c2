"""Build one table per annotation stage: sentences, tokens, vectors, tags and chunks.

Redelivered posts are deduplicated, and a post's text is its contents with double quotes removed.
Offsets are zero-based, inclusive code point positions in that text. Deduplication is the only
shuffle a table needs, unless it is large or partitioned by day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, posexplode

from wardtalk.functions.text import WORD, strip_quotes
from wardtalk.operators.chunks import MODELS, bio_tags, find_chunk_spans
from wardtalk.operators.embeddings import attach_vectors, encode_texts
from wardtalk.operators.phrases import find_phrases
from wardtalk.operators.polarity import score_texts
from wardtalk.operators.posts import (
    DAY_POST_KEY,
    POST_KEY,
    deduplicate_posts,
    post_texts,
)
from wardtalk.operators.tokens import (
    annotation_columns,
    sentence_rows,
    sentence_tokens,
    text_tokens,
)
from wardtalk.sources.formats import PARQUET
from wardtalk.sources.partitions import (
    get_target_day_partitions,
    replace_partitions,
    repartition_by_day,
    estimate_task_count,
)
from wardtalk.sources.storage import new_shared_path
from wardtalk.sources.tables import Days, filter_by_days, read_table

_SPANS_TYPE = "array<struct<first_char: int, last_char: int, result: string>>"
ANNOTATIONS_SCHEMA = f"post_id bigint, document {_SPANS_TYPE}, sentence {_SPANS_TYPE}, token {_SPANS_TYPE}, batch_date date"


def annotate_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Write document, sentence and token spans, partitioned by day, for reuse by all models."""
    path = f"{output_dir or new_shared_path(spark, 'annotations')}/annotations"
    posts = read_table(spark, data_dir, "posts", days)
    texts = deduplicate_posts(
        posts, "batch_date", strip_quotes("contents").alias("text")
    )
    texts = repartition_by_day(
        texts, *DAY_POST_KEY, tasks=estimate_task_count(posts, octet_length("contents"))
    )
    # Sort by day first, or the writer would sort the spans, which are much larger than the texts.
    annotated = annotation_columns(texts.sortWithinPartitions("batch_date"))
    replace_partitions(
        annotated,
        path,
        ["batch_date"],
        get_target_day_partitions(posts, days),
        rebalance=False,
    )
    return filter_by_days(PARQUET.read(spark, path, ANNOTATIONS_SCHEMA), days).drop(
        "batch_date"
    )


def split_sentences(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Split posts into one row per trimmed sentence."""
    return sentence_rows(_texts(spark, data_dir, days))


def tokenize_posts(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Split each sentence into one row per word or symbol, preserving case."""
    tokens = sentence_tokens(_texts(spark, data_dir, days))
    return tokens.withColumn("is_word", col("token").rlike(WORD)).drop("word")


def token_vectors(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Return each post's tokens with their word vectors, null for out-of-vocabulary tokens."""
    tokens = text_tokens(_texts(spark, data_dir, days)).filter(col("token").isNotNull())
    return attach_vectors(tokens, read_table(spark, data_dir, "word_vectors")).drop(
        "word"
    )


def tag_tokens(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Label every token with a BIO tag from each of the three models."""
    lexicon = read_table(spark, data_dir, "entity_lexicon")
    model_by_tag_col = {
        f"{short_name}_tag": model for short_name, model in MODELS.items()
    }
    return bio_tags(
        _texts(spark, data_dir, days), lexicon, POST_KEY, model_by_tag_col
    ).drop("word")


def entity_chunks(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Extract each model's entity chunks from every post, with their character offsets."""
    lexicon = read_table(spark, data_dir, "entity_lexicon")
    chunks = find_chunk_spans(_texts(spark, data_dir, days), lexicon, POST_KEY)
    return chunks.select(
        "post_id", "model_name", "first_char", "last_char", "chunk", "ner_label"
    )


def phrase_entities(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Extract entities matching whole lexicon phrases, resolving overlaps by leftmost-longest match."""
    lexicon = read_table(spark, data_dir, "entity_lexicon")
    return find_phrases(_texts(spark, data_dir, days), lexicon, POST_KEY).select(
        "post_id",
        "model_name",
        "sentence_no",
        "first_token",
        "last_token",
        "term",
        "ner_label",
    )


def post_vectors(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Embed each post as the mean of the word vectors of its in-vocabulary tokens."""
    return encode_texts(
        _texts(spark, data_dir, days), read_table(spark, data_dir, "word_vectors")
    )


def post_sentiment(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Classify each post's sentiment by word polarity, including the token counts and score."""
    lexicon = read_table(spark, data_dir, "polarity_lexicon")
    return score_texts(_texts(spark, data_dir, days), lexicon)


def flatten_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the manual annotations into the flat entity schema, one row per chunk."""
    annotated = read_table(spark, data_dir, "annotated_posts")
    return annotated.select(
        "*", posexplode("ner_chunk").alias("chunk_no", "span")
    ).select(
        "annotation_id",
        "chunk_no",
        "model_name",
        "handle",
        "contents",
        col("span.result").alias("chunk"),
        col("span.metadata")["entity"].alias("ner_label"),
    )


def _texts(spark: SparkSession, data_dir: str, days: Days) -> DataFrame:
    return post_texts(read_table(spark, data_dir, "posts", days))
