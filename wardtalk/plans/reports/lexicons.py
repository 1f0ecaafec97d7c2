"""Lexicon reports: accuracy, vocabulary gaps, candidate terms and semantic search."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    explode_outer,
    length,
    levenshtein,
    lit,
    struct,
    when,
)

from wardtalk.functions.text import WORD, extract_lowercase_matches, one_edit_keys
from wardtalk.operators.annotations import (
    ANNOTATION_KEY,
    annotation_texts,
    filter_annotated,
    gold_spans,
    score_spans,
)
from wardtalk.operators.chunks import (
    DISEASES_MODEL,
    get_drug_terms,
    find_chunk_spans,
    get_model_names,
    get_model_terms,
)
from wardtalk.operators.embeddings import (
    attach_vectors,
    encode_texts,
    is_nonzero_vector,
)
from wardtalk.operators.joins import broadcast_if_small, union_all
from wardtalk.operators.posts import POST_KEY, post_texts
from wardtalk.operators.similarity import find_nearest_entry, find_nearest_rows
from wardtalk.operators.tokens import word_rows
from wardtalk.session import run_concurrently
from wardtalk.sources.storage import materialize
from wardtalk.sources.tables import Days, create_empty_df, read_table


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label precision, recall and F1 of the dictionary models on annotated posts."""
    annotated = filter_annotated(read_table(spark, data_dir, "annotated_posts"))
    lexicon = read_table(spark, data_dir, "entity_lexicon")
    predicted = find_chunk_spans(annotation_texts(annotated), lexicon, ANNOTATION_KEY)
    return score_spans(predicted, gold_spans(annotated), ["model_name", "ner_label"])


def vocabulary_gaps(
    spark: SparkSession, data_dir: str, min_posts: int = 2
) -> DataFrame:
    """Find recurring words with no word vector, and suggest a drug within edit distance 1."""
    words = word_rows(post_texts(read_table(spark, data_dir, "posts"), "batch_date"))
    oov_words = (
        attach_vectors(words, read_table(spark, data_dir, "word_vectors"), "left_anti")
        .groupBy(*POST_KEY, "batch_date", "word")
        .count()
        .groupBy("word")
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("posts"),
            F.min("batch_date").alias("first_day"),
        )
        .filter(col("posts") >= min_posts)
    )
    word, term = col("word"), col("term")
    drugs = get_drug_terms(read_table(spark, data_dir, "entity_lexicon"))
    drug_keys = drugs.select("term", explode(one_edit_keys(term)).alias("key"))
    # Words too long to be within one edit of any drug would generate many useless join keys.
    within_max_length = length(word) <= lit(
        drugs.agg(F.max(length(term)) + 1).first()[0]
    )
    fuzzy_match = when(levenshtein(word, term) <= 1, struct(term != word, term))
    return (
        oov_words.withColumn(
            "key", explode_outer(when(within_max_length, one_edit_keys(word)))
        )
        .join(drug_keys, "key", "left")
        .groupBy(oov_words.columns)
        .agg(F.min(fuzzy_match)["term"].alias("likely_drug"))
    )


def lexicon_candidates(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.85
) -> DataFrame:
    """Find words in posts that are not in a model's lexicon but are similar to one of its terms."""
    lexicon = read_table(spark, data_dir, "entity_lexicon")
    vectors = read_table(spark, data_dir, "word_vectors").filter(
        is_nonzero_vector("embedding")
    )
    post_counts = (
        post_texts(read_table(spark, data_dir, "posts"))
        .select(
            explode(array_distinct(extract_lowercase_matches("text", WORD))).alias(
                "word"
            )
        )
        .groupBy("word")
        .agg(count("*").alias("posts"))
    )
    words = materialize(attach_vectors(post_counts, vectors, "inner"))

    def find_nearest_terms(model_name: str) -> DataFrame:
        terms = _term_vectors(get_model_terms(lexicon, model_name), vectors)
        candidates = words.withColumnRenamed("word", "id").join(
            terms, "id", "left_anti"
        )
        return find_nearest_entry(terms, candidates).select(
            lit(model_name).alias("model_name"),
            col("row_id").alias("word"),
            col("entry_id").alias("term"),
            "similarity",
        )

    empty_df = create_empty_df(
        spark, "model_name string, word string, term string, similarity double"
    )
    searches = [
        partial(find_nearest_terms, model_name)
        for model_name in get_model_names(lexicon)
    ]
    return (
        union_all([empty_df, *run_concurrently(spark, *searches)])
        .filter(col("similarity") >= min_similarity)
        .join(broadcast_if_small(lexicon), ["model_name", "term"])
        .join(words, "word")
        .withColumnRenamed("term", "nearest_term")
        .select("model_name", "word", "nearest_term", "entity", "similarity", "posts")
    )


def semantic_post_search(
    spark: SparkSession, data_dir: str, days: Days = None, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` nearest posts by embedding for each disease term, mentioned or not."""
    vectors = read_table(spark, data_dir, "word_vectors")
    diseases = get_model_terms(
        read_table(spark, data_dir, "entity_lexicon"), DISEASES_MODEL
    )
    posts = encode_texts(
        post_texts(read_table(spark, data_dir, "posts", days)), vectors
    )
    posts = posts.filter(is_nonzero_vector("embedding")).withColumnRenamed(
        "post_id", "id"
    )
    return find_nearest_rows(_term_vectors(diseases, vectors), posts, top_k).select(
        col("entry_id").alias("term"),
        "place",
        col("row_id").alias("post_id"),
        "similarity",
    )


def _term_vectors(terms: DataFrame, word_vectors: DataFrame) -> DataFrame:
    embedded = attach_vectors(
        terms.select(col("term").alias("word")), word_vectors, "inner"
    )
    return embedded.filter(is_nonzero_vector("embedding")).withColumnRenamed(
        "word", "id"
    )
