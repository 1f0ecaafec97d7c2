"""Reports on entity frequency, author reach and trends over time.

A mention is a chunk's lowercased tokens joined by single spaces. When ``backfill_dir`` is set,
reports read the chunks stored there by ``backfill_entities`` instead of the post text.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from wardtalk.functions.labels import author, collection
from wardtalk.operators.chunks import find_chunks
from wardtalk.operators.posts import POST_KEY, post_texts
from wardtalk.operators.ranking import top_n_per_group
from wardtalk.plans.reports.mentions import post_mentions
from wardtalk.sources.partitions import IS_SPLIT, get_target_day_partitions
from wardtalk.sources.storage import new_shared_path
from wardtalk.sources.stored_table import StoredTable
from wardtalk.sources.tables import Days, get_day_range, filter_by_days, read_table

BASELINE_DAYS = 7
# 2^12 HyperLogLog registers: at most 4 KB per sketch, with a standard error of 1.6%.
SKETCH_PRECISION = 12


def entity_daily_counts(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    backfill_dir: str | None = None,
) -> DataFrame:
    """Count chunks, posts and distinct authors per entity and day.

    An author's posts for a day are tagged in one task, so only partial aggregates are shuffled.
    Only skewed authors, whose posts span multiple tasks, are shuffled with each of their mentions.
    """
    posts = read_table(spark, data_dir, "posts", days)
    mentions = post_mentions(
        spark, data_dir, backfill_dir, posts, "batch_date", author(), together="author"
    )
    if backfill_dir is None:
        colocated_author = when(~col(IS_SPLIT) & col("is_first"), col("author"))
        skewed_author = when(col(IS_SPLIT), col("author"))
        author_count = count(colocated_author) + count_distinct(skewed_author)
    else:
        author_count = count_distinct("author")
    return mentions.groupBy("batch_date", "model_name", "mention", "ner_label").agg(
        F.sum("chunks").alias("chunks"),
        count("*").alias("posts"),
        author_count.alias("authors"),
    )


def top_entities(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    places: int = 10,
    backfill_dir: str | None = None,
) -> DataFrame:
    """Return the top ``places`` entities by post count for each collection, model and label."""
    group_cols = ["collection_name", "model_name", "ner_label"]
    posts = read_table(spark, data_dir, "posts", days)
    mentions = post_mentions(spark, data_dir, backfill_dir, posts, collection())
    counts = mentions.groupBy(*group_cols, "mention").agg(count("*").alias("posts"))
    top_df = top_n_per_group(counts, group_cols, [desc("posts"), "mention"], places)
    return top_df.select(*group_cols, "place", "mention", "posts")


def entity_spikes(
    spark: SparkSession,
    data_dir: str,
    min_posts: int = 5,
    factor: int = 3,
    backfill_dir: str | None = None,
) -> DataFrame:
    """Find days when an entity's post count is at least ``factor`` times its prior 7-day average.

    The archive's first week is excluded because its baseline window is incomplete.
    """
    posts = read_table(spark, data_dir, "posts")
    baseline_window = (
        Window.partitionBy("model_name", "mention")
        .orderBy(unix_date("batch_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    return (
        post_mentions(spark, data_dir, backfill_dir, posts, "batch_date")
        .groupBy("batch_date", "model_name", "mention")
        .agg(count("*").alias("posts"))
        .withColumn(
            "posts_before", coalesce(F.sum("posts").over(baseline_window), lit(0))
        )
        .filter(col("posts") >= min_posts)
        .filter(col("posts") * BASELINE_DAYS >= col("posts_before") * factor)
        .filter(datediff("batch_date", get_day_range(posts).first) >= BASELINE_DAYS)
        .withColumn("baseline", col("posts_before") / BASELINE_DAYS)
        .drop("posts_before")
    )


def model_overlap(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Count identical, nested and partially overlapping spans for each pair of models and labels.

    Chunks are grouped by token position, which has at most one chunk per model. Each pair is
    counted once, at its first shared position.
    """
    texts = post_texts(read_table(spark, data_dir, "posts", days))
    chunk = struct("model_name", "ner_label", "first_token", "last_token")
    a, b = col("a"), col("b")
    pairs = (
        find_chunks(texts, read_table(spark, data_dir, "entity_lexicon"), POST_KEY)
        .withColumn("token_no", explode(sequence("first_token", "last_token")))
        .groupBy(*POST_KEY, "sentence_no", "token_no")
        .agg(sort_array(collect_list(chunk)).alias("chunks"))
        .select("token_no", "chunks", posexplode("chunks").alias("index", "a"))
        .withColumn("b", explode(F.slice("chunks", col("index") + 2, size("chunks"))))
        .filter(col("token_no") == greatest(a["first_token"], b["first_token"]))
    )

    def contains_span(outer: Column, inner: Column) -> Column:
        starts_at_or_before = outer["first_token"] <= inner["first_token"]
        return starts_at_or_before & (outer["last_token"] >= inner["last_token"])

    return pairs.groupBy(
        a["model_name"].alias("model_a"),
        a["ner_label"].alias("label_a"),
        b["model_name"].alias("model_b"),
        b["ner_label"].alias("label_b"),
    ).agg(
        count_if(contains_span(a, b) & contains_span(b, a)).alias("same_span"),
        count_if(contains_span(a, b) != contains_span(b, a)).alias("nested"),
        count_if(~contains_span(a, b) & ~contains_span(b, a)).alias("crossing"),
    )


def reach_summaries_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of HyperLogLog author sketches, one per day, model and mention."""
    schema = "model_name string, mention string, authors binary, batch_date date"
    return StoredTable(spark, f"{output_dir}/reach_summaries", schema, "batch_date")


def combine_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into a day count and estimated distinct author count per mention."""
    return sketches.groupBy("model_name", "mention").agg(
        count("*").cast("int").alias("days_seen"),
        hll_sketch_estimate(hll_union_agg("authors")).alias("authors"),
    )


def approx_entity_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and merge them to estimate distinct authors per entity."""
    table = reach_summaries_table(spark, output_dir or new_shared_path(spark, "reach"))
    posts = read_table(spark, data_dir, "posts", days)
    texts = post_texts(posts.filter(col("handle") != ""), "batch_date", author())
    sketches = (
        find_chunks(texts, read_table(spark, data_dir, "entity_lexicon"), POST_KEY)
        .groupBy("batch_date", "model_name", "mention")
        .agg(hll_sketch_agg("author", SKETCH_PRECISION).alias("authors"))
    )
    table.replace(sketches, (day for (day,) in get_target_day_partitions(posts, days)))
    return combine_reach(filter_by_days(table.read(), days))
