"""Reports on shared links: entities, host rankings, sentiment and redirect chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_arrays,
)

from wardtalk.functions.days import week_start
from wardtalk.functions.labels import author, host, sentiment_counts
from wardtalk.functions.text import URL, empty_to_null, extract_matches, strip_quotes
from wardtalk.operators.chunks import find_chunks
from wardtalk.operators.graphs import resolve_pointer_chains
from wardtalk.operators.polarity import score_texts
from wardtalk.operators.posts import post_texts
from wardtalk.operators.ranking import greatest_rows, with_rank
from wardtalk.sources.feeds import (
    LINKS,
    RECENCY_COLUMNS,
    extract_typed_records,
    read_responses,
)
from wardtalk.sources.partitions import repartition_texts
from wardtalk.sources.storage import materialize
from wardtalk.sources.tables import Days, read_table

PAGE_TEXTS = ("title", "description")


def link_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entity mentions in the latest title and description of each link."""
    pages = _get_latest_per_url(
        _read_links(spark, data_dir).filter("has_meta"), *PAGE_TEXTS
    )
    text_by_field = map_from_arrays(
        lit(list(PAGE_TEXTS)), array(*map(strip_quotes, PAGE_TEXTS))
    )
    fields = materialize(
        pages.select("url", explode(text_by_field).alias("field", "text"))
    )
    texts = repartition_texts(fields, "url")
    count_exprs = [
        count_if(col("field") == field).cast("int").alias(f"{field}_chunks")
        for field in PAGE_TEXTS
    ]
    chunks = find_chunks(
        texts, read_table(spark, data_dir, "entity_lexicon"), ["url", "field"]
    )
    return chunks.groupBy("url", "model_name", "mention", "ner_label").agg(*count_exprs)


def link_host_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts within each week by their number of distinct (account, day, URL) listings."""
    target_url = coalesce(empty_to_null("resolved_url"), "url")
    group_keys = ["week_start", "host"]
    host_counts = materialize(
        _read_links(spark, data_dir)
        .filter("has_meta")
        .select("account_id", "batch_date", target_url.alias("address"))
        .distinct()
        .withColumns(
            {"week_start": week_start("batch_date"), "host": host(col("address"))}
        )
        .filter(col("host").isNotNull())
        .groupBy(*group_keys)
        .agg(count_distinct("address").alias("links"), count("*").alias("listings"))
    )
    return with_rank(host_counts, ["week_start"], "listings")


def shared_link_sentiment(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Return post, author and sentiment counts per shared link, with its latest known title."""
    text = strip_quotes("contents")
    posts = read_table(spark, data_dir, "posts", days).filter(text.contains("://"))
    texts = post_texts(
        posts, author(), array_distinct(extract_matches(text, URL)).alias("urls")
    )
    share_counts = (
        score_texts(texts, read_table(spark, data_dir, "polarity_lexicon"))
        .withColumn("url", explode("urls"))
        .groupBy("url")
        .agg(
            count("*").alias("posts"),
            *sentiment_counts(),
            count_distinct("author").alias("authors"),
        )
    )
    titles = _get_latest_per_url(
        _read_links(spark, data_dir).filter(col("title") != ""), "title"
    )
    return share_counts.drop("neutral").join(titles, "url", "left")


def resolve_link_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each short link's redirect chain to its final URL, and flag redirect loops."""
    redirects = _get_latest_per_url(
        _read_links(spark, data_dir).filter(col("resolved_url") != ""), "resolved_url"
    )
    return resolve_pointer_chains(redirects.toDF("source", "target")).select(
        col("source").alias("url"),
        col("target").alias("final_url"),
        col("hops").cast("int"),
        col("target").isNull().alias("is_loop"),
    )


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all link records, including those without page metadata. Missing values are null."""
    return extract_typed_records(read_responses(spark, data_dir, LINKS), LINKS).select(
        "account_id",
        *RECENCY_COLUMNS,
        "record.url",
        "record.resolved_url",
        "record.meta.*",
        col("record.meta").isNotNull().alias("has_meta"),
    )


def _get_latest_per_url(links: DataFrame, *columns: str) -> DataFrame:
    """Return ``url`` and the given columns from the latest record for each non-empty URL."""
    records = links.filter(col("url") != "").select("url", *RECENCY_COLUMNS, *columns)
    return greatest_rows(records, ["url"], RECENCY_COLUMNS).select("url", *columns)
