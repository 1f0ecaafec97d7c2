"""Grouping dimensions for reports: author, collection, stakeholder, sentiment and website."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count_if,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    trim,
    when,
)

from wardtalk.functions.text import empty_to_null

SENTIMENTS = ("positive", "negative", "neutral")
UNKNOWN = "unknown"
CATEGORY_SEPARATOR = " , "


def author() -> Column:
    """Return a post's lowercased handle as ``author``, or null if the handle is null or empty."""
    return lower(empty_to_null("handle")).alias("author")


def collection() -> Column:
    """Return a post's ``collection_name``, replacing null with ``unknown``."""
    return coalesce("collection_name", lit(UNKNOWN)).alias("collection_name")


def normalize_manual_label() -> Column:
    """Return the trimmed, lowercased manual label as ``original_sentiment``, or null if invalid."""
    label = lower(trim("sentiment"))
    return when(label.isin(*SENTIMENTS), label).alias("original_sentiment")


def score_to_sentiment(score: Column) -> Column:
    return when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def sentiment_counts() -> list[Column]:
    """Return one row-count aggregate for each ``sentiment`` label."""
    return [count_if(col("sentiment") == label).alias(label) for label in SENTIMENTS]


def join_categories(names: Column) -> Column:
    """Join stakeholder category names into one string; return null if there are none."""
    return when(size(names) > 0, array_join(names, CATEGORY_SEPARATOR))


def distinct_categories(names: Column) -> Column:
    """Deduplicate the names and drop empty ones; return ``["unknown"]`` if none remain."""
    categories = array_distinct(F.filter(names, lambda name: name != ""))
    return when(size(categories) > 0, categories).otherwise(array(lit(UNKNOWN)))


def host(address: Column) -> Column:
    """Return a URL's lowercased host with one leading ``www.`` removed, or null if it has none."""
    hostname = lower(regexp_extract(address, r"\A(?i:https?)://([^/:?#]*)", 1))
    return empty_to_null(regexp_replace(hostname, r"\Awww\.", ""))
