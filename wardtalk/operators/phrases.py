"""Entity extraction by leftmost-longest matching of whole dictionary phrases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    element_at,
    inline,
    lead,
    lit,
    lower,
    posexplode_outer,
    row_number,
    size,
    split,
    struct,
    when,
)

from wardtalk.functions.evaluation import last_row_group_window
from wardtalk.functions.text import TOKEN, extract_matches
from wardtalk.operators.joins import broadcast_if_small, lookup_join
from wardtalk.operators.tokens import sentence_rows


def find_phrases(texts: DataFrame, lexicon: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each selected match with its ``key``, ``sentence_no``, ``model_name`` and token range.

    Only overlapping matches conflict, so each cluster of overlaps is resolved independently.
    """
    partition_cols = [*key, "sentence_no", "model_name"]
    match_window = Window.partitionBy(*partition_cols).orderBy(
        "first_token", desc("last_token")
    )
    prev_max_end = F.max("last_token").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cluster_exprs = {
        "cluster": count_if("opens").over(match_window),
        "match_no": row_number().over(match_window),
        "closes": lead("opens", default=True).over(match_window),
    }
    cluster_window = last_row_group_window(
        [*partition_cols, "cluster"], "match_no", "closes"
    )
    match = struct("first_token", "last_token", "term", "ner_label")
    return (
        _find_all_matches(texts, lexicon)
        .withColumn("opens", col("first_token") > coalesce(prev_max_end, lit(-1)))
        .withColumns(cluster_exprs)
        .withColumn("rivals", collect_list(match).over(cluster_window))
        .filter("closes")
        .select(*partition_cols, inline(_drop_overlaps(col("rivals"))))
    )


def _find_all_matches(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Find all term occurrences, pruning candidates by each term's first word and length."""
    term_words = split("term", " ")
    first_words = lexicon.select(
        term_words[0].alias("word"), size(term_words).alias("length")
    )
    entries = lexicon.select("term", "model_name", col("entity").alias("ner_label"))
    start_tokens = (
        sentence_rows(texts)
        .withColumn("tokens", extract_matches("sentence", TOKEN))
        .select("*", posexplode_outer("tokens").alias("first_token", "word"))
        .withColumn("word", lower("word"))
    )
    start = col("first_token")
    length = col("length")
    phrase = lower(concat_ws(" ", F.slice("tokens", start + 1, length)))
    candidates = (
        lookup_join(
            start_tokens, broadcast_if_small(first_words.distinct()), "word", "inner"
        )
        .filter(start + length <= size("tokens"))
        .withColumn("last_token", start + length - 1)
        .withColumn("term", when(length == 1, col("word")).otherwise(phrase))
        .drop("sentence", "tokens", "word", "length")
    )
    return lookup_join(candidates, broadcast_if_small(entries), "term", "inner")


def _drop_overlaps(matches: Column) -> Column:
    """Greedily select non-overlapping matches from a sorted array, starting with the first."""

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        is_disjoint = match["first_token"] > element_at(acc, -1)["last_token"]
        return when(is_disjoint, array_append(acc, match)).otherwise(acc)

    non_overlapping = aggregate(matches, F.slice(matches, 1, 1), append_if_disjoint)
    return when(size(matches) == 1, matches).otherwise(non_overlapping)
