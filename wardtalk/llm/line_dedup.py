"""Deduplicate runs of lines across a corpus, such as menus, footers and licences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    inline,
    lit,
    md5,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from wardtalk.functions.evaluation import bind_once
from wardtalk.functions.text import trim_white_space
from wardtalk.llm.corpus import text_variant_hash, join_document_results, remove_ranges
from wardtalk.llm.tasks import store_step
from wardtalk.operators.joins import lookup_join

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove from ``text`` every line covered by a duplicate of an earlier line window.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming whitespace;
    blank lines inside a window are removed with it. Occurrences are detected on the original input
    and ordered by ``doc_id``, then line number. Adds ``n_removed_lines`` and ``removed_lines``, the
    merged input line ranges as ``struct<start, end>`` (zero-based, end-exclusive).

    Null texts stay null, texts with too few lines are unchanged, and long texts are not truncated.
    Rows with the same ``doc_id`` tie, so duplicate rows get identical results. Rows with a null id
    cannot be ordered, so they are left unchanged and do not affect other rows. Empty input gives
    empty output. Existing columns are preserved unless an added column has the same name.
    """
    windows = store_step(_build_line_windows(docs, window_lines))
    duplicate_ranges = store_step(_find_duplicate_ranges(windows.rows))
    windows.remove()

    ranges = col("removed_lines")["ranges"]
    deduplicated_text = array_join(remove_ranges(split("text", "\n"), ranges), "\n")
    removed_ranges = coalesce(ranges, array())
    removed_count = aggregate(
        removed_ranges, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return join_document_results(
        docs, duplicate_ranges.rows, "removed_lines"
    ).withColumns(
        {
            "text": when(ranges.isNull(), col("text")).otherwise(deduplicated_text),
            "removed_lines": removed_ranges,
            "n_removed_lines": removed_count.cast("long"),
        }
    )


def _build_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window with its document key, 128-bit ``hash`` and line range."""

    def to_numbered_line(line: Column, line_number: Column) -> Column:
        return struct(trim_white_space(line).alias("text"), line_number.alias("number"))

    def build_windows(lines: Column) -> Column:
        def build_window(last_line: Column, start_index: Column) -> Column:
            window_text = concat_ws(
                "\n", *[lines[start_index + n]["text"] for n in range(window_lines)]
            )
            return struct(
                unhex(md5(window_text)).alias("hash"),
                lines[start_index]["number"].alias("start"),
                (last_line["number"] + 1).alias("end"),
            )

        return transform(F.slice(lines, window_lines, size(lines)), build_window)

    non_blank_lines = F.filter(
        transform(split("text", "\n"), to_numbered_line),
        lambda line: line["text"] != "",
    )
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .withColumn("variant", text_variant_hash())
    )
    return texts.select(
        "doc_id", "variant", inline(bind_once(non_blank_lines, build_windows))
    )


def _find_duplicate_ranges(windows: DataFrame) -> DataFrame:
    """Return the line ``ranges`` covered by duplicate windows, for each document that has any.

    Frequent windows are hot keys: partial aggregation reduces each to one row per task before the
    first shuffle, and adaptive query execution splits the skewed partitions in the join.
    """
    position = struct("doc_id", "start")
    repeated_hashes = (
        windows.groupBy("hash")
        .agg(F.min(position).alias("first"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    return (
        lookup_join(windows, repeated_hashes, "hash", "inner")
        .filter(position > col("first"))
        .groupBy("doc_id", "variant")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("ranges"))
        .withColumn("ranges", bind_once(col("ranges"), _merge_ranges))
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and ends must be in ascending order."""

    def is_group_start(span: Column, index: Column) -> Column:
        return coalesce(get(ranges, index - 1)["end"] < span["start"], lit(True))

    def is_group_end(span: Column, index: Column) -> Column:
        return coalesce(span["end"] < get(ranges, index + 1)["start"], lit(True))

    def merge_bounds(first: Column, last: Column) -> Column:
        return struct(first["start"].alias("start"), last["end"].alias("end"))

    return zip_with(
        F.filter(ranges, is_group_start), F.filter(ranges, is_group_end), merge_bounds
    )
