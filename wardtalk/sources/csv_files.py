"""Read arbitrarily large CSV files of posts in place, using each file's own header.

In multiline mode, Spark's CSV source reads a whole file in a single task. This module instead reads
files line by line, in as many splits as their size requires. A task can't know whether its split
starts inside quotes, so it evaluates both cases; one summary row per split then resolves the state.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    every,
    is_valid_utf8,
    lag,
    last,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardtalk.functions.csv_text import csv_fields, csv_value, ends_inside_quotes
from wardtalk.operators.joins import broadcast_if_small, lookup_join
from wardtalk.sources.post_files import check_separator, header_problem, named_fields
from wardtalk.sources.storage import materialize

_SPLIT_KEY = ["path", "split"]


def read_csv_records(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    separator: str,
    path_pattern: str = "",
) -> DataFrame:
    """Read a file or directory tree like ``post_files.file_records``, adding a ``path`` column.

    Only files whose path contains a match for ``path_pattern`` are opened. Text is preserved
    exactly, including quoted line breaks. ``record_no`` increases within a file but may have gaps.
    If an entire file is rejected as ``not_utf8`` or ``missing_column``, ``raw`` holds its header.
    """
    check_separator(separator)
    lines = materialize(_read_split_lines(spark, path, separator, path_pattern))
    records = materialize(_join_multiline_records(lines))
    header = transform(csv_fields(col("first.line"), separator), csv_value)
    reject_reason = when(col("is_utf8"), header_problem(required_columns)).otherwise(
        "not_utf8"
    )
    files = records.groupBy("path").agg(
        F.min(struct("record_no", "line")).alias("first"),
        every("is_utf8").alias("is_utf8"),
    )
    files = materialize(
        files.withColumn("header", header).withColumn("problem", reject_reason)
    )
    # Keep the header row, with a null record_no, as a placeholder for the file.
    is_data_row = col("record_no") > col("first.record_no")
    validated = (
        lookup_join(records.drop("is_utf8"), broadcast_if_small(files), "path")
        .filter(col("problem").isNull() | ~is_data_row)
        .withColumns(
            {name: when(is_data_row, col(name)) for name in ("record_no", "line")}
        )
        .withColumns({"body": col("first.line"), "field_separator": lit(separator)})
        .withColumn("file_id", xxhash64("path"))
    )
    return named_fields(validated, ["file_id", "path"])


def read_daily_csv(
    spark: SparkSession,
    path: str,
    batch_date: date,
    required_columns: Sequence[str],
    separator: str,
) -> DataFrame:
    return read_csv_records(spark, path, required_columns, separator).withColumn(
        "batch_date", lit(batch_date)
    )


def _read_split_lines(
    spark: SparkSession, path: str, separator: str, path_pattern: str
) -> DataFrame:
    """Read lines and flag those ending inside quotes, for both possible split start states."""
    line = col("line")
    lines = (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .filter(col("_metadata.file_path").rlike(path_pattern))
        .select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line_no"),
            make_valid_utf8("value").alias("line"),
            is_valid_utf8("value").alias("is_utf8"),
        )
        .withColumn("from_outside", ends_inside_quotes(line, separator))
        .withColumn(
            "from_inside", ends_inside_quotes(concat(lit('"'), line), separator)
        )
    )
    return _accumulate_quote_state(
        lines, Window.partitionBy(*_SPLIT_KEY).orderBy("line_no")
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``from_outside`` and ``from_inside`` with the cumulative quote state after each row.

    Each transition preserves the state, toggles it, or resets it to a fixed value.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    flipped = col("flipped")
    last_reset_state = col("settled")
    reset_state = when(from_outside == from_inside, from_outside != flipped)
    return (
        transitions.withColumn(
            "flipped", count_if(from_outside & ~from_inside).over(window) % 2 == 1
        )
        .withColumn("settled", last(reset_state, ignorenulls=True).over(window))
        .withColumn("from_outside", coalesce(last_reset_state, lit(False)) != flipped)
        .withColumn("from_inside", coalesce(last_reset_state, lit(True)) != flipped)
        .drop("flipped", "settled")
    )


def _join_multiline_records(lines: DataFrame) -> DataFrame:
    """Assemble each non-blank record into one ``line``, with its zero-based index in the file."""

    def select_by_start_state(prefix: str) -> Column:
        inside = col(f"{prefix}_inside")
        outside = col(f"{prefix}_outside")
        return when(col("starts_inside"), inside).otherwise(outside)

    states = ("from_outside", "from_inside")
    file_window = Window.partitionBy("path").orderBy("split")
    splits = lines.groupBy(_SPLIT_KEY).agg(
        *[max_by(state, "line_no").alias(state) for state in states],
        *[count_if(~col(state)).alias(f"ends_{state}") for state in states],
    )
    record_count = select_by_start_state("ends_from")
    split_starts = materialize(
        _accumulate_quote_state(splits, file_window)
        .withColumn("starts_inside", lag("from_outside", 1, False).over(file_window))
        .withColumn("earlier", F.sum(record_count).over(file_window) - record_count)
        .select(*_SPLIT_KEY, "starts_inside", "earlier")
    )

    ends_record = (~select_by_start_state("from")).cast("int")
    index_in_split = (
        F.sum(ends_record).over(Window.partitionBy(*_SPLIT_KEY).orderBy("line_no"))
        - ends_record
    )
    sorted_lines = sort_array(collect_list(struct("split", "line_no", "line")))["line"]
    record_text = regexp_replace(array_join(sorted_lines, "\n"), r"\r\z", "")
    return (
        lines.join(broadcast_if_small(split_starts), _SPLIT_KEY)
        .withColumn("record_no", col("earlier") + index_in_split)
        .repartition("path", "record_no")
        .groupBy("path", "record_no")
        .agg(record_text.alias("line"), every("is_utf8").alias("is_utf8"))
        .filter(col("line") != "")
    )
