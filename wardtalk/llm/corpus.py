"""Corpus table readers and column expressions shared by several operators."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_prepend,
    col,
    flatten,
    greatest,
    lit,
    sequence,
    sha2,
    size,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from wardtalk.functions.evaluation import bind_once, once
from wardtalk.functions.text import extract_matches, null_to_empty
from wardtalk.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "pages"))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text produces an empty array."""
    return extract_matches(null_to_empty(text), r"\S+")


def text_digest(text: Column | str) -> Column:
    """Return the text's SHA-256 digest truncated to 16 bytes. Null is hashed as an empty string."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def text_variant_hash() -> Column:
    """Return a short hash of ``text`` to distinguish rows with the same ``doc_id``."""
    return F.hash("text")


def window_hashes(items: Column, length: int) -> Column:
    """Return a 64-bit hash per sliding window of ``length`` items; empty if there are fewer."""

    def extend_windows(step: int, hashes: Column) -> Column:
        num_windows = greatest(size(hashes) - step, lit(0))
        slices = F.slice(hashes, 1, num_windows), F.slice(hashes, step + 1, num_windows)
        return zip_with(*slices, lambda left, right: xxhash64(left, right))

    if length == 1:
        return transform(items, lambda item: xxhash64(item))
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        items = bind_once(items, partial(extend_windows, step))
        window_size = window_size + step
    return items


def remove_ranges(items: Column, ranges: Column) -> Column:
    """Remove the items in sorted, disjoint ``struct<start, end>`` index ranges (end exclusive)."""

    def concat_gaps(array: Column) -> Column:
        # Inside a higher-order function, ``slice`` would copy the whole array for every gap.
        def slice_gap(start: Column, end: Column) -> Column:
            return when(
                start < end, transform(sequence(start, end - 1), lambda i: array[i])
            )

        gap_starts = array_prepend(ranges["end"], 0)
        gap_ends = array_append(ranges["start"], size(array))
        return flatten(array_compact(zip_with(gap_starts, gap_ends, slice_gap)))

    return bind_once(items, concat_gaps)


def join_document_results(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join ``results`` on ``doc_id`` and ``variant`` as a struct column called ``name``.

    The struct avoids column name collisions with the documents. Results grow with the corpus and
    are far larger in memory than on disk, so they are never broadcast.
    """
    result = col(name)
    join_condition = (col("doc_id") == result["doc_id"]) & (
        text_variant_hash() == result["variant"]
    )
    nested_results = results.select(F.struct("*").alias(name))
    return docs.drop(name).join(nested_results.hint("merge"), join_condition, "left")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting any with the same name."""
    field_names = df.select(struct).schema[0].dataType.names
    temp_col = field_names[0]
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, once(struct)).withColumns(fields)
