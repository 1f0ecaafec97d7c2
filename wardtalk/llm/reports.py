"""Reports that run each operator on a full corpus table, replacing large outputs with digests.

The reports are small enough to store for every run and to compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from wardtalk.functions.evaluation import once
from wardtalk.llm.byte_bpe import decode_documents, encode_documents
from wardtalk.llm.corpus import read_documents, read_pages, words
from wardtalk.llm.jaccard_join import assign_similarity_classes
from wardtalk.llm.line_dedup import remove_repeated_lines
from wardtalk.llm.packing import pack_pieces, tokenize_into_pieces
from wardtalk.llm.quality_rules import BASE_POLICY, apply_policy, with_quality_metrics
from wardtalk.llm.secret_scans import DETECTORS, find_secrets
from wardtalk.llm.substring_dedup import remove_repeated_passages
from wardtalk.llm.url_filters import filter_urls
from wardtalk.sources.storage import materialize


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, whether it fails the base rules, and whether it is kept."""
    metrics_df = materialize(with_quality_metrics(_texts(spark, data_dir)).drop("text"))
    verdicts_df = apply_policy(metrics_df).withColumn(
        "base_failed", ~BASE_POLICY.keeps(col("failed_bits"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return verdicts_df.select(*leading_cols, *verdicts_df.drop(*leading_cols).columns)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, and digests of its token ids and decoded text."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return decode_documents(encode_documents(_texts(spark, data_dir))).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words removed as duplicates, and a digest of the rest."""
    deduped_df = remove_repeated_passages(_texts(spark, data_dir))
    return deduped_df.withColumn("kept", once(words("text"))).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
        "longest_repeat",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked, and by which rule."""
    verdicts_df = filter_urls(read_pages(spark, data_dir))
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "glob")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the training sequences, and its checksum."""
    pieces = tokenize_into_pieces(_texts(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's plaintext secrets, and all its secret spans."""
    plaintext_spans = F.filter("secrets", lambda span: size(span["decodings"]) == 0)

    def count_secrets(kind: str) -> Column:
        return size(F.filter(plaintext_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(_texts(spark, data_dir)).select(
        "doc_id",
        *[count_secrets(kind).alias(f"n_{kind}") for kind in DETECTORS],
        sha2(format_spans(plaintext_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text without duplicate runs of lines, and the removed line count."""
    deduped_df = remove_repeated_lines(_texts(spark, data_dir))
    return deduped_df.select("doc_id", "n_removed_lines", "text")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates, and its direct match count."""
    return assign_similarity_classes(_texts(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
