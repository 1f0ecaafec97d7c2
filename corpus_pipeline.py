"""Clean raw documents and pack them for training: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes ``(spark, docs, data_dir)``. Its output is written to Parquet and read back as the
next stage's ``docs``. Every stage except the last returns the ``documents`` schema.
"""

import argparse
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from wardtalk.llm.corpus import read_documents
from wardtalk.llm.jaccard_join import drop_near_duplicates
from wardtalk.llm.line_dedup import remove_repeated_lines
from wardtalk.llm.packing import pack_pieces, tokenize_into_pieces
from wardtalk.llm.quality_rules import filter_documents
from wardtalk.llm.secret_scans import redact_secrets
from wardtalk.session import build_session
from wardtalk.sources.storage import exists, create_scratch_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

logger = logging.getLogger("wardtalk.corpus_pipeline")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the prose quality rules, including those with null or empty text."""
    return filter_documents(docs.select(DOCUMENT_COLUMNS))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines and drop documents that become blank as a result."""
    deduplicated_df = remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    is_changed = col("n_removed_lines") > 0
    return _update_char_counts(
        deduplicated_df.filter(~is_changed | col("text").rlike(r"\S")), is_changed
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the lowest document ID."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker. No rows are dropped, and null text stays null."""
    return _update_char_counts(
        redact_secrets(docs.select(DOCUMENT_COLUMNS)), col("n_redactions") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs, their checksum and its packed position."""
    return pack_pieces(tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes to its own subdirectory of ``output_dir``, or of the session's shared
    directory by default. Rerunning with the same directory resumes after the last completed stage,
    so new input requires a new directory. Empty input is supported, and columns outside the
    ``documents`` schema are dropped.
    """
    base_dir = output_dir or create_scratch_folder(spark)
    docs = read_documents(spark, data_dir)
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{base_dir}/{stage_number}_{name}"
        if not exists(spark, f"{path}/_SUCCESS"):
            stage(spark, docs, data_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
        logger.info("%s is stored in %s", name, path)
    return docs


def _update_char_counts(docs: DataFrame, is_changed: Column) -> DataFrame:
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="gets one folder for each stage")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    run(build_session(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
