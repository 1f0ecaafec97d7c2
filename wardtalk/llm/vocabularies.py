"""Helpers for locating tokenizer files and broadcasting them to executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
MAX_FILE_BYTES = 64 * 1024 * 1024


def get_tokenizer_path(file_name: str) -> str:
    """Return a file's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Give the tokenizer's path, or set {TOKENIZER_DIR_ENV_VAR} to its folder."
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], file_name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a tokenizer file. The file only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_FILE_BYTES} bytes, too many for a tokenizer."
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())
