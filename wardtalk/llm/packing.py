"""Pack tokenized documents into fixed-capacity training sequences with minimal splitting.

Only documents longer than a sequence are split. Spark aggregates the pieces into a length
histogram, ``packing_plan`` turns that into configurations, and each piece is then assigned a slot
by its rank among pieces of the same length.

Token ids are stored in the binary format read during training: little-endian uint32.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from wardtalk.llm.hashing import group_positions
from wardtalk.llm.packing_plan import Configuration, plan_sequences
from wardtalk.llm.tasks import map_batches, get_shuffle_partitions, store_step
from wardtalk.llm.text_encoder import ID_BYTES, pack_token_ids, text_encoder_for
from wardtalk.llm.vocabularies import WORD_BPE_FILE, broadcast_file, get_tokenizer_path
from wardtalk.operators.joins import broadcast_if_small

SEQUENCE_CAPACITY = 4096
EOS_TOKEN_ID = 1

_PIECES_PER_SHARD = 1_000_000
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Each text is encoded with a ``tokenizers`` file and terminated with ``end_id``, so null and
    empty texts produce a single one-token piece. Rows are processed independently, so duplicate
    rows and rows with null ids get their own pieces. Empty input gives empty output.

    Returns only ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Does not shuffle.
    """
    tokenizer = broadcast_file(
        docs.sparkSession, tokenizer_path or get_tokenizer_path(WORD_BPE_FILE)
    )
    return map_batches(
        docs.select(col("doc_id").cast("long"), "text"),
        partial(_split_into_pieces, tokenizer, capacity, end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and ``offset``, with no gaps between pieces.

    ``length`` must be between 1 and ``capacity``; a null length gives nulls in both columns. Pieces
    of equal length, including duplicate rows, fill that length's slots in arbitrary order. Empty
    input gives empty output. Existing columns are preserved unless an added column has the same
    name, and are materialized and shuffled once.
    """
    spark = pieces.sparkSession
    stored = store_step(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            col("length").cast("long"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    lengths = stored.rows.select("length").dropna()
    histogram = dict(
        lengths.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    slots = broadcast_if_small(_build_slots(spark, plan_sequences(histogram, capacity)))

    num_shards = max(
        stored.total // _PIECES_PER_SHARD + 1, get_shuffle_partitions(spark)
    )
    ranked = _rank_within_length(stored.rows, num_shards)
    rank = col("rank")
    slot_index = col("rank") - col("first_rank")
    join_condition = (
        (ranked["length"] == slots["length"])
        & (slot_index >= 0)
        & (rank < col("end_rank"))
    )
    sequence_id = col("first_sequence") + call_function(
        "div", slot_index, col("per_sequence")
    )
    offset = col("first_offset") + slot_index % col("per_sequence") * ranked["length"]
    return ranked.join(slots, join_condition, "left").select(
        "piece.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark document boundaries for an attention mask. Sequences are not padded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(pieces: DataFrame, num_shards: int) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting by shard to avoid skew on hot keys."""
    sharded = pieces.withColumn("shard", pmod(xxhash64("row_no"), lit(num_shards)))
    cumulative_window = Window.partitionBy("length").orderBy("shard")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .withColumn("earlier", F.sum("count").over(cumulative_window) - col("count"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("row_no")
    )
    return sharded.join(shard_offsets, ["length", "shard"], "left").select(
        "piece", "length", (col("earlier") + rank_in_shard - 1).alias("rank")
    )


def _build_slots(spark: SparkSession, plan: Mapping[Configuration, int]) -> DataFrame:
    """Return one row per configuration and length, with the range of piece ranks assigned to it."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for configuration, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, multiplicity in configuration:
            rank_range = next_rank[length], next_rank[length] + count * multiplicity
            rows.append((length, *rank_range, first_sequence, multiplicity, offset))
            next_rank[length], offset = rank_range[1], offset + length * multiplicity
        first_sequence += count
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return store_step(
        spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))
    ).rows


def _split_into_pieces(
    tokenizer: Broadcast, capacity: int, end_id: int, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    encoded_texts = text_encoder_for(tokenizer.value).encode(docs["text"])
    documents = [ids + pack_token_ids([end_id]) for ids in encoded_texts]
    token_counts = np.array([len(ids) // ID_BYTES for ids in documents])
    doc_indices, piece_indices = group_positions(-(-token_counts // capacity))
    piece_bytes = capacity * ID_BYTES
    yield pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            ),
            "ids": [
                ids[i : i + piece_bytes]
                for ids in documents
                for i in range(0, len(ids), piece_bytes)
            ],
        }
    )
