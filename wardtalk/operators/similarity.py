"""Exact nearest neighbours by cosine similarity.

Both inputs have an ``id`` and a non-zero ``embedding``. One is a fixed vocabulary, such as lexicon
terms; the other grows with the data and stays distributed. Tasks multiply blocks of vectors and
emit only their top matches, so the full cross join is never materialized.
"""

from collections import deque
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
)

from wardtalk.operators import cosine_blocks
from wardtalk.operators.joins import get_broadcast_limit
from wardtalk.operators.ranking import top_n_per_group

# Pickle by value so that executors need only numpy and Arrow, not this package.
cloudpickle.register_pickle_by_value(cosine_blocks)

TILE_ROWS = 100_000


def find_nearest_rows(vocabulary: DataFrame, df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest ``row_id`` per ``entry_id``, with ``similarity`` and rank (``place``)."""
    matches = _top_matches_per_block(vocabulary, df, k, for_each_entry=True)
    return top_n_per_group(matches, ["entry_id"], [desc("similarity"), "row_id"], k)


def find_nearest_entry(vocabulary: DataFrame, df: DataFrame) -> DataFrame:
    """Return the nearest ``entry_id`` (lowest on ties) and its ``similarity`` for each ``row_id``."""
    matches = _top_matches_per_block(vocabulary, df, 1, for_each_entry=False)
    return top_n_per_group(
        matches, ["row_id"], [desc("similarity"), "entry_id"], 1
    ).drop("place")


def _top_matches_per_block(
    vocabulary: DataFrame, df: DataFrame, k: int, for_each_entry: bool
) -> DataFrame:
    """Find the top matches within each block, broadcasting the vocabulary if it is small enough."""
    vocabulary, df = vocabulary.select("id", "embedding"), df.select("id", "embedding")
    entry_id_type, row_id_type = (dict(side.dtypes)["id"] for side in (vocabulary, df))
    schema = f"entry_id {entry_id_type}, row_id {row_id_type}, similarity double"

    def match_block(entries: pa.Table, block: pa.Table) -> pa.Table:
        return cosine_blocks.find_top_matches(entries, block, k, for_each_entry)

    entry_bytes = octet_length(col("id").cast("string")) + 8 * size("embedding")
    if (vocabulary.agg(F.sum(entry_bytes)).first()[0] or 0) > get_broadcast_limit(
        vocabulary
    ):
        entry_tiles, row_tiles = _group_into_tiles(vocabulary, df)
        return entry_tiles.cogroup(row_tiles).applyInArrow(match_block, schema)

    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary.toArrow())

    def merge_top_matches(acc: pa.Table, matches: pa.Table) -> pa.Table:
        return cosine_blocks.top_matches_per_entry(pa.concat_tables([acc, matches]), k)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            match_block(broadcast_vocabulary.value, pa.Table.from_batches([batch]))
            for batch in batches
        )
        if for_each_entry:
            # Keep a running top-k per entry and emit it once, at the end of the partition.
            results = deque(accumulate(results, merge_top_matches), maxlen=1)
        for matches in results:
            yield from matches.to_batches()

    return df.mapInArrow(match_batches, schema)


def _group_into_tiles(vocabulary: DataFrame, df: DataFrame) -> list:
    """Replicate and group both sides so each entry block is paired with each row block exactly once."""
    num_entry_blocks, num_row_blocks = (
        side.count() // TILE_ROWS + 1 for side in (vocabulary, df)
    )
    sides = [
        (vocabulary, "entry_block", num_entry_blocks, "row_block", num_row_blocks),
        (df, "row_block", num_row_blocks, "entry_block", num_entry_blocks),
    ]
    return [
        side.withColumn(block_col, pmod(F.hash("id"), lit(num_blocks)))
        .withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
        .groupBy("entry_block", "row_block")
        for side, block_col, num_blocks, other_block_col, num_other_blocks in sides
    ]
