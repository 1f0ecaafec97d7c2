from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support.comparison import collect_sorted_rows
from tests.support.tables import make_df
from wardtalk.sources.keyed_table import KeyedTable, RevisedTable

SCHEMA = "id bigint, version int"


def newest(rows):
    return rows.groupBy("id").agg(F.max("version").alias("version"))


def test_merge_writes_only_batch_rows(spark, output_dir):
    table = KeyedTable(spark, output_dir, SCHEMA, newest)
    table.merge(spark.range(100_000).withColumn("version", lit(1)))
    files_before = set(Path(output_dir).rglob("part-*"))

    table.merge(spark.range(0, 100_000, 1000).withColumn("version", lit(2)))

    files_after = set(Path(output_dir).rglob("part-*"))
    assert files_before < files_after
    assert (
        sum(
            pq.read_metadata(part_file).num_rows
            for part_file in files_after - files_before
        )
        == 100
    )
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (1, 99_900),
        (2, 100),
    ]


def test_compaction_drops_stale_rows_and_recovers_from_interruption(
    spark, output_dir, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    table = KeyedTable(spark, output_dir, SCHEMA, newest, compact_every=2)
    for batch in ([(1, 1), (2, 1)], [(1, 2)]):
        table.merge(make_df(spark, SCHEMA, batch))
    assert collect_sorted_rows(table.stored_rows()) == [(1, 2), (2, 1)]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_note_state", raise_interrupted)
        table.compact()
    table.merge(make_df(spark, SCHEMA, [(2, 3)]))
    assert collect_sorted_rows(table.read()) == [(1, 2), (2, 3)]


def test_replace_keys_replaces_all_rows_for_matching_keys_only(spark, output_dir):
    table = RevisedTable(spark, output_dir, SCHEMA, "id")
    table.replace_keys(make_df(spark, SCHEMA, [(1, 1), (1, 2), (2, 1)]))
    table.replace_keys(make_df(spark, SCHEMA, [(1, 0)]))
    assert collect_sorted_rows(table.read()) == [(1, 0), (2, 1)]
