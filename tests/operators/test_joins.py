import pytest
from pyspark.sql.functions import col, least, lit

from tests.support.comparison import collect_sorted_rows
from tests.support.tables import make_df
from wardtalk.operators.joins import lookup_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    # Hashing skips nulls, so ("a", None) and (None, "a") have the same hash.
    keys = [("a", "b"), ("a", None), (None, "a"), (None, None), ("", "")]
    df = make_df(spark, "one string, two string", [*keys, ("a", "b"), ("b", "a")])
    lookup_df = make_df(
        spark, "one string, two string, n int", [(*key, 1) for key in keys]
    )
    join_keys = ["one", "two"]
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, join_keys, how)
    ) == collect_sorted_rows(df.join(lookup_df, join_keys, how))


def test_skew_join_applies_when_lookup_is_grouped_by_join_key(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 50_000, 1, 8).withColumn(
        "key", least(col("id"), lit(1000))
    )

    joined = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")

    assert joined.toArrow().num_rows == 50_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out
