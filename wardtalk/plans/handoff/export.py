"""Export the post archive in the CSV layouts exchanged between jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardtalk.operators.joins import union_all
from wardtalk.operators.posts import deduplicate_posts
from wardtalk.session import run_concurrently
from wardtalk.sources.formats import COMMA_CSV, HEADERLESS_PIPE_CSV, PIPE_CSV
from wardtalk.sources.storage import materialize, new_shared_path
from wardtalk.sources.tables import read_table

LAYOUTS = {"pipe": PIPE_CSV, "comma": COMMA_CSV, "pipe_headerless": HEADERLESS_PIPE_CSV}
EXPORTED_COLUMNS = ("author_name", "handle", "stakeholder_categories", "contents")


def export_posts_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated posts to ``export/<layout>`` in each layout and return the rows read back.

    The round trip preserves all values, except that empty strings become null.
    """
    output_dir = output_dir or new_shared_path(spark, "export")
    posts = materialize(
        deduplicate_posts(read_table(spark, data_dir, "posts"), *EXPORTED_COLUMNS)
    )

    def export(layout: str) -> DataFrame:
        path = f"{output_dir}/export/{layout}"
        LAYOUTS[layout].writer(posts).save(path)
        roundtrip_df = LAYOUTS[layout].read(spark, path, posts.schema.toDDL())
        return roundtrip_df.select(lit(layout).alias("layout"), "*")

    return union_all(
        run_concurrently(spark, *[partial(export, layout) for layout in LAYOUTS])
    )
