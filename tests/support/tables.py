"""Builders for small test tables. All names, drugs, posts and URLs are synthetic."""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardtalk.sources.tables import SCHEMAS, table_path

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2024, 2, day) for day in range(12, 16))
POST_FILE_HEADER = "name|IDs|stakeholder_categories|Contents|date"
ENTITY_FILE_HEADER = "IDs|Contents|chunk|ner_label"


def make_lexicon_entry(
    model_name: str, term: str, entity: str, added_in: int = 1
) -> dict:
    return {
        "model_name": model_name,
        "term": term,
        "entity": entity,
        "added_in": added_in,
    }


LEXICON = [
    make_lexicon_entry("ner_diseases", "acute", "Disease"),
    make_lexicon_entry("ner_diseases", "asthma", "Disease"),
    make_lexicon_entry("ner_posology", "zorvex", "DRUG"),
    make_lexicon_entry("ner_posology", "melabin", "DRUG"),
    make_lexicon_entry("ner_posology", "10", "STRENGTH"),
    make_lexicon_entry("ner_posology", "mg", "STRENGTH"),
    make_lexicon_entry("ner_posology", "daily", "FREQUENCY"),
    make_lexicon_entry("ner_clinical", "rash", "PROBLEM"),
    make_lexicon_entry("ner_clinical", "asthma", "PROBLEM"),
]
POLARITIES = [{"word": "good", "polarity": 2}, {"word": "awful", "polarity": -3}]
LOOKUP_TABLES = {"entity_lexicon": LEXICON, "polarity_lexicon": POLARITIES}


def at(day: date, hours: float = 0, **timedelta_kwargs: float) -> datetime:
    return datetime(day.year, day.month, day.day) + timedelta(
        hours=hours, **timedelta_kwargs
    )


def day_hash(day: date, suffix: str = "") -> str:
    return sha256(f"{day}T00:00:00_{day}T23:59:59{suffix}".encode()).hexdigest()


def post(
    post_id: int, contents: str | None = "hello", day: date = MONDAY, **columns
) -> dict:
    defaults = {
        "collection_name": "heart",
        "lang": "en",
        "author_name": "Ann",
        "handle": "@ann",
    }
    time_columns = {
        "batch_date": day,
        "posted_at": at(day, 8),
        "received_at": at(day, 9),
    }
    return (
        {"post_id": post_id, "contents": contents} | defaults | time_columns | columns
    )


def make_response(
    response_id: int, body: dict | str | None, day: date = MONDAY, **columns
) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    defaults = {"account_id": 1, "batch_date": day, "fetched_at": at(day, 26)}
    return {"response_id": response_id, "body": text} | defaults | columns


def make_post_file(
    file_id: int, body: str | None, day: date = MONDAY, **columns
) -> dict:
    defaults = {
        "account_id": 1,
        "file_name": f"{day_hash(day)}.csv",
        "landed_at": at(day, 26),
    }
    return {"file_id": file_id, "batch_date": day, "body": body} | defaults | columns


def make_landed_file(path: str, content: str | bytes, day: date = MONDAY) -> dict:
    """Build a row for a file that landed at 02:00 on the day after ``day``."""
    content = content.encode() if isinstance(content, str) else content
    return {"path": path, "modified_at": at(day, 26), "content": content}


def tweet(text: str | None, **user_overrides) -> dict:
    author = {"display_name": "Ann", "screen_name": "ann"} | user_overrides
    return {
        "timestamp": "2024-02-12T08:30:00Z",
        "tweet": {"text": text, "user": author},
    }


def tweets(*texts: str) -> dict:
    return {"tweets": [tweet(text) for text in texts]}


def make_person(name: str | None, rank: object = 50, **user_overrides) -> dict:
    defaults = {"display_name": name, "hsg_score": 1, "profile_image": "a.png"}
    return {"influence_rank": rank, "user": defaults | user_overrides}


def make_link(
    url: str | None,
    resolved_url: str | None = "https://site.example/",
    **meta_overrides,
) -> dict:
    metadata = {"title": "Title", "description": "About"} | meta_overrides
    return {"url": url, "resolved_url": resolved_url, "meta": metadata}


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_texts_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return make_df(spark, "id int, text string", enumerate(texts))


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type="string",
) -> list:
    """Apply a column function to each value and return the results."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def write_table(path: str, table_name: str, rows: Iterable[dict]) -> None:
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(target_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables. Omitted tables default to ``LOOKUP_TABLES``, or else are empty."""
    for name in SCHEMAS:
        write_table(
            table_path(str(target_dir), name),
            name,
            (LOOKUP_TABLES | tables).get(name, []),
        )
    return str(target_dir)


def extend_tables(source: str, target_dir: Path, **extra_rows: Iterable[dict]) -> str:
    """Copy all input tables to ``target_dir``, appending any extra rows given for each table."""
    for name, schema in SCHEMAS.items():
        extra_table = make_arrow_table(schema, extra_rows.get(name, []))
        source_table = pq.read_table(
            table_path(source, name), columns=extra_table.column_names
        )
        combined_table = pa.concat_tables(
            [source_table.cast(extra_table.schema), extra_table]
        )
        pq.write_table(combined_table, table_path(str(target_dir), name))
    return str(target_dir)
