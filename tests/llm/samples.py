"""Sample corpora and test helpers. All texts, addresses and credentials in these tests are fake."""

import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import make_arrow_table, make_df
from wardtalk.llm.corpus import DOCUMENTS_SCHEMA
from wardtalk.llm.pretokens import PRETOKEN_PATTERN, parse_ranks
from wardtalk.llm.vocabularies import BYTE_BPE_FILE, get_tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\f\r ",
    "one",
    "no\u00a0break and\u2003wide\u0085spaces \x1c here",
    "naïve café 日本語のテキスト 🙂🙂 e\u0301 İΣ",
    "it's we'll they're 'quoted' 12345 3.14 <|endoftext|>  \n\n  end  ",
    "a\r\nb\r\n\r\na\r\nb\r\n",
]
# Column names the operators use internally, for testing name collisions.
INTERNAL_COLUMN_NAMES = (
    "row hash start end variant first count key digest node group name spans words bucket "
    "size rank shard row_no chunk copies"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {
            name: lit(f"my {name}")
            for name in (*INTERNAL_COLUMN_NAMES, "a.b", *extra_names)
        }
    )


def assert_preserves_conflicting_columns(rows: Sequence[dict]) -> None:
    assert rows and all(
        row[name] == f"my {name}"
        for row in rows
        for name in (*INTERNAL_COLUMN_NAMES, "a.b")
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def random_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    letters = "ghijklmnopqrstuvwé"
    return [
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def random_prose(seed: int, num_words: int = 60) -> str:
    return " ".join(random_words(seed, num_words))


def random_lookahead_text(rng: random.Random, num_fragments: int) -> str:
    """Generate random text whose pre-token boundaries depend on lookahead."""
    alphabet = [*"'resl", "'ll", *"  \n1!é🙂", "word", "\u00a0"]
    return "".join(rng.choices(alphabet, k=num_fragments))


def read_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def write_documents(data_dir: Path, rows: Iterable[tuple]) -> str:
    document_rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, document_rows),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


@cache
def whole_text_encoding() -> tiktoken.Encoding:
    ranks = parse_ranks(Path(get_tokenizer_path(BYTE_BPE_FILE)).read_bytes())
    return tiktoken.Encoding(
        "test",
        pat_str=PRETOKEN_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
