"""File formats used to exchange data between jobs: Parquet and three CSV dialects."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardtalk.sources.storage import exists
from wardtalk.sources.tables import create_empty_df

# Multiline CSV files aren't splittable across tasks, so keep them small.
CSV_RECORDS_PER_FILE = 500_000
# RFC 4180 in UTF-8. Spark's defaults would escape with backslashes, drop NUL characters next to
# quotes, trim values and split records at line breaks.
LOSSLESS_CSV = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Format:
    """A Spark data source and the options needed to round-trip data through it."""

    source: str
    options: Mapping[str, str | int | bool] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for this format in overwrite mode."""
        return df.write.format(self.source).options(**self.options).mode("overwrite")

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read job output with ``schema``, or return an empty DataFrame if ``path`` is missing."""
        if not exists(spark, path):
            return create_empty_df(spark, schema)
        reader = spark.read.format(self.source).options(**self.options).schema(schema)
        return reader.load(path).select(StructType.fromDDL(schema).names)


def _csv_format(separator: str, header: bool) -> Format:
    """Build a CSV format. Nulls and empty strings are written as empty fields and read as null."""
    return Format(
        "csv",
        {
            **LOSSLESS_CSV,
            "sep": separator,
            "header": header,
            "lineSep": "\n",
            "emptyValue": "",
            "enforceSchema": False,
            "mode": "FAILFAST",
            "maxRecordsPerFile": CSV_RECORDS_PER_FILE,
        },
    )


PARQUET = Format("parquet")
PIPE_CSV = _csv_format("|", header=True)
COMMA_CSV = _csv_format(",", header=True)
HEADERLESS_PIPE_CSV = _csv_format("|", header=False)

# Mappings from internal column names to CSV header names, in file order.
POST_HEADER = {
    "author_name": "name",
    "handle": "IDs",
    "stakeholder_categories": "stakeholder_categories",
    "contents": "Contents",
    "posted": "date",
}
ENTITY_HEADER = {
    "handle": "IDs",
    "contents": "Contents",
    "chunk": "chunk",
    "ner_label": "ner_label",
}


def alias_to_header(header: Mapping[str, str]) -> list[Column]:
    """Return the mapped columns, aliased to their CSV header names."""
    return [col(column).alias(name) for column, name in header.items()]
