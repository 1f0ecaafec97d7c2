"""Post file parsing tests. All files are synthetic, and several are intentionally malformed."""

import random

from tests.support.comparison import collect_sorted_rows
from tests.support.tables import make_df, make_post_file
from wardtalk.sources.csv_files import read_csv_records
from wardtalk.sources.quarantine import filter_accepted, filter_rejected
from wardtalk.sources.tables import SCHEMAS

LINES = [
    "Contents|Sentiment|IDs",
    '"a|""b""\nc\r\nd\\"|good|@ann',
    "",
    "short",
    "1|2|3|4",
    ' x |""|',
]
BODY = "\n".join(LINES)
VALID_RECORDS = [(None, " x ", None), ("@ann", 'a|"b"\nc\r\nd\\', "good")]
PARSED_COLUMNS = ("handle", "contents", "original_sentiment")


def make_post_files_df(spark, *bodies):
    files = [make_post_file(file_id, body) for file_id, body in enumerate(bodies)]
    return make_df(spark, SCHEMAS["post_files"], files)


def test_read_csv_records_parses_files_independently_and_preserves_text(
    spark, tmp_path
):
    contents = {
        "lf.csv": BODY.encode(),
        "crlf.csv": "\r\n".join(LINES).encode("utf-8-sig"),
        "other.csv": b"\nIDs|Contents\n@bob|hello",
        "comma.csv": b"IDs,Contents\n@a,x",
        "latin.csv": "Contents\nfine\ncafé".encode("cp1252"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    records_df = read_csv_records(spark, str(tmp_path), ["contents"], "|")

    duplicated_records = [record for record in VALID_RECORDS for _ in range(2)]
    assert collect_sorted_rows(filter_accepted(records_df), *PARSED_COLUMNS) == [
        *duplicated_records,
        ("@bob", "hello", None),
    ]
    assert collect_sorted_rows(filter_rejected(records_df), "reason", "raw") == [
        *[("field_count", raw) for raw in ("1|2|3|4", "1|2|3|4", "short", "short")],
        ("missing_column", "IDs,Contents"),
        ("not_utf8", "Contents"),
    ]
