from tests.support.tables import evaluate
from wardtalk.functions import labels


def test_join_categories_preserves_order_and_returns_null_for_empty_array(spark):
    category_lists = [["B", "A", "B"], [""], [], None]
    joined = evaluate(spark, labels.join_categories, category_lists, "array<string>")
    assert joined == ["B , A , B", "", None, None]


def test_distinct_categories_defaults_to_unknown(spark):
    category_lists = [["B", "", "B", "b"], ["", None], None]
    distinct = evaluate(
        spark, labels.distinct_categories, category_lists, "array<string>"
    )
    assert distinct == [["B", "b"], ["unknown"], ["unknown"]]


def test_extracts_normalized_host_from_url(spark):
    expected = {
        "HTTPS://WWW.Site.Example:8080/a": "site.example",
        "http://www.www.example?q": "www.example",
        "https://site.example#top": "site.example",
        "https:///path": None,
        "https://www.": None,
        "ftp://site.example": None,
        " https://site.example": None,
    }
    assert evaluate(spark, labels.host, expected) == list(expected.values())
