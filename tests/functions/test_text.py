from tests.support.tables import evaluate
from wardtalk.functions import text


def test_only_straight_double_quotes_are_stripped(spark):
    values = ['say "hi"', "“curly” it's", '""', None]
    assert evaluate(spark, text.strip_quotes, values) == [
        "say hi",
        "“curly” it's",
        "",
        None,
    ]


def test_words_are_tokenized_before_lowercasing(spark):
    # Lowercasing the dotted capital I adds a combining mark, which is not a letter.
    words = evaluate(
        spark,
        lambda value: text.extract_lowercase_matches(value, text.WORD),
        ["İLAÇ 5MG"],
    )
    assert words == [["i̇laç", "5mg"]]


def test_url_extraction_excludes_trailing_punctuation(spark):
    post = "(see https://a.example/x?y=1). http://b.example, http://"
    urls = evaluate(spark, lambda value: text.extract_matches(value, text.URL), [post])
    assert urls == [["https://a.example/x?y=1", "http://b.example"]]


def test_words_within_edit_distance_one_share_a_key(spark):
    words = ["zorvex", "zorvx", "zorvexx", "zörvex", "zrovxe"]
    drug_keys, *variant_keys = map(set, evaluate(spark, text.one_edit_keys, words))
    assert [bool(drug_keys & keys) for keys in variant_keys] == [
        True,
        True,
        True,
        False,
    ]
