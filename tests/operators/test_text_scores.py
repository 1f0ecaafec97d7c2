from tests.support.comparison import collect_sorted_rows
from tests.support.tables import POLARITIES, make_df, make_texts_df
from wardtalk.operators.embeddings import encode_texts
from wardtalk.operators.polarity import score_documents, score_texts
from wardtalk.sources.tables import SCHEMAS


def test_sentiment_is_sign_of_summed_polarity(spark):
    texts = make_texts_df(spark, ["GOOD, good but awful", "not awful", "goodish", " "])
    assert collect_sorted_rows(
        score_texts(texts, make_df(spark, SCHEMAS["polarity_lexicon"], POLARITIES))
    ) == [
        (0, 2, 1, 1, "positive"),
        (1, 0, 1, -3, "negative"),
        (2, 0, 0, 0, "neutral"),
        (3, 0, 0, 0, "neutral"),
    ]


def test_scores_long_document_without_truncation(spark):
    long_text = "good good good awful awful " * 40_000 + "awful"
    lexicon = make_df(spark, SCHEMAS["polarity_lexicon"], POLARITIES)
    scored = score_documents(make_texts_df(spark, [long_text, " "]), lexicon)
    assert collect_sorted_rows(scored, "id", "document", "score") == [
        (0, long_text, -3),
        (1, " ", 0),
    ]


def test_text_embedding_is_mean_of_in_vocabulary_token_vectors(spark):
    word_vectors = [("up", [3.0] * 4), ("flat", [0.0] * 4)]
    texts = make_texts_df(spark, ["Up up flat unknown!", "unknown", " "])
    assert collect_sorted_rows(
        encode_texts(texts, make_df(spark, SCHEMAS["word_vectors"], word_vectors))
    ) == [
        (0, 5, 3, [2.0] * 4),
        (1, 1, 0, None),
        (2, 0, 0, None),
    ]
