import pytest

from tests.support import brute_force
from tests.support.comparison import collect_sorted_rows
from tests.support.tables import make_df, make_texts_df
from wardtalk.operators import chunks
from wardtalk.operators.phrases import find_phrases

MODELS = {
    "one": {
        "a": "X",
        "b": "X",
        "c": "Y",
        "!": "X",
        "a b": "Z",
        "b c": "Z",
        "a b c a": "Z",
    },
    "two": {"b": "X", "c": "X", "😊": "X", "a a": "Z", "c - a": "Z"},
}
PIECES = ["a ", "A ", "b ", "B\t", "c ", "c", "d ", "😊", "-", " ", "!", ".", "\n"]
TEXTS = [*brute_force.random_texts(PIECES, 300), "a " * 301]


@pytest.fixture
def lexicon(spark):
    entries = [
        (model, *entry) for model, terms in MODELS.items() for entry in terms.items()
    ]
    return make_df(spark, "model_name string, term string, entity string", entries)


def expected_chunks():
    for text_id, text in enumerate(TEXTS):
        for model, entities in MODELS.items():
            for spans, entity in brute_force.chunks(text, entities):
                yield text_id, model, entity, spans


def test_chunks_are_maximal_token_runs_within_a_sentence(spark, lexicon):
    result = chunks.find_chunks(make_texts_df(spark, TEXTS), lexicon, ["id"])
    chunk_rows = [
        (*key, " ".join(span[2] for span in spans)) for *key, spans in expected_chunks()
    ]
    expected = sorted((*key, chunk, chunk.lower()) for *key, chunk in chunk_rows)
    assert (
        collect_sorted_rows(result, "id", "model_name", "ner_label", "chunk", "mention")
        == expected
    )


def test_chunk_spans_preserve_original_text_between_offsets(spark, lexicon):
    result = chunks.find_chunk_spans(make_texts_df(spark, TEXTS), lexicon, ["id"])
    expected = sorted(
        (
            text_id,
            model,
            entity,
            spans[0][0],
            spans[-1][1],
            TEXTS[text_id][spans[0][0] : spans[-1][1] + 1],
        )
        for text_id, model, entity, spans in expected_chunks()
    )
    columns = ["id", "model_name", "ner_label", "first_char", "last_char", "chunk"]
    assert collect_sorted_rows(result, *columns) == expected


def test_long_token_run_forms_single_chunk(spark, lexicon):
    result = chunks.find_chunk_spans(
        make_texts_df(spark, ["a " * 200_000]), lexicon, ["id"]
    )
    assert collect_sorted_rows(result, "first_char", "last_char", "last_token") == [
        (0, 399_998, 199_999)
    ]


def test_find_phrases_selects_leftmost_longest_match(spark, lexicon):
    result = find_phrases(make_texts_df(spark, TEXTS), lexicon, ["id"])
    expected = sorted(
        (text_id, model, *match)
        for text_id, text in enumerate(TEXTS)
        for model, terms in MODELS.items()
        for match in brute_force.match_phrases(text, set(terms))
    )
    columns = ["id", "model_name", "sentence_no", "first_token", "last_token", "term"]
    assert collect_sorted_rows(result, *columns) == expected


def test_mention_chunk_counts_are_case_insensitive(spark, lexicon):
    texts = make_texts_df(spark, ["A b, a  B, a"])
    result = chunks.find_mentions(texts, chunks.get_model_terms(lexicon, "one"), ["id"])
    assert collect_sorted_rows(result, "mention", "chunks") == [("a", 1), ("a b", 2)]


def test_text_with_model_name_is_tagged_only_by_that_model(spark, lexicon):
    texts = make_df(
        spark, "id int, model_name string, text string", [(0, "two", "a b c")]
    )
    result = chunks.find_chunks(texts, lexicon, ["id"])
    assert collect_sorted_rows(result, "model_name", "chunk") == [("two", "b c")]


def test_bio_tags_restart_at_entity_and_sentence_boundaries(spark, lexicon):
    texts = make_texts_df(spark, ["a b c d b\nb"])
    tags = chunks.bio_tags(texts, lexicon, ["id"], {"first": "one", "second": "two"})
    assert collect_sorted_rows(tags, "sentence_no", "token_no", "first", "second") == [
        (0, 0, "B-X", "O"),
        (0, 1, "I-X", "B-X"),
        (0, 2, "B-Y", "I-X"),
        (0, 3, "O", "O"),
        (0, 4, "B-X", "B-X"),
        (1, 0, "B-X", "B-X"),
    ]
