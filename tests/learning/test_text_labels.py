from datetime import timedelta

import pytest

from tests.support.comparison import read_csv_rows, collect_sorted_rows
from tests.support.tables import (
    MONDAY,
    TUESDAY,
    make_landed_file,
    post,
    make_post_file,
    make_response,
    tweets,
)
from wardtalk.learning.named_models import apply_saved_sentiment_model, label_csv_files
from wardtalk.learning.pretrained import pretrained_sentiment
from wardtalk.learning.text_labels import (
    learned_sentiment,
    learned_stakeholders,
    train_sentiment,
)
from wardtalk.plans.collection.collectors import collect_posts

NEXT_MONDAY = MONDAY + timedelta(days=7)


@pytest.mark.parametrize(
    ("job", "truth", "prediction", "folder", "least_gain"),
    [
        (learned_sentiment, "original_sentiment", "sentiment", "sentiment_model", 0.15),
        (learned_stakeholders, "known_category", "category", "stakeholder_model", 0.2),
    ],
)
def test_models_beat_majority_class_baseline_on_held_out_days(
    spark, odd_sample_dir, output_dir, job, truth, prediction, folder, least_gain
):
    labelled_pdf = job(spark, odd_sample_dir, output_dir).toArrow().to_pandas()

    assert labelled_pdf["post_id"].is_unique
    assert set(labelled_pdf[prediction]) <= set(labelled_pdf[truth].dropna())
    held_out_pdf = labelled_pdf[labelled_pdf["is_recent"] & labelled_pdf[truth].notna()]
    accuracy = (held_out_pdf[truth] == held_out_pdf[prediction]).mean()
    assert (
        accuracy - held_out_pdf[truth].value_counts(normalize=True).max() >= least_gain
    )
    metrics_df = spark.read.json(f"{output_dir}/{folder}/held_out")
    assert collect_sorted_rows(metrics_df, "posts", "accuracy") == [
        (len(held_out_pdf), pytest.approx(accuracy))
    ]


def test_held_out_labels_do_not_leak_into_predictions(spark, make_tables):
    train_posts = [
        post(1, "good", sentiment="Positive "),
        post(2, "awful", sentiment="negative"),
    ]
    held_out_posts = [
        post(n, '"good"', NEXT_MONDAY, sentiment="negative") for n in range(3, 9)
    ]

    labelled_df = learned_sentiment(
        spark, make_tables(posts=[*train_posts, *held_out_posts, post(9, None)])
    )

    (_, *good_pred), (_, *awful_pred), *held_out_rows = collect_sorted_rows(
        labelled_df, "post_id", "sentiment", "confidence"
    )
    assert (good_pred[0], awful_pred[0]) == ("positive", "negative")
    assert held_out_rows == [(n, *good_pred) for n in range(3, 9)]


def test_predicts_default_label_without_training_data(spark, make_tables):
    data_dir = make_tables(
        posts=[post(1, sentiment="positive", stakeholder_categories="Doctor")]
    )
    assert collect_sorted_rows(learned_sentiment(spark, data_dir)) == [
        (1, True, "positive", "neutral", 1 / 3)
    ]
    assert collect_sorted_rows(learned_stakeholders(spark, data_dir)) == [
        (1, True, "Doctor", None)
    ]


def test_predicts_high_cardinality_categories(spark, make_tables):
    posts = [
        post(n, f"about topic{n}", stakeholder_categories=f"Group {n}")
        for n in range(1500)
    ]
    data_dir = make_tables(posts=[*posts, post(1500, "topic7", NEXT_MONDAY)])

    predicted = collect_sorted_rows(
        learned_stakeholders(spark, data_dir), "post_id", "category"
    )

    assert predicted == [*[(n, f"Group {n}") for n in range(1500)], (1500, "Group 7")]


def test_named_model_labels_landed_files_and_is_reused_on_collector_output(
    spark, make_tables, output_dir
):
    files = [
        make_landed_file(
            "a.csv", '\ufeffSentiment|Contents\nNeutral|"""good"""\n|\nshort\n'
        ),
        make_landed_file("in/b.csv", "Contents\nawful\nawful\n"),
        make_landed_file("c.csv", "Contents\ncafé".encode("cp1252")),
        make_landed_file("d.json", "Contents\ngood"),
    ]
    posts = [
        post(1, "good", sentiment="positive"),
        post(2, "awful", sentiment="negative"),
    ]

    data_dir = make_tables(posts=posts, landed_files=files)
    assert collect_sorted_rows(
        apply_saved_sentiment_model(spark, data_dir, output_dir, "mood/v1")
    ) == [
        ("a.csv", "good", "Neutral", "positive"),
        *[("in/b.csv", "awful", None, "negative")] * 2,
    ]
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/labelled_quarantine"), "path", "reason"
    )
    assert quarantined == [("a.csv", "field_count"), ("c.csv", "not_utf8")]

    responses = [
        make_response(1, tweets("so good")),
        make_response(2, tweets("awful"), TUESDAY),
    ]
    new_data_dir = make_tables(post_responses=responses)
    collect_posts(spark, new_data_dir, output_dir)
    models_dir = f"{output_dir}/models"
    posts_dir = f"{output_dir}/posts"
    label_csv_files(
        spark, new_data_dir, models_dir, "mood/v1", output_dir, posts_dir, MONDAY
    )
    assert read_csv_rows(f"{output_dir}/labelled", None) == [("so good", "positive")]


@pytest.mark.parametrize("width", [8, 200])
def test_saved_neural_model_generalizes_to_unseen_words(
    spark, make_tables, output_dir, width
):
    polarities = {"good": 1.0, "fine": 0.9, "awful": -1.0, "grim": -0.9}
    data_dir = make_tables(
        posts=[
            post(1, "good", sentiment="positive"),
            post(2, "awful", sentiment="negative"),
            post(3, "grim", NEXT_MONDAY, sentiment="negative"),
        ],
        post_files=[make_post_file(1, "Contents\nFine\ngrim day\n")],
        word_vectors=[
            (word, [0.0] * (width - 1) + [polarity])
            for word, polarity in polarities.items()
        ],
    )

    metrics_df = train_sentiment(spark, data_dir, f"{output_dir}/model", neural=True)
    pretrained_sentiment(spark, data_dir, f"{output_dir}/model", output_dir)

    assert collect_sorted_rows(metrics_df, "posts", "accuracy") == [(1, 1.0)]
    output_rows = read_csv_rows(f"{output_dir}/sentiment/batch_date={MONDAY}", None)
    assert output_rows == [("Fine", "positive"), ("grim day", "negative")]
    mismatched_vectors_dir = make_tables(word_vectors=[("good", [1.0] * 3)])
    with pytest.raises(ValueError, match=f"vectors of {width} values"):
        pretrained_sentiment(spark, mismatched_vectors_dir, f"{output_dir}/model")
