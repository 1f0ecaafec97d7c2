import pytest

from tests.support.comparison import assert_matches_sql, collect_sorted_rows
from tests.support.tables import (
    LEXICON,
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_lexicon_entry,
    post,
)
from wardtalk.plans.archive import annotation, backfill, retag, selection, sql
from wardtalk.plans.reports.entities import entity_daily_counts, top_entities
from wardtalk.sources.storage import list_names
from wardtalk.sources.tables import read_table

REFERENCE_QUERIES = {
    selection.select_yesterday_posts: sql.YESTERDAY_POSTS,
    selection.clean_post_text: sql.CLEAN_POSTS,
    selection.late_arrival_report: sql.LATE_ARRIVALS,
    selection.post_volume_rollup: sql.POST_VOLUMES,
    annotation.annotate_posts: sql.POST_ANNOTATIONS,
    annotation.split_sentences: sql.POST_SENTENCES,
    annotation.tokenize_posts: sql.POST_TOKENS,
    annotation.token_vectors: sql.TOKEN_VECTORS,
    annotation.tag_tokens: sql.TOKEN_TAGS,
    annotation.entity_chunks: sql.ENTITY_CHUNKS,
    annotation.phrase_entities: sql.PHRASE_ENTITIES,
    annotation.post_vectors: sql.POST_VECTORS,
    annotation.post_sentiment: sql.POST_SENTIMENT,
    annotation.flatten_annotations: sql.FLAT_ANNOTATIONS,
    backfill.backfill_entities: sql.BACKFILL_LEDGER,
    retag.retag_after_lexicon_release: sql.RETAGGED_CHUNKS,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_jobs_match_reference_sql(spark, odd_sample_dir, job):
    assert_matches_sql(
        job(spark, odd_sample_dir), odd_sample_dir, REFERENCE_QUERIES[job]
    )


def test_restarted_backfill_skips_completed_days_and_overwrites_partial_partition(
    spark, make_tables, output_dir, monkeypatch
):
    posts = [post(1, "rash"), post(2, "rash. Rash", TUESDAY), post(3, None, WEDNESDAY)]
    data_dir = make_tables(
        posts=posts, entity_lexicon=[make_lexicon_entry("clinical", "rash", "PROBLEM")]
    )
    original_replace = backfill.replace_partitions

    def fail_after_partial_write(chunks, path, columns, partitions, **kwargs):
        original_replace(
            chunks.filter("sentence_no = 0"), path, columns, partitions, **kwargs
        )
        if (str(TUESDAY), "clinical") in partitions:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "replace_partitions", fail_after_partial_write)
        backfill.backfill_entities(spark, data_dir, output_dir, days_per_step=1)
    monday_partition = (
        f"{output_dir}/backfill/chunks/batch_date={MONDAY}/model_name=clinical"
    )
    files_before = list_names(spark, monday_partition)

    ledger = backfill.backfill_entities(spark, data_dir, output_dir)

    assert files_before and list_names(spark, monday_partition) == files_before
    assert collect_sorted_rows(ledger) == [
        (MONDAY, "clinical", 1, 1, 1),
        (TUESDAY, "clinical", 1, 1, 2),
        (WEDNESDAY, "clinical", 1, 0, 0),
    ]


def test_backfill_and_resumed_retag_match_full_recompute(
    spark, make_tables, output_dir, monkeypatch
):
    posts = [
        post(1, "severe asthma"),
        post(2, "daily"),
        post(3, "rash", TUESDAY),
        post(4, "10 mg"),
    ]
    unchanged_entries = [
        entry for entry in LEXICON if entry["term"] not in ("rash", "daily")
    ]
    new_entries = [
        make_lexicon_entry("ner_diseases", "severe", "Disease"),
        make_lexicon_entry("ner_posology", "daily", "DURATION"),
    ]
    release_dir = make_tables(
        posts=posts, entity_lexicon=unchanged_entries + new_entries
    )
    backfill.backfill_entities(spark, make_tables(posts=posts), output_dir)
    original_replace = backfill.replace_partitions

    def fail_after_merge(*args, **kwargs):
        original_replace(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "replace_partitions", fail_after_merge)
        retag.retag_after_lexicon_release(spark, release_dir, output_dir)
    with pytest.raises(ValueError, match="finished"):
        top_entities(spark, release_dir, backfill_dir=output_dir)
    changes = retag.retag_after_lexicon_release(spark, release_dir, output_dir)

    source_tables = [
        read_table(spark, release_dir, name) for name in ("posts", "entity_lexicon")
    ]
    stored_chunks = backfill.ChunkStore(spark, output_dir).chunks()
    assert collect_sorted_rows(stored_chunks) == collect_sorted_rows(
        backfill.build_chunk_rows(*source_tables)
    )
    for report in (entity_daily_counts, top_entities):
        backfill_report = report(spark, release_dir, backfill_dir=output_dir)
        assert collect_sorted_rows(backfill_report) == collect_sorted_rows(
            report(spark, release_dir)
        )
    assert collect_sorted_rows(changes.drop("model_name")) == [
        (1, "Disease", "asthma", 1, 0),
        (1, "Disease", "severe asthma", 0, 1),
        (2, "DURATION", "daily", 0, 1),
        (2, "FREQUENCY", "daily", 1, 0),
        (3, "PROBLEM", "rash", 1, 0),
    ]


def test_retag_applies_skipped_lexicon_releases(spark, make_tables, output_dir):
    terms = ["itch", "rash", "cough", "fever"]
    releases = [
        make_lexicon_entry("clinical", term, "PROBLEM", version)
        for version, term in enumerate(terms)
    ]

    def run_retag(lexicon):
        data_dir = make_tables(posts=map(post, range(4), terms), entity_lexicon=lexicon)
        return collect_sorted_rows(
            retag.retag_after_lexicon_release(spark, data_dir, output_dir), "mention"
        )

    assert run_retag(releases[:2]) == [("rash",)]
    assert run_retag(releases) == [("cough",), ("fever",)]


def test_backfill_resumed_after_release_does_not_mix_lexicon_versions(
    spark, make_tables, output_dir
):
    posts = [post(1, "rash, itch"), post(2, "rash, itch", TUESDAY)]
    backfill.backfill_entities(spark, make_tables(posts=posts), output_dir, [MONDAY])
    lexicon = [make_lexicon_entry("skin", term, "PROBLEM") for term in ("rash", "itch")]

    release_dir = make_tables(posts=posts, entity_lexicon=lexicon)
    ledger = backfill.backfill_entities(spark, release_dir, output_dir)

    assert collect_sorted_rows(ledger) == [
        (MONDAY, "skin", 1, 1, 2),
        (TUESDAY, "skin", 1, 1, 2),
    ]
    assert backfill.ChunkStore(spark, output_dir).chunks().count() == 4
