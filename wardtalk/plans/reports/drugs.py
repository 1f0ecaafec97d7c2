"""Drug reports. A drug is identified by the ``mention`` of a DRUG chunk from the posology model.

When ``backfill_dir`` is set, reports read the chunks stored there instead of the post text.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    last,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from wardtalk.functions.days import week_start
from wardtalk.functions.labels import author, collection, sentiment_counts
from wardtalk.operators.chunks import (
    CLINICAL_MODEL,
    DRUG,
    POSOLOGY_MODEL,
    PROBLEM,
    get_drug_terms,
    find_chunks,
    label_tokens,
    merge_runs,
    get_model_terms,
)
from wardtalk.operators.joins import lookup_join
from wardtalk.operators.polarity import attach_polarity, with_sentiment
from wardtalk.operators.posts import POST_KEY, post_texts
from wardtalk.operators.sequences import with_previous
from wardtalk.operators.tokens import sentence_tokens
from wardtalk.plans.reports.mentions import post_mentions
from wardtalk.sources.storage import materialize
from wardtalk.sources.tables import Days, read_table

REGIMEN_PARTS = ("strength", "dosage", "form", "route", "frequency", "duration")

_DRUGS = (POSOLOGY_MODEL, DRUG)
_PROBLEMS = (CLINICAL_MODEL, PROBLEM)


def drug_share_of_voice(
    spark: SparkSession, data_dir: str, backfill_dir: str | None = None
) -> DataFrame:
    """Compute each drug's weekly and previous-week share of drug mentions per collection."""
    week_col = week_start("batch_date").alias("week_start")
    posts = read_table(spark, data_dir, "posts")
    group_cols = ["week_start", "collection_name"]
    counts = materialize(
        post_mentions(
            spark,
            data_dir,
            backfill_dir,
            posts,
            week_col,
            collection(),
            labels=[_DRUGS],
        )
        .groupBy(*group_cols, col("mention").alias("drug"))
        .agg(count("*").alias("posts"))
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("posts").alias("total"))
    prev_week_window = (
        Window.partitionBy("collection_name", "drug")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        lookup_join(counts, totals, group_cols)
        .withColumn("share", col("posts") / col("total"))
        .withColumn(
            "previous_share", coalesce(F.max("share").over(prev_week_window), lit(0.0))
        )
        .drop("total")
    )


def drug_sentiment(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Aggregate sentence-level sentiment over the sentences that mention each drug."""
    tokens = sentence_tokens(post_texts(read_table(spark, data_dir, "posts", days)))
    tokens = attach_polarity(tokens, read_table(spark, data_dir, "polarity_lexicon"))
    sentence_key = [*POST_KEY, "sentence_no"]
    is_drug = col("ner_label").isNotNull()
    tokens = label_tokens(tokens, _read_drug_terms(spark, data_dir), "left")
    scored = with_sentiment(
        tokens.filter(is_drug | col("polarity").isNotNull()), sentence_key
    )
    return (
        merge_runs(scored.filter(is_drug), POST_KEY)
        .select(*sentence_key, col("mention").alias("drug"), "score", "sentiment")
        .distinct()
        .groupBy("drug")
        .agg(
            count("*").alias("sentences"),
            *sentiment_counts(),
            avg("score").alias("mean_score"),
        )
    )


def drug_problem_signals(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    min_posts: int = 3,
    backfill_dir: str | None = None,
) -> DataFrame:
    """Measure disproportionate drug-problem co-occurrence to find potential drug safety signals.

    ``reporting_ratio`` is the proportional reporting ratio (PRR): the problem's rate in posts that
    mention the drug, divided by its rate in posts that mention only other drugs.
    """
    posts = read_table(spark, data_dir, "posts", days)

    def collect_mentions(label: str) -> Column:
        return sort_array(collect_set(when(col("ner_label") == label, col("mention"))))

    # Aggregate posts with the same drugs and problems, such as reposts, into one weighted report.
    reports = materialize(
        post_mentions(spark, data_dir, backfill_dir, posts, labels=[_DRUGS, _PROBLEMS])
        .groupBy(*POST_KEY)
        .agg(
            collect_mentions(DRUG).alias("drugs"),
            collect_mentions(PROBLEM).alias("problems"),
        )
        .filter(size("drugs") > 0)
        .groupBy("drugs", "problems")
        .agg(count("*").alias("posts"))
    )
    drug_reports = reports.withColumn("drug", explode("drugs"))
    drug_counts = drug_reports.groupBy("drug").agg(F.sum("posts").alias("drug_posts"))
    problem_counts = (
        reports.withColumn("problem", explode("problems"))
        .groupBy("problem")
        .agg(F.sum("posts").alias("problem_posts"))
    )
    pair_counts = (
        drug_reports.withColumn("problem", explode("problems"))
        .groupBy("drug", "problem")
        .agg(F.sum("posts").alias("both_posts"))
        .filter(col("both_posts") >= min_posts)
    )
    count_without_drug = reports.agg(F.sum("posts")).scalar() - col("drug_posts")
    rate_with_drug = col("both_posts") / col("drug_posts")
    rate_without_drug = try_divide("other_posts", count_without_drug)
    return (
        lookup_join(
            lookup_join(pair_counts, drug_counts, "drug"), problem_counts, "problem"
        )
        .withColumn("other_posts", col("problem_posts") - col("both_posts"))
        .withColumn("reporting_ratio", try_divide(rate_with_drug, rate_without_drug))
        .drop("problem_posts")
    )


def drug_regimens(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Extract strength, dosage, form, route, frequency and duration, one row per drug mention.

    Each attribute chunk is assigned to the nearest drug in its sentence, with ties going to the
    earlier drug. If a drug has several chunks with the same label, the first is used.
    """
    terms = get_model_terms(
        read_table(spark, data_dir, "entity_lexicon"), POSOLOGY_MODEL
    )
    chunks = find_chunks(
        post_texts(read_table(spark, data_dir, "posts", days)), terms, POST_KEY
    )
    sentence_window = Window.partitionBy(*POST_KEY, "sentence_no")
    drug_span = when(col("ner_label") == DRUG, struct("first_token", "last_token"))
    last_drug = last(drug_span, ignorenulls=True)
    before, after = col("before"), col("after")
    gap_before = col("first_token") - before["last_token"]
    gap_after = after["first_token"] - col("last_token")
    nearest_drug = when(after.isNull() | (gap_before <= gap_after), before).otherwise(
        after
    )

    def get_first_mention(label: str) -> Column:
        return min_by("mention", when(col("ner_label") == label, col("first_token")))

    regimen_cols = ["drug", *REGIMEN_PARTS]
    post_window = Window.partitionBy(*POST_KEY).orderBy("sentence_no", "owner")
    return (
        chunks.withColumn(
            "before", last_drug.over(sentence_window.orderBy("first_token"))
        )
        .withColumn(
            "after", last_drug.over(sentence_window.orderBy(desc("first_token")))
        )
        .withColumn("owner", nearest_drug["first_token"])
        .filter(col("owner").isNotNull())
        .groupBy(*POST_KEY, "sentence_no", "owner")
        .agg(
            *[
                get_first_mention(column.upper()).alias(column)
                for column in regimen_cols
            ]
        )
        .select(
            *POST_KEY,
            (row_number().over(post_window) - 1).alias("drug_no"),
            *regimen_cols,
        )
    )


def drug_switches(
    spark: SparkSession, data_dir: str, backfill_dir: str | None = None
) -> DataFrame:
    """Count drug-to-drug transitions across each author's posts that mention exactly one drug."""
    posts = read_table(spark, data_dir, "posts")
    posts = posts.filter((col("handle") != "") & col("posted_at").isNotNull())
    single_drug_posts = materialize(
        post_mentions(
            spark, data_dir, backfill_dir, posts, author(), "posted_at", labels=[_DRUGS]
        )
        .groupBy(*POST_KEY, "author", "posted_at")
        .agg(F.min("mention").alias("drug"), F.max("mention").alias("last_drug"))
        .filter(col("drug") == col("last_drug"))
        .drop("last_drug")
    )
    return (
        with_previous(single_drug_posts, "author", ["posted_at", "post_id"], "drug")
        .filter(col("previous") != col("drug"))
        .groupBy(col("previous").alias("from_drug"), col("drug").alias("to_drug"))
        .agg(count("*").alias("switches"), count_distinct("author").alias("authors"))
    )


def _read_drug_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_drug_terms(read_table(spark, data_dir, "entity_lexicon"))
