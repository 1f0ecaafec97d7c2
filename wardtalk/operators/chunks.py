"""Dictionary-based entity extraction for all models in a single pass over the text.

A lexicon has ``model_name``, ``term`` and ``entity`` columns. For each model, a chunk is a maximal
run of consecutive tokens in one sentence that are terms of the same entity.

``key`` lists the columns that identify a text. Chunking windows are partitioned by it, so each
window holds at most one text, and input already partitioned by ``key`` needs no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lag,
    lead,
    lit,
    lower,
    rank,
    row_number,
    when,
)

from wardtalk.functions.evaluation import last_row_group_window
from wardtalk.functions.text import trim_white_space
from wardtalk.operators.joins import broadcast_if_small, lookup_join
from wardtalk.operators.tokens import located_sentence_tokens, sentence_tokens

DISEASES_MODEL = "ner_diseases"
POSOLOGY_MODEL = "ner_posology"
CLINICAL_MODEL = "ner_clinical"
# Maps each output column prefix to its model name.
MODELS = {
    "disease": DISEASES_MODEL,
    "posology": POSOLOGY_MODEL,
    "clinical": CLINICAL_MODEL,
}
DRUG = "DRUG"
PROBLEM = "PROBLEM"

# Within a text, tokens must match on these columns to belong to the same run.
_RUN_GROUP_COLUMNS = ("sentence_no", "model_name", "ner_label")


def get_model_names(lexicon: DataFrame) -> list[str]:
    return sorted(
        row.model_name for row in lexicon.select("model_name").distinct().collect()
    )


def get_model_terms(
    lexicon: DataFrame, model_name: str, entity: str | None = None
) -> DataFrame:
    """Filter the lexicon to one model and optionally one entity, whose chunks are unaffected."""
    entries = lexicon.filter(col("model_name") == model_name)
    return entries if entity is None else entries.filter(col("entity") == entity)


def get_drug_terms(lexicon: DataFrame) -> DataFrame:
    return get_model_terms(lexicon, POSOLOGY_MODEL, DRUG)


def label_tokens(
    tokens: DataFrame, lexicon: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join tokens to the lexicon to add ``ner_label``, with one row per token and matching model.

    If ``tokens`` has a ``model_name`` column, each token is looked up in that model only.
    """
    terms = lexicon.select(
        col("term").alias("word"), "model_name", col("entity").alias("ner_label")
    )
    join_keys = ["word", "model_name"] if "model_name" in tokens.columns else ["word"]
    return lookup_join(tokens, broadcast_if_small(terms), join_keys, how)


def merge_runs(labelled_tokens: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge consecutive tokens with the same model and label into chunks.

    A chunk has ``first_token`` and ``last_token`` (positions in its sentence), ``chunk`` (the
    original tokens joined by single spaces) and ``mention`` (``chunk`` in lowercase).
    """
    run_window = _run_window(key)
    agg_exprs = {"chunk": array_join(collect_list("token").over(run_window), " ")}
    return _aggregate_runs(labelled_tokens, key, agg_exprs).withColumn(
        "mention", lower("chunk")
    )


def find_chunks(texts: DataFrame, lexicon: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per text, model and chunk, with the columns of ``merge_runs``."""
    return merge_runs(label_tokens(sentence_tokens(texts), lexicon), key)


def find_chunk_spans(
    texts: DataFrame, lexicon: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return chunks with ``first_char`` and ``last_char``; ``chunk`` is the text of that span."""
    run_window = _run_window(key)
    agg_exprs = {
        "first_char": F.min("first_char").over(run_window),
        "chunk": trim_white_space(
            array_join(collect_list("spaced").over(run_window), "")
        ),
    }
    labelled_tokens = label_tokens(located_sentence_tokens(texts), lexicon)
    return _aggregate_runs(labelled_tokens, key, agg_exprs).drop("spaced")


def find_mentions(
    texts: DataFrame,
    lexicon: DataFrame,
    key: Sequence[str],
    first_among: Sequence[str] = (),
) -> DataFrame:
    """Return one row per text, model and distinct ``mention``, with its count in ``chunks``.

    If ``first_among`` is given, ``is_first`` flags one row per mention within each group defined by
    those columns. The flag and the chunk count share a single sort.
    """
    passthrough_cols = texts.drop("text").columns
    mention_cols = ["model_name", "ner_label", "mention"]
    chunks = find_chunks(texts, lexicon, key)
    if not first_among:
        return chunks.groupBy(*passthrough_cols, *mention_cols).agg(
            count("*").alias("chunks")
        )
    mention_window = Window.partitionBy(*first_among, *mention_cols).orderBy(*key)
    window_exprs = {
        "chunks": count("*").over(
            mention_window.rangeBetween(Window.currentRow, Window.currentRow)
        ),
        "is_first": row_number().over(mention_window) == 1,
        "opens_text": row_number().over(mention_window) == rank().over(mention_window),
    }
    mentions = chunks.withColumns(window_exprs).filter("opens_text")
    return mentions.select(*passthrough_cols, *mention_cols, "chunks", "is_first")


def bio_tags(
    texts: DataFrame,
    lexicon: DataFrame,
    key: Sequence[str],
    model_by_column: Mapping[str, str],
) -> DataFrame:
    """Return ``sentence_tokens`` with a ``B-<entity>``, ``I-<entity>`` or ``O`` tag per model.

    ``model_by_column`` maps the name of each tag column to its model.
    """
    entities = lexicon.groupBy(col("term").alias("word")).agg(
        *[
            F.max(when(col("model_name") == model_name, col("entity"))).alias(column)
            for column, model_name in model_by_column.items()
        ]
    )
    sentence_window = Window.partitionBy(*key, "sentence_no").orderBy("token_no")
    tags = {}
    for column in model_by_column:
        prefix = when(lag(column).over(sentence_window) == col(column), "I-").otherwise(
            "B-"
        )
        tags[column] = coalesce(concat(prefix, column), lit("O"))
    return lookup_join(
        sentence_tokens(texts), broadcast_if_small(entities), "word"
    ).withColumns(tags)


def _run_window(key: Sequence[str]) -> WindowSpec:
    return last_row_group_window(
        [*key, *_RUN_GROUP_COLUMNS, "run"], "token_no", "closes"
    )


def _aggregate_runs(
    labelled_tokens: DataFrame, key: Sequence[str], agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return the last row of each run, with ``agg_exprs`` computed over ``_run_window``."""
    token_no = col("token_no")
    group_window = Window.partitionBy(*key, *_RUN_GROUP_COLUMNS).orderBy("token_no")
    run_exprs = {
        "closes": ~lead(token_no).over(group_window).eqNullSafe(token_no + 1),
        # Gaps and islands: token_no minus the row number is constant in a run and identifies it.
        "run": token_no - row_number().over(group_window),
    }
    token_bounds = {
        "first_token": F.min(token_no).over(_run_window(key)),
        "last_token": token_no,
    }
    return (
        labelled_tokens.withColumns(run_exprs)
        .withColumns({**token_bounds, **agg_exprs})
        .filter("closes")
        .drop(*run_exprs, "token_no", "token", "word")
    )
