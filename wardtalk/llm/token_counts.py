"""Exact token counts, updated incrementally without re-encoding whole documents.

``build_count_trees`` encodes each text once and adds a small tree of partial counts, which can be
stored like any other column. ``apply_edits`` then updates texts, trees and counts together,
re-encoding only the few pre-tokens around each edit.
"""

from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_type

from wardtalk.llm.corpus import with_struct_fields
from wardtalk.llm.count_tree import CountTree
from wardtalk.llm.pretokens import encoder_for
from wardtalk.llm.tasks import map_column
from wardtalk.llm.vocabularies import BYTE_BPE_FILE, broadcast_file, get_tokenizer_path

_COUNT_TREE_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_EDIT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "count_tree": _COUNT_TREE_TYPE,
        "n_reencoded_chars": pa.int64(),
    }
)


def build_count_trees(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``count_tree`` and ``n_tokens`` using the BPE ranks in a ``.tiktoken`` file.

    Null and empty texts have 0 tokens, and long texts are not truncated. Rows are processed
    independently, so duplicates and null ids pass through, and empty input gives empty output.
    Existing columns are preserved unless an output column has the same name. No shuffle is needed.
    """
    spark = docs.sparkSession
    build_batch = partial(
        _build_tree_batch,
        broadcast_file(spark, ranks_path or get_tokenizer_path(BYTE_BPE_FILE)),
    )
    trees = map_column(
        spark, col("text"), build_batch, from_arrow_type(_COUNT_TREE_TYPE)
    )
    return _with_token_count(docs.withColumn("count_tree", trees))


def attach_edits(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add ``edits`` from a log of ``doc_id``, ``edit_no``, ``start``, ``length``, ``replacement``.

    Each document's edits are deduplicated and sorted by ``edit_no``, with ties broken by the
    remaining fields. ``edits`` is null for documents with no log entries or a null id.
    """
    sorted_edits = sort_array(
        collect_set(struct("edit_no", "start", "length", "replacement"))
    )
    edits_by_doc = edit_log.groupBy("doc_id").agg(sorted_edits.alias("edits"))
    return docs.drop("edits").join(edits_by_doc, "doc_id", "left")


def apply_edits(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Update ``text``, ``count_tree`` and ``n_tokens`` from the ``edits`` column, then drop it.

    An edit replaces ``length`` code points at ``start`` with ``replacement``. Offsets are 0-based
    and refer to the text after all earlier edits. Adds ``n_reencoded_chars``, the re-encoding cost.

    Ranges are clamped to the text. A null length is treated as 0 and a null replacement as empty;
    edits with a null start are skipped. A null text is treated as empty, and stays null if the
    result is empty. Missing trees are built first. Rows and columns are otherwise handled as in
    ``build_count_trees``.
    """
    spark = docs.sparkSession
    edit_batch = partial(
        _apply_edits_batch,
        broadcast_file(spark, ranks_path or get_tokenizer_path(BYTE_BPE_FILE)),
    )
    input_struct = struct("text", "count_tree", "edits")
    edited_docs = with_struct_fields(
        docs,
        map_column(spark, input_struct, edit_batch, from_arrow_type(_EDIT_RESULT_TYPE)),
    )
    return _with_token_count(edited_docs).drop("edits")


def _with_token_count(rows: DataFrame) -> DataFrame:
    return rows.withColumn("n_tokens", col("count_tree")["tokens"][1].cast("long"))


def _build_tree_batch(ranks: Broadcast, texts: pa.Array) -> pa.Array:
    encoder = encoder_for(ranks.value)
    trees = (CountTree.build(encoder, text or "") for text in texts.to_pylist())
    return pa.array([(tree.chars, tree.tokens) for tree in trees], _COUNT_TREE_TYPE)


def _apply_edits_batch(ranks: Broadcast, rows: pa.StructArray) -> pa.Array:
    encoder = encoder_for(ranks.value)
    texts, trees, edit_lists = rows.flatten()
    tree_fields = [field.to_numpy(zero_copy_only=False) for field in trees.flatten()]
    columns = [texts.to_pylist(), edit_lists.to_pylist(), *tree_fields]
    results = []
    for text, edits, chars, tokens in zip(*columns, strict=True):
        if chars is None:
            tree = CountTree.build(encoder, text or "")
        else:
            tree = CountTree(encoder, text or "", chars.tolist(), tokens.tolist())
        n_reencoded_chars = sum(
            _apply_edit(tree, edit)
            for edit in edits or []
            if edit and edit["start"] is not None
        )
        edited_text = None if text is None and not tree.text else tree.text
        results.append((edited_text, (tree.chars, tree.tokens), n_reencoded_chars))
    return pa.array(results, _EDIT_RESULT_TYPE)


def _apply_edit(tree: CountTree, edit: dict) -> int:
    bounds = edit["start"], edit["start"] + max(edit["length"] or 0, 0)
    start, end = (min(max(bound, 0), len(tree.text)) for bound in bounds)
    return tree.replace(start, end, edit["replacement"] or "")
