"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Compute band hashes for every text and collapse exact duplicates into one text with a count.
2. Shuffle on band hash to find buckets with multiple texts. Texts that share a bucket are
   candidates; all others skip the remaining steps.
3. Pack candidates and their full shingle sets into bounded-size blocks, co-locating texts that
   share buckets where possible. Each set is therefore shuffled once rather than once per band.
4. Compare each pair of blocks that share a bucket (a tile) in a task, which verifies candidates on
   the full sets and reduces the resulting edges to counts and a spanning forest. Candidate pairs
   are never materialized as rows.

Bucket sizes are not capped. A group of n distinct, mutually similar texts has O(n^2) edges to
count; that work is distributed across all pairs of its blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wardtalk.llm.corpus import text_digest
from wardtalk.llm.minhash import (
    Banding,
    ShingleSets,
    band_hashes,
    choose_banding,
    shingle_sets,
    pairwise_jaccard,
)
from wardtalk.llm.tasks import to_list_array, map_batches, map_column, store_step
from wardtalk.operators.graphs import connected_components
from wardtalk.operators.joins import lookup_join
from wardtalk.operators.ranking import top_n_per_group

# Per-text overhead added to the shingle count when sizing blocks. Limits short texts per block.
_TEXT_WEIGHT = 100


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for matching texts whose ``shingle_words``-gram similarity reaches ``threshold``.

    Words are compared exactly. A pair at the threshold is found with probability ``recall``, and
    more similar pairs are far less likely to be missed; pairs below it never match. ``max_hashes``
    limits the signature length. ``block_shingles`` limits block size and does not affect results.

    A text with fewer than ``shingle_words`` words is a single shingle, so null, empty and blank
    texts all match each other. Long texts are not truncated.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_shingles: int = 100_000

    @property
    def banding(self) -> Banding:
        return choose_banding(self.threshold, self.recall, self.max_hashes)


NEAR_DUPLICATE_JOIN = JaccardJoin()


def assign_similarity_classes(
    docs: DataFrame, join: JaccardJoin = NEAR_DUPLICATE_JOIN
) -> DataFrame:
    """Add each row's ``class_id`` and ``n_links``, the number of other rows it matches.

    A class is a connected component of the similarity graph, identified by its minimum ``doc_id``.
    Identical texts and duplicate rows match like any others. Rows with a null id also count; a
    class with only such rows has a null ``class_id``. Empty input gives empty output. Existing
    columns are preserved unless an added column has the same name.
    """
    classes = _compute_classes(docs, join).select("digest", "first.doc_id", "n_links")
    return lookup_join(
        _key_by_digest(docs.drop("class_id", "n_links")), classes, "digest"
    ).select("row.*", col("doc_id").alias("class_id"), "n_links")


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = NEAR_DUPLICATE_JOIN
) -> DataFrame:
    """Keep exactly one unmodified row per class, choosing the lowest ``doc_id`` (nulls last)."""
    representatives = (
        _compute_classes(docs, join)
        .filter(col("digest") == col("first.digest"))
        .select("digest")
    )
    distinct_docs = top_n_per_group(
        _key_by_digest(docs), ["digest"], [asc_nulls_last("row.doc_id")], 1
    )
    return distinct_docs.join(representatives, "digest", "semi").select("row.*")


def find_similar_pairs(
    docs: DataFrame, join: JaccardJoin = NEAR_DUPLICATE_JOIN
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``jaccard`` once per matching pair of distinct texts.

    Each text is identified by the minimum ``doc_id`` among its exact duplicates. ``left_id`` is the
    smaller id of the pair.
    """
    tiles = _build_tiles(docs, _sketch_texts(docs, join), join)
    schema = "left_id bigint, right_id bigint, jaccard double"
    sorted_ids = sort_array(array("left_id", "right_id"))
    pairs = map_batches(tiles, partial(_emit_similar_pairs, join.threshold), schema)
    return pairs.withColumns({"left_id": sorted_ids[0], "right_id": sorted_ids[1]})


def _key_by_digest(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("row"), text_digest("text").alias("digest"))


def _compute_classes(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the per-row ``n_links`` and class representative (``first``) for each ``digest``."""
    texts = _sketch_texts(docs, join)
    schema = "node bigint, root bigint, links bigint"
    link_counts = store_step(
        map_batches(
            _build_tiles(docs, texts, join),
            partial(_count_links, join.threshold),
            schema,
        )
    ).rows
    components = connected_components(
        link_counts.select("node", "root").toDF("source", "target")
    )
    members = (
        texts.join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(components, "node", "left")
        .select(
            "digest",
            coalesce("component", "node").alias("component"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            struct(isnull("doc_id").alias("has_no_id"), "doc_id", "digest").alias(
                "own"
            ),
        )
    )
    members = store_step(members).rows
    representatives = members.groupBy("component").agg(F.min("own").alias("first"))
    return lookup_join(members, representatives, "component").select(
        "digest", "n_links", "first"
    )


def _sketch_texts(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return one row per distinct text with a ``node`` id, band hashes and a ``copies`` count."""
    keyed_docs = docs.select(
        col("doc_id").cast("long"), text_digest("text").alias("digest"), "text"
    )
    sketch_batch = partial(_sketch, join.shingle_words, join.banding)
    return store_step(
        map_batches(
            keyed_docs,
            sketch_batch,
            "doc_id bigint, digest binary, size bigint, bands array<bigint>",
        )
        .groupBy("digest", "size", "bands")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    ).rows


def _build_tiles(docs: DataFrame, texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the members of each block pair sharing a bucket. ``right`` is null for self-pairs."""
    entries = texts.select("node", explode("bands").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    entries = store_step(lookup_join(entries, shared_buckets, "bucket", "inner")).rows
    candidates = store_step(_assign_blocks(texts, entries, join.block_shingles)).rows
    block_pairs = store_step(
        _find_candidate_block_pairs(entries.join(candidates, "node"))
    ).rows
    blocks = store_step(_pack_blocks(docs, candidates, join.shingle_words)).rows

    with_left = lookup_join(
        block_pairs, blocks.toDF("left_block", "left"), "left_block"
    )
    self_pairs = with_left.filter(col("left_block") == col("right_block"))
    cross_pairs = lookup_join(
        with_left.filter(col("left_block") != col("right_block")),
        blocks.toDF("right_block", "right"),
        "right_block",
    )
    return self_pairs.unionByName(cross_pairs, allowMissingColumns=True).select(
        "left", "right"
    )


def _assign_blocks(
    texts: DataFrame, entries: DataFrame, block_shingles: int
) -> DataFrame:
    """Return the texts in shared buckets, each with an assigned ``block``.

    A text's grouping key (``family``) is the largest bucket containing it or any text it shares a
    bucket with. Each group is then hash-partitioned into blocks of the target size. Any other
    assignment would find the same edges but compare more block pairs.
    """

    def max_family_by(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.max("family").alias("family"))

    node_families = max_family_by(
        entries.withColumn("family", struct("count", "bucket")), "node"
    )
    bucket_families = max_family_by(entries.join(node_families, "node"), "bucket")
    members = texts.join(
        max_family_by(lookup_join(entries, bucket_families, "bucket"), "node"), "node"
    )
    weight = F.sum(col("size") + _TEXT_WEIGHT)
    block_counts = members.groupBy("family").agg(
        ceil(weight / block_shingles).alias("blocks")
    )
    block_id = xxhash64("family", pmod(xxhash64("digest"), "blocks"))
    return lookup_join(members, block_counts, "family").select(
        *texts.columns, block_id.alias("block")
    )


def _find_candidate_block_pairs(entries: DataFrame) -> DataFrame:
    """Return the distinct block pairs that share a bucket, with ``left_block <= right_block``."""
    right_blocks = F.slice("blocks", col("place") + 1, size("blocks"))
    return (
        entries.groupBy("bucket")
        .agg(sort_array(collect_set("block")).alias("blocks"))
        .select("blocks")
        .distinct()
        .select("blocks", posexplode("blocks").alias("place", "left_block"))
        .withColumn("right_block", explode(right_blocks))
        .select("left_block", "right_block")
        .distinct()
    )


def _pack_blocks(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Collect ``members`` and their shingles per ``block``, deduplicating before the shuffle."""
    distinct_texts = docs.groupBy(text_digest("text").alias("digest")).agg(
        first("text").alias("text")
    )
    candidate_texts = distinct_texts.join(candidates, "digest")
    compute_shingles = partial(_shingle_lists, shingle_words)
    shingles = map_column(
        docs.sparkSession, col("text"), compute_shingles, "array<bigint>"
    )
    member = struct("node", "doc_id", "copies", "bands", shingles.alias("shingles"))
    return candidate_texts.groupBy("block").agg(collect_list(member).alias("members"))


def _sketch(
    shingle_words: int, banding: Banding, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    sets = shingle_sets(docs["text"], shingle_words)
    bands = to_list_array(
        band_hashes(sets, banding).ravel(), np.full(len(docs), banding.bands)
    )
    with_size = docs.drop_columns("text").append_column("size", pa.array(sets.sizes))
    yield with_size.append_column("bands", bands)


def _shingle_lists(shingle_words: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, shingle_words)
    return to_list_array(sets.shingles.view(np.int64), sets.sizes)


class _TileEdges(NamedTuple):
    """A tile's members and verified edges. ``lefts`` and ``rights`` index into ``members``."""

    members: pa.StructArray
    lefts: np.ndarray
    rights: np.ndarray
    jaccard: np.ndarray


def _verify_candidates(threshold: float, tiles: pa.RecordBatch) -> Iterator[_TileEdges]:
    """Yield each tile's candidate pairs that reach ``threshold``, skipping tiles with none."""
    for left_block, right_block in zip(tiles["left"], tiles["right"], strict=True):
        left = left_block.values
        right = right_block.values if right_block.is_valid else left
        is_candidate = _has_common_band(left, right)
        if right is left:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            continue
        jaccard = pairwise_jaccard(_to_shingle_sets(left), _to_shingle_sets(right))
        lefts, rights = np.nonzero(is_candidate & (jaccard >= threshold))
        if len(lefts):
            members = left if right is left else pa.concat_arrays([left, right])
            yield _TileEdges(
                members,
                lefts,
                rights + len(members) - len(right),
                jaccard[lefts, rights],
            )


def _has_common_band(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
    bands = [
        side.field("bands").flatten().to_numpy().reshape(len(side), -1).T
        for side in (left, right)
    ]
    shares_band = np.zeros((len(left), len(right)), bool)
    for left_band, right_band in zip(*bands, strict=True):
        shares_band |= left_band[:, None] == right_band
    return shares_band


def _to_shingle_sets(members: pa.StructArray) -> ShingleSets:
    shingles = members.field("shingles")
    return ShingleSets(
        shingles.flatten().to_numpy(), shingles.value_lengths().to_numpy()
    )


def _emit_similar_pairs(
    threshold: float, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for members, lefts, rights, jaccard in _verify_candidates(threshold, tiles):
        ids = members.field("doc_id")
        yield pa.record_batch(
            {
                "left_id": ids.take(lefts),
                "right_id": ids.take(rights),
                "jaccard": jaccard,
            }
        )


def _count_links(threshold: float, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each matched ``node`` per tile with its matching row count and component ``root``."""
    for members, lefts, rights, _ in _verify_candidates(threshold, tiles):
        nodes, copies = (members.field(name).to_numpy() for name in ("node", "copies"))
        sources = np.concatenate([lefts, rights])
        targets = np.concatenate([rights, lefts])
        link_counts = np.bincount(sources, copies[targets], len(nodes)).astype(np.int64)
        roots = nodes[_find_component_roots(len(nodes), lefts, rights)]
        yield pa.record_batch(
            {"node": nodes, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _find_component_roots(
    num_nodes: int, lefts: np.ndarray, rights: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[lefts] != roots[rights]).any():
        endpoint_roots = roots[lefts], roots[rights]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
