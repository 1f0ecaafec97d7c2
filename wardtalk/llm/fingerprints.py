"""SimHash fingerprints and near-duplicate search by Hamming distance.

See Charikar, "Similarity estimation techniques from rounding algorithms", and Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling".
"""

from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardtalk.functions.evaluation import bind_once, once
from wardtalk.llm.corpus import window_hashes, words
from wardtalk.llm.tasks import store_step
from wardtalk.operators.joins import lookup_join

BITS = 64
TERM_WORDS = 5
MAX_WEIGHT = 3
HAMMING_RADIUS = 3
NUM_BLOCKS = 6
PACK_SIZE = 256

# Each long packs eight one-byte counters, so eight additions count all 64 bits of a hash.
_LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101
_MAX_VOTES_PER_COUNTER = 127


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    term_words: int = TERM_WORDS,
    max_weight: int = MAX_WEIGHT,
) -> DataFrame:
    """Add the 64-bit SimHash of a text column, without a shuffle.

    Terms are shingles of ``term_words`` words. Each votes for the set bits of its hash and against
    the others, weighted by term frequency. Weights are capped at ``max_weight`` so that a repeated
    phrase can't dominate. A bit is set if its votes sum to more than 0; a tie leaves it unset.

    A text shorter than ``term_words`` is a single term. Null and empty texts have the same
    fingerprint, and long texts are not truncated. Rows are processed independently, so duplicates
    and null ids pass through, and empty input produces empty output. Other columns are preserved;
    an existing column called ``name`` is overwritten.
    """

    def hash_shingles(text_words: Column) -> Column:
        is_short = size(text_words) < term_words
        shingle_hashes = window_hashes(text_words, term_words)
        return when(is_short, array(xxhash64(text_words))).otherwise(shingle_hashes)

    def cap_term_frequency(sorted_hashes: Column) -> Column:
        def is_within_cap(term_hash: Column, index: Column) -> Column:
            return ~term_hash.eqNullSafe(get(sorted_hashes, index - max_weight))

        return F.filter(sorted_hashes, is_within_cap)

    votes = bind_once(
        sort_array(bind_once(words(text), hash_shingles)), cap_term_frequency
    )
    return docs.withColumn(name, once(bind_once(votes, _majority_bits)))


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / BITS


def as_hex(fingerprint: Column) -> Column:
    return lpad(lower(F.hex(fingerprint)), BITS // 4, "0")


def table_masks(radius: int, num_blocks: int) -> list[int]:
    """Return the bitmask that selects each permuted table's key bits, as a signed long.

    Fingerprints within the radius differ in at most ``radius`` blocks, so there is one table per
    combination of ``num_blocks - radius`` blocks. More blocks give longer keys and more tables.
    """
    if not 0 <= radius < num_blocks <= BITS:
        raise ValueError(
            f"A radius of {radius} needs between {radius + 1} and {BITS} blocks."
        )
    bounds = [1 << (BITS * block // num_blocks) for block in range(num_blocks + 1)]
    block_masks = [high - low for low, high in zip(bounds, bounds[1:], strict=False)]
    key_masks = map(sum, combinations(block_masks, num_blocks - radius))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in key_masks]


def find_similar_fingerprints(
    rows: DataFrame,
    radius: int = HAMMING_RADIUS,
    num_blocks: int = NUM_BLOCKS,
    pack_size: int = PACK_SIZE,
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its sorted ``neighbours`` within ``radius`` bits.

    Fingerprints without neighbours are omitted. Duplicates and nulls are dropped, so the length of
    ``neighbours`` is bounded by the size of a Hamming ball. Only fingerprints with the same key in
    a permuted table are compared. Skewed buckets are split into packs of about ``pack_size``, which
    are compared pairwise in separate tasks. This is quadratic in the bucket size, but misses no
    matches. Other columns are ignored, and empty input produces empty output.

    Broadcast joins are avoided: Spark's size estimate accounts for only one permuted table, so it
    would otherwise build them all in memory on a single machine.
    """
    masks = [lit(mask).cast("long") for mask in table_masks(radius, num_blocks)]
    packs = store_step(_build_bucket_packs(rows, masks, pack_size)).rows

    def find_neighbours(fingerprint: Column) -> Column:
        def is_new_neighbour(candidate: Column) -> Column:
            diff_bits = fingerprint.bitwiseXOR(candidate)
            first_matching_mask = coalesce(
                *[when(diff_bits.bitwiseAND(m) == 0, m) for m in masks]
            )
            return bit_count(diff_bits).between(1, radius) & (
                first_matching_mask == col("mask")
            )

        neighbours = F.filter("others", is_new_neighbour)
        return struct(fingerprint.alias("fingerprint"), neighbours.alias("neighbours"))

    candidate_packs = packs.toDF("mask", "key", "other_pack", "others")
    results = transform("members", find_neighbours)
    matches = F.filter(results, lambda result: size(result["neighbours"]) > 0)
    return (
        packs.join(candidate_packs.hint("merge"), ["mask", "key"])
        .repartition("mask", "key", "pack", "other_pack")
        .select(inline(matches))
        .groupBy("fingerprint")
        .agg(sort_array(flatten(collect_list("neighbours"))).alias("neighbours"))
    )


def _build_bucket_packs(
    rows: DataFrame, masks: list[Column], pack_size: int
) -> DataFrame:
    """Split buckets with multiple fingerprints into packs and collect each pack's ``members``."""
    entries = (
        rows.select("fingerprint")
        .dropna()
        .distinct()
        .withColumn("mask", explode(array(*masks)))
        .withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
    )
    candidate_buckets = entries.groupBy("mask", "key").count().filter(col("count") > 1)
    pack_id = pmod(xxhash64("fingerprint"), ceil(col("count") / pack_size))
    return (
        lookup_join(entries, candidate_buckets.hint("merge"), ["mask", "key"], "inner")
        .groupBy("mask", "key", pack_id.alias("pack"))
        .agg(collect_list("fingerprint").alias("members"))
    )


def _majority_bits(votes: Column) -> Column:
    """Return a long with the bits that are set in more than half of the hashes in ``votes``."""

    def add_batch_counts(counts: Column, start: Column) -> Column:
        indices = sequence(
            start, least(start + _MAX_VOTES_PER_COUNTER, size(votes)) - 1
        )
        packed_counts = bind_once(
            transform(indices, lambda i: votes[i]), _packed_bit_counts
        )
        return bind_once(packed_counts, partial(_add_counters, counts))

    def bit_value(count: Column, bit: Column) -> Column:
        return call_function("shiftleft", (2 * count > size(votes)).cast("long"), bit)

    zero = lit(0).cast("long")
    batch_starts = sequence(lit(0), size(votes) - 1, lit(_MAX_VOTES_PER_COUNTER))
    counts = aggregate(batch_starts, array_repeat(zero, BITS), add_batch_counts)
    return aggregate(
        transform(counts, bit_value), zero, lambda acc, x: acc.bitwiseOR(x)
    )


def _packed_bit_counts(votes: Column) -> Column:
    """Return eight longs; byte ``n`` of the one at index ``shift`` counts bit ``8 * n + shift``."""

    def add_vote(shift: int, counters: Column, vote: Column) -> Column:
        return counters + shiftrightunsigned(vote, shift).bitwiseAND(
            _LOWEST_BIT_OF_EACH_BYTE
        )

    zero = lit(0).cast("long")
    return array(
        *[aggregate(votes, zero, partial(add_vote, shift)) for shift in range(8)]
    )


def _add_counters(counts: Column, tally: Column) -> Column:
    def add_bit_count(count: Column, bit: Column) -> Column:
        return count + call_function(
            "shiftright", tally[bit % 8], bit - bit % 8
        ).bitwiseAND(255)

    return transform(counts, add_bit_count)
