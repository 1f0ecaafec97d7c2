"""Split a table's history into batches by arrival time for loading or replay."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

DEFAULT_BATCHES = 3


def arrival_period_filters(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[Column]:
    """Return filters for equal-length time ranges, oldest first. Each row matches exactly one.

    They are simple range predicates, so a table sorted by arrival time is scanned once in total.
    """
    if num_batches < 1:
        raise ValueError("There must be at least one batch.")
    min_ts, max_ts = df.agg(F.min(arrival_column), F.max(arrival_column)).first()
    if min_ts == max_ts:
        return [lit(True)]
    cutoffs = [
        min_ts + (max_ts - min_ts) * i / num_batches for i in range(1, num_batches)
    ]
    is_before = [
        col(arrival_column) < lit(cutoff.isoformat()).cast("timestamp_ntz")
        for cutoff in cutoffs
    ]
    bounds = pairwise([lit(False), *is_before, lit(True)])
    return [~before_start & before_end for before_start, before_end in bounds]
