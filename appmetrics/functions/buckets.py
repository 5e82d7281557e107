"""Bucket labels for session length and daily launch counts.

The bounds are the warehouse's seeded segment tables.  They are fixed, so they
compile to a CASE expression inside whole-stage codegen instead of a range join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647

# Session length in milliseconds, half-open [low, high): bucket id, low, high.
SESSION_DURATION_BUCKETS = [
    (1, 0, 3000),
    (2, 3000, 10000),
    (3, 10000, 30000),
    (4, 30000, 60000),
    (5, 60000, 180000),
    (6, 180000, 600000),
    (7, 600000, 1800000),
    (8, 1800000, INT_MAX),
]

# Launches per device per day, closed [low, high]: bucket id, low, high.
LAUNCH_COUNT_BUCKETS = [
    (1, 1, 2),
    (2, 3, 5),
    (3, 6, 9),
    (4, 10, 19),
    (5, 20, 49),
    (6, 50, INT_MAX),
]


def duration_bucket(ms: Column | str) -> Column:
    """Half-open duration bucket id; 0 when no range holds the value."""
    c = F.col(ms) if isinstance(ms, str) else ms
    expr = None
    for bucket, low, high in SESSION_DURATION_BUCKETS:
        cond = (c >= low) & (c < high)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr.otherwise(F.lit(0)).cast("int")


def launch_count_bucket(n: Column | str) -> Column:
    """Closed launch-count bucket id; 0 when no range holds the value."""
    c = F.col(n) if isinstance(n, str) else n
    expr = None
    for bucket, low, high in LAUNCH_COUNT_BUCKETS:
        cond = (c >= low) & (c <= high)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr.otherwise(F.lit(0)).cast("int")
