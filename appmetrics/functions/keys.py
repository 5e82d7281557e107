"""Surrogate keys.

A member's key is a 64-bit hash of its normalised natural key, so it is the
same on every rerun, on grown input and on every executor, with no sequence to
coordinate.  :func:`assert_unique_keys` guards against the (improbable) hash
collision before a dimension is published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separates key parts so that ("ab", "c") and ("a", "bc") hash differently.
_PART_SEPARATOR = "\u0001"


def surrogate_key(*parts: Column | str, namespace: str) -> Column:
    """Stable bigint key of a natural key; ``namespace`` keeps dimensions apart."""
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("\u0000")) for p in parts]
    return F.xxhash64(F.lit(namespace), F.concat_ws(_PART_SEPARATOR, *cols))


def assert_unique_keys(dim: DataFrame, key: str = "sk") -> None:
    """Raise if two members of ``dim`` share a surrogate key (one aggregation job)."""
    dupes = dim.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise ValueError(f"surrogate key collision on {key}={dupes[0][key]}")
