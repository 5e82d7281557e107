"""Text normalisation shared by dimensions and facts.

Dimension members compare case-insensitively and ignore trailing blanks, the
way the warehouse's case-insensitive, pad-space collation did.  Leading blanks
and accents are significant.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Comparison and display form of a dimension member: lower case, no trailing blanks."""
    return F.lower(F.rtrim(_col(c)))


def fold_ascii(c: Column | str) -> Column:
    """A-Z in lower case, other letters as given, no trailing blanks."""
    return F.translate(F.rtrim(_col(c)), string.ascii_uppercase, string.ascii_lowercase)


def strip_trailing(c: Column | str) -> Column:
    """Remove trailing blanks only (used for versions, which keep their case)."""
    return F.rtrim(_col(c))


def unknown_if_blank(c: Column | str) -> Column:
    """NULL, empty or blank-only text becomes ``'unknown'``; other values lose trailing blanks."""
    trimmed = F.rtrim(_col(c))
    return F.when(trimmed.isNull() | (trimmed == F.lit("")), F.lit("unknown")).otherwise(trimmed)


def device_or_empty(c: Column | str) -> Column:
    """Device ids compare exactly; a missing id is the empty-string device."""
    return F.coalesce(_col(c), F.lit(""))
