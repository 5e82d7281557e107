"""Column-level helpers: text normalisation, surrogate keys, calendar periods, buckets."""
