"""Composed plans: the feed set of one table root, report queries and batch jobs."""
