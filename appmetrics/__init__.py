"""appmetrics: a PySpark warehouse for mobile-app telemetry.

Raw launches, page views, custom events and error reports become a star schema
(dimensions plus date-partitioned facts) and then usage, retention and
navigation summaries.  Every operator is a plain DataFrame transformation; the
jobs in :mod:`appmetrics.plans.jobs` write them as tables and
:mod:`appmetrics.streaming` drives the same jobs from file streams.
"""

__version__ = "0.1.0"
