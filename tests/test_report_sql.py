"""Every report with reference SQL equals that SQL, run by DuckDB over the same tables.

The reference statements are written from the definitions (EXISTS, self-joins,
two rollups), independently of the window and aggregate plans Spark runs.
"""

from __future__ import annotations

import os

import pytest
from compare import diff, duckdb_over

from appmetrics.plans import pipelines, reports
from appmetrics.plans.report_sql import REPORT_SQL

ROOTS = ["sf0.001", "odd"]


def _query(name):
    return getattr(reports, name, None) or getattr(pipelines, name)


@pytest.fixture(scope="module", params=ROOTS)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, root, name):
    con = duckdb_over(root)
    problem = diff(_query(name)(spark, root), con, REPORT_SQL[name])
    assert problem is None, f"{name} over {os.path.basename(root)}: {problem}"
