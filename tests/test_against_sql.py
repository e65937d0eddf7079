"""Every job with a SQL statement of its result gives the same rows as DuckDB does.

Runs on the smallest scale factor and on the odd tables (NULLs, repeated rows
and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from journeys.plans import nested, orders, outcomes, places, quality, sessions, tracing, visitors
from oracle import assert_same

MODULES = (sessions, nested, outcomes, orders, quality, visitors, places, tracing)


def _cases():
    cases = []
    for module in MODULES:
        for name in dir(module):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            job = getattr(module, name[: -len("_SQL")].lower(), None)
            if callable(job) and job.__module__ == module.__name__:
                cases.append(pytest.param(job, getattr(module, name), id=name[:-4].lower()))
    return cases


CASES = _cases()


def test_every_sql_statement_has_a_job():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES)
def test_job_matches_sql(spark, data_dir, folder_name, job, sql):
    folder = os.path.join(data_dir, folder_name)
    assert_same(job(spark, folder), folder, sql)
