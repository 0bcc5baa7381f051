"""Every job that has reference SQL returns the same rows as DuckDB running that SQL.

The comparison runs over the smallest scale and over the odd tables, which
carry NULLs, repeated rows and repeated keys.
"""

import os

import pytest

from compare import diff
from domus.plans import jobs
from domus.sql import reference_sql

SQL = reference_sql()


def job_for(name):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    problem = diff(job_for(name)(spark, source), SQL[name], source)
    assert problem is None, problem
