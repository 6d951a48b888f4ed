"""Test that each job with a reference SQL statement matches its columns, types and rows."""

import importlib
import importlib.util

import pytest

from tests.support import assert_matches_sql
from visitcast.cli import discover_jobs


def _jobs_with_reference_sql():
    for name, job in discover_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            statement = getattr(
                importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
            )
            if statement:
                yield pytest.param(job, statement, id=name)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
@pytest.mark.parametrize(("job", "statement"), list(_jobs_with_reference_sql()))
def test_job_matches_reference_sql(spark, request, job, statement, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, statement)
