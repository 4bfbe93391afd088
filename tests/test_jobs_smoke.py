"""Every job runs on the smallest tables with its default parameters."""

from __future__ import annotations

import inspect

import pytest

from ledgerwarden import jobs

NAMES = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
)


@pytest.mark.parametrize("name", NAMES)
def test_job_runs(spark, sf0001, name):
    result = getattr(jobs, name)(spark, sf0001)
    assert result.columns
    result.write.format("noop").mode("overwrite").save()
