"""Every job runs when its tables hold no rows: an hourly run may have nothing to do."""

import inspect
import tempfile

import pytest

from orderflow.plans import jobs, streams
from orderflow.schemas import TABLES

JOBS = {f"{module.__name__}.{name}": job for module in (jobs, streams) for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
        and [p for p, x in inspect.signature(job).parameters.items() if x.default is x.empty] == ["spark", "root"]}


@pytest.fixture(scope="module")
def empty_tables(spark):
    root = tempfile.mkdtemp(prefix="orderflow-empty-")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_empty_tables(spark, empty_tables, name):
    assert len(JOBS[name](spark, empty_tables).collect()) < 20
