"""Insight jobs: every written result equals the same result computed straight from the tables.

The jobs write shared fact tables first and derive later results from the
written copies, so this checks that sharing changes no result.
"""

import tempfile

import pytest
from mercato.plans import folder as plans
from mercato.plans import jobs
from tests.compare import assert_same

JOBS = ("insight_dimensional_job", "insight_fact_job", "insight_direct_job")


@pytest.mark.parametrize("job", JOBS)
def test_job_results_match_standalone_queries(spark, sf001, job):
    out = tempfile.mkdtemp(prefix=f"mercato-{job}-")
    manifest = getattr(jobs, job)(spark, sf001, out).collect()
    assert manifest
    names = [r["table"] for r in manifest]
    assert len(names) == len(set(names))
    for r in manifest:
        written = spark.read.parquet(r["path"])
        assert written.count() == r["rows"]
        query = getattr(plans, r["table"], None)
        # The catalog lists the input files themselves, not a derived result.
        if query is None or r["table"] == "dataset_catalog":
            continue
        expected = query(spark, sf001)
        assert written.columns == expected.columns, r["table"]
        assert_same(written, expected.toPandas())
