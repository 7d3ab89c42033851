"""Every job with reference SQL returns exactly the reference rows on the small and odd tables."""

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root
from transit_spark import jobs
from transit_spark.reference_sql import reference_queries

SQL = reference_queries()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference(spark, scale, name):
    root = data_root(scale)
    con = duck(root)
    assert_same(getattr(jobs, name)(spark, root), con, SQL[name], name)
