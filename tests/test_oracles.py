"""Every job with an exact answer agrees with the SQL statement of its result."""

import pytest

from conftest import data_dir
from oracle_compare import compare
from roamlens.plans import queries
from roamlens.plans.oracles import ORACLE_SQL

# Jobs that train nothing but draw over the whole catalogue per traveler run on the smallest tables.
SMALL = "sf0.001"


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, name):
    base = data_dir(SMALL)
    assert compare(getattr(queries, name)(spark, base), base, ORACLE_SQL[name]) == []
