"""Every query with a DuckDB statement returns the same rows as that statement."""

import pytest

from mercato.operators.sql import statements
from mercato.plans import folder as plans
from tests.compare import assert_same, duck

SQL = statements()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_sf001(spark, sf001, name):
    assert_same(getattr(plans, name)(spark, sf001), duck(sf001, SQL[name]))


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_odd(spark, odd, name):
    assert_same(getattr(plans, name)(spark, odd), duck(odd, SQL[name]))
