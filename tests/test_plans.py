"""Every plan matches its reference SQL on both the sample and edge-case datasets."""

import pytest

from tests.stated import REFERENCE_SQL
from tests.support import assert_matches_sql, data_dir, side_by_side


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir):
    def check_plan(plan, tables):
        input_dir = odd_dir if tables == "odd" else data_dir(tables)
        assert_matches_sql(plan(spark, input_dir), REFERENCE_SQL[plan], input_dir)

    with side_by_side(request, check_plan) as futures:
        yield futures


@pytest.mark.parametrize("plan", REFERENCE_SQL, ids=lambda plan: plan.__name__)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_plan_matches_sql(request, outcomes, plan, tables):
    outcomes[request.node.nodeid].result()
