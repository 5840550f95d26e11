"""Tests that every plan with a reference SQL definition returns the same result as that SQL."""

import pytest

from ranlens.plans import all_plans
from ranlens.plans.sql import definitions
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "plan", [name for name in all_plans() if name in definitions()]
)
def test_plan_matches_sql_definition(plan, tables, result):
    expected = tables.sql.defined(plan)

    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
    assert (result.num_rows == 0) == (tables.name == "empty")
