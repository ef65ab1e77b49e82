"""Every query that has reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from turnout.plans import queries as Q
from turnout.plans.reference_sql import reference_sql
from tests.compare import assert_matches_sql
from tests.conftest import table_dir


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, folder):
    base = table_dir(folder)
    df = getattr(Q, name)(spark, base)
    assert_matches_sql(df, base, reference_sql()[name])
