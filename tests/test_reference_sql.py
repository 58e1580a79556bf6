"""Reports compared with independent DuckDB SQL over the same source tables."""

import pytest

from strata.plans import queries as q
from strata.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    names, rows = duck(path, REFERENCE_SQL[name])
    assert_same(getattr(q, name)(spark, path), names, rows)
