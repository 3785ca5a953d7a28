"""Every result with a reference SQL statement equals it on the shared test tables."""

from __future__ import annotations

import pytest

from capledger.plans import jobs, queries
from capledger.plans.reference_sql import REFERENCE_SQL
from tests.conftest import assert_same_rows, data_dir

ORDERED = {"contracts_missing_history", "cap_focus_breakdown"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, duck_for, folder, name, tmp_path):
    root = data_dir(folder)
    if hasattr(queries, name):
        result = getattr(queries, name)(spark, root)
    else:
        result = getattr(jobs, name)(spark, root, out=str(tmp_path))
    expected = duck_for(root).execute(REFERENCE_SQL[name])
    expected_cols = [d[0] for d in expected.description]
    assert result.columns == expected_cols
    assert_same_rows(result.collect(), expected.fetchall(), ordered=name in ORDERED)
