"""Each query with reference SQL must match DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from shelfspark.plans import queries as q
from shelfspark.plans.oracles import ORACLE_SQL

from helpers import assert_same, duck


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    path = os.path.join(data_dir, scale) if scale != "odd" else os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if scale == "odd" and not os.path.isdir(path):
        path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    got = getattr(q, name)(spark, path)
    want = duck(path, ORACLE_SQL[name])
    assert_same(got, want, got.columns)
