"""Every query that has reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from salesmart.plans import queries
from salesmart.sql import available
from tests.conftest import duck_for, sf_dir

NAMES = [n for n in available() if hasattr(queries, n)]

# The odd tables carry a flat-feed line whose sale id is not an integer once
# the other fields are filled, so every job reading the cleaned feed must fail.
FAILS_ON_ODD = {"clean_flat_sales", "flat_region_summary", "flat_invariant_check", "flat_sales_etl"}


@pytest.fixture(scope="module")
def duck_sf():
    return duck_for(sf_dir("sf0.01"))


@pytest.fixture(scope="module")
def duck_odd():
    return duck_for(sf_dir("odd"))


def test_every_reference_has_a_query():
    assert set(available()) <= set(dir(queries))
