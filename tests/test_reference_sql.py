"""Each report with reference SQL returns exactly what DuckDB computes."""

import pytest

from rxpulse.plans import inspection, reporting, runs
from rxpulse.plans.reference import reference_names, reference_sql
from tests.helpers import duck_rows, normalized_rows


def _query(name):
    for module in (reporting, inspection, runs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", reference_names())
@pytest.mark.parametrize("size", ["sf0.01"])
def test_matches_reference(spark, data_root, name, size):
    folder = f"{data_root}/{size}"
    got = normalized_rows(_query(name)(spark, folder).collect())
    want = normalized_rows(duck_rows(folder, reference_sql(name)))
    assert len(got) > 0
    assert got == want


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    got = normalized_rows(_query(name)(spark, folder).collect())
    want = normalized_rows(duck_rows(folder, reference_sql(name)))
    assert got == want
