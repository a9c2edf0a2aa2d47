"""Every query with reference SQL equals it as a multiset (DuckDB over the same tables)."""

import pytest

from cardledger.plans import queries as q
from cardledger.plans.reference_sql import names, reference_sql
from compare import data_dir, duck, multiset_diff


@pytest.mark.parametrize("name", names())
def test_smallest_scale(spark, name):
    folder = data_dir("sf0.001")
    a, b, ns, nd = multiset_diff(getattr(q, name)(spark, folder), duck(folder), reference_sql(name))
    assert not a and not b, (name, ns, nd, a, b)
