"""Every query with reference SQL returns the same rows as that SQL (run on
DuckDB) over the odd-rows sample and the sf0.01 tables."""

import re

import pytest

from crashlens.catalog import QUERIES
from crashlens.plans.reference_sql import reference_sql, reference_sql_names

from .compare import assert_same_rows

NAMES = reference_sql_names()


def _ordered(sql: str) -> bool:
    # A final ORDER BY that is not followed by LIMIT means the order is part of
    # the answer; with LIMIT the order picks rows and is checked as well.
    tail = sql.strip().rsplit(")", 1)[-1]
    return bool(re.search(r"\bORDER BY\b", tail))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, root, name, folder):
    data_dir = f"{root}/{folder}"
    sql = reference_sql(name)
    df = QUERIES[name](spark, data_dir)
    assert_same_rows(df, data_dir, sql, ordered=_ordered(sql))
