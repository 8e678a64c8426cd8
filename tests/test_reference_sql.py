"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the smallest data folder and on the folder of odd rows (nulls,
repeated rows and keys).  Row order is compared separately, in the ordering
tests.
"""

from __future__ import annotations

import pytest

from playmart import jobs
from playmart.sql_text import all_query_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

QUERIES = sorted(all_query_sql())


@pytest.fixture(scope="module")
def connections():
    return {name: duck(data_dir(name)) for name in ("sf0.001", "odd")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, connections, folder, name):
    result = getattr(jobs, name)(spark, data_dir(folder))
    assert_same(result, connections[folder], all_query_sql()[name])


def test_every_sql_file_names_a_job():
    assert QUERIES and all(hasattr(jobs, name) for name in QUERIES)
