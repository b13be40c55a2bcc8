"""Tests that each query returns its documented columns and the same rows as its reference SQL."""

import re
from importlib import import_module
from pathlib import Path

import pytest

from tests.background import TABLE_SETS
from tests.support import assert_same_rows, run_sql
from tradebars.queries.catalog import QUERIES

SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}
COLUMNS_DOC = (Path(__file__).parents[1] / "docs" / "columns.md").read_text()
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^\| `(\w+)` \| (.*) \|$", COLUMNS_DOC, re.MULTILINE)
)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", TABLE_SETS)
def test_query_matches_its_sql(query_runs, name, tables):
    folders, results_future = query_runs
    if not Path(folder := folders[tables]).is_dir():
        pytest.skip(f"{folder} is absent")
    if isinstance(result := results_future.result()[name, folder], Exception):
        raise result
    columns, rows = result
    assert columns == DOCUMENTED_COLUMNS[name]
    if SQL[name]:
        assert_same_rows(rows, run_sql(folder, SQL[name]))
    else:
        assert (rows.num_rows == 0) == (tables == "empty")
