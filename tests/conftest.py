import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pytest

from tests.background import run_queries, prepare_table_folder
from tests.support import create_df, create_test_session
from tradebars.plans.run import Run
from tradebars.plans.star_load import add_symbols
from tradebars.sources.warehouse import Warehouse


def compares_a_query(item: pytest.Function) -> bool:
    return item.path == Path(__file__).with_name("test_queries_match_sql.py")


def pytest_collection_modifyitems(items):
    items.sort(key=compares_a_query)


@pytest.fixture(scope="session", autouse=True)
def query_runs(request, tmp_path_factory):
    """Start the selected queries before the first test; their results are compared last."""
    selected_params = [
        item.callspec.params for item in request.session.items if compares_a_query(item)
    ]
    table_sets = {params["tables"] for params in selected_params}
    folders = {
        table_set: prepare_table_folder(table_set, tmp_path_factory.mktemp(table_set))
        for table_set in table_sets
    }
    cases = [(params["name"], folders[params["tables"]]) for params in selected_params]
    runnable_cases = [(name, folder) for name, folder in cases if os.path.isdir(folder)]
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        catalog_dir = tmp_path_factory.mktemp("catalog")
        yield folders, (
            pool.submit(run_queries, runnable_cases, catalog_dir)
            if runnable_cases
            else None
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    with create_test_session(tmp_path_factory.mktemp("catalog")) as session:
        yield session


@pytest.fixture
def new_warehouse(spark, tmp_path_factory):
    """Return a factory for empty warehouses seeded with the given symbols."""

    def create_warehouse(*symbols: str) -> Warehouse:
        warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
        add_symbols(
            warehouse, create_df(spark, "symbol string", [(s,) for s in symbols]), Run()
        )
        return warehouse

    return create_warehouse
