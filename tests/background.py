"""Run catalog queries in a background process, concurrently with the other tests.

A single small query leaves most cores idle, and a separate session is isolated from other tests'
monkeypatches.
"""

import traceback
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.awkward import EdgeCaseTables
from tests.support import (
    INPUT_TABLES,
    create_arrow_table,
    get_data_folder,
    create_test_session,
)
from tradebars.queries.catalog import QUERIES

TABLE_SETS = ["regular", "odd", "awkward", "empty"]


def prepare_table_folder(table_set: str, scratch: Path) -> str:
    """Return the folder for one of ``TABLE_SETS``, writing synthetic tables to ``scratch``."""
    if dataset := {"regular": "sf0.01", "odd": "odd"}.get(table_set):
        return get_data_folder(dataset)
    get_rows = (
        EdgeCaseTables(seed=1).rows if table_set == "awkward" else lambda spec: []
    )
    for spec in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(spec.schema, get_rows(spec)),
            scratch / f"{spec.name}.parquet",
        )
    return str(scratch)


def run_queries(
    cases: list[tuple[str, str]], scratch: Path
) -> dict[tuple, tuple | Exception]:
    """Run each (query name, folder) case and map it to its schema and rows, or to its error."""
    spark = create_test_session(scratch)

    def run_query(name: str, folder: str) -> tuple[str, pa.Table] | Exception:
        try:
            result_df = QUERIES[name](spark, folder)
            return ", ".join(map(" ".join, result_df.dtypes)), result_df.toArrow()
        except Exception:
            return RuntimeError(traceback.format_exc())

    # Streaming queries are the slowest, so start them first and run short queries on free threads.
    cases = sorted(
        cases, key=lambda case: not QUERIES[case[0]].__module__.endswith("streams")
    )
    with spark, ThreadPoolExecutor(6) as pool:
        return dict(zip(cases, pool.map(run_query, *zip(*cases))))
