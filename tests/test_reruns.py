"""Tests that each load step is idempotent, even when rerun under a new run name."""

import pytest

from tests.support import get_data_folder, collect_sorted
from tradebars import schemas
from tradebars.operators import jobs, landing
from tradebars.operators.landing import OnDuplicate
from tradebars.plans import consumer, job_control, star_load, worker
from tradebars.plans.run import Run
from tradebars.plans.star_load import FactMode
from tradebars.queries.copies import build_listed_bars, create_scratch_warehouse
from tradebars.sources.inputs import Inputs


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, get_data_folder("sf0.001"))


def assert_idempotent(step, warehouse, df, *args):
    assert [bool(step(warehouse, df, Run(), *args)) for _ in range(2)] == [True, False]


@pytest.mark.parametrize("on_duplicate", OnDuplicate)
def test_landing_is_idempotent(inputs, on_duplicate):
    warehouse = create_scratch_warehouse(inputs, schemas.RAW_TRADE)
    messages_df = landing.normalize(inputs.read(schemas.TRADE_MESSAGE))
    assert_idempotent(consumer.land, warehouse, messages_df, on_duplicate)
    assert (
        warehouse.quarantine.read().count()
        == landing.get_rejected_messages(messages_df).count()
    )


@pytest.mark.parametrize("mode", FactMode)
def test_fact_load_is_idempotent(inputs, mode):
    warehouse = create_scratch_warehouse(
        inputs, schemas.DIM_SYMBOL, schemas.DIM_TIME, schemas.FACT_MARKET_1M
    )
    assert_idempotent(star_load.load_facts, warehouse, build_listed_bars(inputs), mode)
    star_load.check_star_constraints(warehouse)


def test_staging_upsert_is_idempotent(inputs):
    warehouse = create_scratch_warehouse(inputs, schemas.STG_TRADE_1M)
    assert_idempotent(star_load.upsert_staging, warehouse, build_listed_bars(inputs))


def test_add_symbols_is_idempotent(inputs):
    warehouse = create_scratch_warehouse(inputs, schemas.DIM_SYMBOL)
    trades_df = inputs.read(schemas.RAW_TRADE)
    assert_idempotent(star_load.add_symbols, warehouse, trades_df)


def test_ledger_update_is_idempotent_and_preserves_ids(inputs):
    warehouse = create_scratch_warehouse(inputs, schemas.JOB_EXECUTION)
    original_ids = set(collect_sorted(warehouse.ledger.read(), "job_id", "id"))
    attempts_df = jobs.normalize_attempts(inputs.read(schemas.JOB_ATTEMPT))
    assert_idempotent(worker.update_ledger, warehouse, attempts_df)
    assert original_ids < set(collect_sorted(warehouse.ledger.read(), "job_id", "id"))


def test_routing_is_idempotent(inputs):
    warehouse = create_scratch_warehouse(inputs)
    attempts_df = jobs.normalize_attempts(inputs.read(schemas.JOB_ATTEMPT))
    job_control.route_finished_attempts(warehouse, attempts_df)
    counts = dict(
        collect_sorted(
            job_control.route_finished_attempts(warehouse, attempts_df)
            .groupBy("route")
            .count()
        )
    )
    assert warehouse.retries.read().count() == counts["retry"]
    assert warehouse.dead_letters.read().count() == counts["dead"]
