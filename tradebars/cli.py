"""Command-line interface. Run ``python -m tradebars <command> --help`` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebars import schemas
from tradebars.operators import job_reports, layer_audits, reports
from tradebars.operators.jobs import normalize_attempts
from tradebars.operators.landing import OnDuplicate
from tradebars.operators.paging import DEFAULT_PAGE_SIZE, Page
from tradebars.operators.star import SEED_SYMBOLS
from tradebars.plans import (
    database_sync,
    imports,
    ingest,
    job_control,
    loads,
    monitor,
    serving,
    star_load,
    worker,
)
from tradebars.plans.run import Run
from tradebars.plans.star_load import FactMode
from tradebars.queries.catalog import QUERIES
from tradebars.session import build_session
from tradebars.sources.database import Database
from tradebars.sources.inputs import Inputs
from tradebars.sources.revisions import Export
from tradebars.sources.table import Table
from tradebars.sources.text_files import read_requests
from tradebars.sources.topic import FolderTopic, KafkaTopic, Topic
from tradebars.sources.warehouse import Warehouse
from tradebars.streaming.loads import consume_stream, load_stream
from tradebars.streaming.runner import run_available_now

# Shared argument definitions. Each command accepts those matching its function's parameter names.
ARGUMENTS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "job_ids": {"nargs": "+", "help": "ids of jobs in the ledger"},
    "tables": {"nargs": "+", "choices": [spec.name for spec in imports.ALL_TABLES]},
    "--folder": {
        "required": True,
        "help": "where each <table>.parquet goes; none is replaced",
    },
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--inputs": {
        "required": True,
        "help": "a folder of <table>.parquet, or a warehouse",
    },
    "--source": {"required": True, "help": "files of posted bodies"},
    "--source-format": {
        "default": "parquet",
        "choices": ["parquet", "json", "lines"],
        "help": "rows of request_id, received_at and payload, or 'lines' of bare bodies",
    },
    "--topic": {"required": True, "help": "the topic's folder, or its name on Kafka"},
    "--kafka": {"metavar": "SERVERS", "help": "Kafka bootstrap servers"},
    "--checkpoint": {"required": True, "help": "where the stream keeps its progress"},
    "--every": {"metavar": "INTERVAL", "help": "keep running, e.g. '30 seconds'"},
    "--batch-limit": {
        "type": int,
        "help": "most files, or Kafka records, in a micro-batch",
    },
    "--land-only": {
        "action": "store_true",
        "help": "leave the jobs to the 'work' command",
    },
    "--fact-mode": {
        "type": FactMode,
        "default": "refresh",
        "help": "refresh or insert_once",
    },
    "--mend-facts": {"action": "store_true", "help": "also overwrite stored facts"},
    "--on-duplicate": {"type": OnDuplicate, "default": "last", "help": "last or first"},
    "--run": {
        "type": Run,
        "required": True,
        "help": "a new name, or a stopped run's to finish it",
    },
    "--listing": {
        "help": "CSV of symbol, company_name, sector, exchange; else a starter set"
    },
    "--symbol": {"help": "only this symbol, in any case"},
    "--start": {"type": datetime.fromisoformat, "help": "earliest bar, inclusive"},
    "--end": {"type": datetime.fromisoformat, "help": "latest bar, inclusive"},
    "--min-price": {"type": Decimal, "help": "lowest mean price, inclusive"},
    "--max-price": {"type": Decimal, "help": "highest mean price, inclusive"},
    "--sort": {
        "action": "append",
        "default": [],
        "help": "field[,desc], within each minute",
    },
    "--status": {"help": "running, success or failed"},
    "--page": {"type": int, "default": 0, "help": "zero-based"},
    "--size": {"type": int, "default": DEFAULT_PAGE_SIZE, "help": "rows on a page"},
    "--run-id": {
        "type": int,
        "default": 1,
        "help": "the monitored run that a reading is part of",
    },
    "--stage": {"default": "baseline", "help": "the stage of that run"},
    "--target-rps": {
        "type": int,
        "default": 0,
        "help": "trades per second that are being sent",
    },
    "--output": {"help": "write all rows to this folder instead of showing the first"},
    "--url": {"required": True, "help": "JDBC URL"},
    "--time-type": {"default": "TIMESTAMP", "help": "SQL type of a time without zone"},
}


def list_symbols(warehouse: Warehouse, listing: str | None) -> None:
    """Add symbols to the symbol dimension. Bars are only built for listed symbols."""
    spark = warehouse.spark
    schema_ddl = "symbol string, company_name string, sector string"
    if listing:
        symbols_df = spark.read.csv(
            listing, f"{schema_ddl}, exchange string", header=True, escape='"'
        )
    else:
        symbols_df = spark.createDataFrame(SEED_SYMBOLS, schema_ddl)
    print(
        f"listed {star_load.add_symbols(warehouse, symbols_df, Run()).added.count()} symbols"
    )


def import_tables(spark: SparkSession, inputs: str, warehouse: Warehouse) -> None:
    """Validate a folder's raw, staging, star and ledger tables and import them into a warehouse."""
    imports.validate_and_import_tables(warehouse, Inputs(spark, inputs))


def publish(
    warehouse: Warehouse, source: str, source_format: str, topic: str, kafka: str | None
) -> None:
    """Validate request payloads, publish the valid ones to a topic and quarantine the rest."""
    spark = warehouse.spark
    requests_df = _read_requests(spark, source, source_format)
    # Use a separate quarantine table, since a stream may be writing to the warehouse's.
    quarantine = Table(spark, f"{warehouse.root}/endpoint", schemas.REJECTED_TRADE)
    print(
        f"accepted {ingest.ingest(requests_df, _open_topic(spark, topic, kafka), quarantine)} trades"
    )


def load(
    warehouse: Warehouse, source: str, source_format: str, fact_mode: FactMode
) -> None:
    """Load request payloads end to end into the star schema in a single batch."""
    requests_df = _read_requests(warehouse.spark, source, source_format)
    print(
        f"ran {loads.load_requests(warehouse, requests_df, mode=fact_mode).jobs.count()} jobs"
    )


def stream(
    warehouse: Warehouse,
    topic: str,
    kafka: str | None,
    checkpoint: str,
    every: str | None,
    batch_limit: int | None,
    land_only: bool,
    fact_mode: FactMode,
    on_duplicate: OnDuplicate,
) -> None:
    """Stream a topic into the warehouse, either until caught up or on a recurring trigger."""
    messages_df = _open_topic(warehouse.spark, topic, kafka).stream(batch_limit)
    if land_only:
        writer = consume_stream(messages_df, warehouse, checkpoint, on_duplicate)
    else:
        writer = load_stream(
            messages_df, warehouse, checkpoint, fact_mode, on_duplicate
        )
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        run_available_now(writer)
        if not land_only:
            loads.drain_retries(warehouse, fact_mode)


def work(warehouse: Warehouse, run: Run, fact_mode: FactMode) -> None:
    """Run the jobs queued by a landing-only stream, along with any pending retries."""
    result = worker.drain_queue(
        warehouse, run, worker.Rules(fact_mode, drop_empty=True)
    )
    print(f"ran {result.jobs.count()} jobs")


def backfill(warehouse: Warehouse, run: Run) -> None:
    """Rebuild staging and the star schema from all raw trades."""
    loads.backfill(warehouse, run)


def replay(
    warehouse: Warehouse, run: Run, job_ids: Sequence[str], mend_facts: bool
) -> None:
    """Rerun jobs under their original IDs."""
    mode = FactMode.REFRESH if mend_facts else FactMode.INSERT_ONCE
    _print_json_lines(
        job_control.replay_jobs(
            warehouse, _create_job_ids_df(warehouse, job_ids), run, mode
        ).per_job()
    )


def replay_dead(warehouse: Warehouse, run: Run) -> None:
    """Rerun all dead-lettered jobs with their retry counts reset."""
    print(
        f"replayed {job_control.replay_dead_letters(warehouse, run).jobs.count()} jobs"
    )


def purge_dead(warehouse: Warehouse) -> None:
    """Purge the dead-letter queue."""
    print(f"cleared {job_control.purge_dead_letters(warehouse)} dead letters")


def renew_latest(warehouse: Warehouse, symbol: str | None) -> None:
    """Rebuild the serving table from the fact table for one symbol or all symbols."""
    symbol_col = F.upper(F.lit(symbol).cast("string")).alias("symbol")
    serving.refresh_serving_table(
        warehouse, warehouse.spark.range(1).select(symbol_col), Run()
    )


def report(
    warehouse: Warehouse,
    wanted: reports.BarFilter,
    page: int,
    size: int,
    sort: Sequence[str],
) -> None:
    """Print one page of bars, newest first, with totals."""
    _print_json_lines(
        serving.report(warehouse, wanted, Page(page, size), sort).orderBy("position")
    )


def export(warehouse: Warehouse, wanted: reports.BarFilter, output: str | None) -> None:
    """Export all bars matching the filters, enriched with symbol attributes."""
    filtered_df = reports.filter_bars(warehouse.facts.read(wanted.days()), wanted)
    _write_or_show(
        reports.with_symbol_attributes(filtered_df, warehouse.symbols.read()), output
    )


def jobs(warehouse: Warehouse, status: str | None, page: int, size: int) -> None:
    """Print one page of the job ledger, newest first."""
    page_df = job_reports.get_jobs_page(
        warehouse.ledger.read(), status, Page(page, size)
    )
    _print_json_lines(page_df.orderBy("position"))


def job(warehouse: Warehouse, job_ids: Sequence[str]) -> None:
    """Print the ledger rows for the given job IDs."""
    _print_json_lines(
        job_reports.find_jobs(
            warehouse.ledger.read(), _create_job_ids_df(warehouse, job_ids)
        )
    )


def status(warehouse: Warehouse) -> None:
    """Print the size and freshness of each layer, and the job statistics."""
    layer_dfs = [
        table.read() for table in (warehouse.raw, warehouse.staging, warehouse.facts)
    ]
    attempts_df = normalize_attempts(warehouse.attempts.read())
    ledger_df = warehouse.ledger.read()
    pending_jobs_df = worker.get_pending_jobs(warehouse)
    _print_json_lines(
        layer_audits.build_status_dashboard(*layer_dfs, pending_jobs_df, ledger_df)
    )
    _print_json_lines(job_reports.compute_job_stats(ledger_df, attempts_df))


def snapshot(warehouse: Warehouse, run_id: int, stage: str, target_rps: int) -> None:
    """Record a snapshot of the backlog and running totals for the rate and alert queries."""
    _print_json_lines(
        monitor.take_snapshot(warehouse, Run(), run_id, stage, target_rps)
    )


def copy_to_database(warehouse: Warehouse, url: str, time_type: str) -> None:
    """Insert the star schema's rows into a relational database."""
    star_dfs = [
        table.read()
        for table in (warehouse.symbols, warehouse.minutes, warehouse.facts)
    ]
    Database(warehouse.spark, url, time_type=time_type).export_star(*star_dfs)


def sync_database(warehouse: Warehouse, url: str, time_type: str) -> None:
    """Sync the warehouse's six tables to a relational database, writing only changed rows."""
    database = Database(warehouse.spark, url, time_type=time_type)
    for table_name, changed_df in database_sync.sync_database(
        warehouse, database
    ).items():
        print(f"changed {changed_df.count()} rows of {table_name}")


def copy_from_database(
    spark: SparkSession, url: str, tables: Sequence[str], folder: str
) -> None:
    """Extract relational database tables to Parquet for use with 'import-tables' or 'query'."""
    for spec in imports.ALL_TABLES:
        if spec.name in tables:
            Database(spark, url).read(spec).write.parquet(
                Inputs(spark, folder).path(spec)
            )


def compact(warehouse: Warehouse) -> None:
    """Compact the day partitions that have changes and print the superseded paths."""
    for table in warehouse.tables.values():
        table.compact()
        for path in table.superseded():
            print(path)


def query(spark: SparkSession, name: str, inputs: str, output: str | None) -> None:
    """Run a predefined query. Input tables are never modified."""
    _write_or_show(QUERIES[name](spark, inputs), output)


COMMANDS = (
    list_symbols,
    import_tables,
    publish,
    load,
    stream,
    work,
    backfill,
    replay,
    replay_dead,
    purge_dead,
    renew_latest,
    report,
    export,
    jobs,
    job,
    status,
    snapshot,
    copy_to_database,
    sync_database,
    copy_from_database,
    compact,
    query,
)
_FILTER_PARAMS = list(inspect.signature(reports.BarFilter).parameters)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tradebars", description="One-minute market bars on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        param_names = _get_parameter_names(command) + (
            _FILTER_PARAMS if "wanted" in _get_parameter_names(command) else []
        )
        for flag, settings in ARGUMENTS.items():
            if flag.lstrip("-").replace("-", "_") in param_names:
                subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tradebars").setLevel(logging.INFO)
    args["spark"] = spark or build_session()
    args["wanted"] = reports.BarFilter(*map(args.get, _FILTER_PARAMS))
    if "warehouse" in args:
        args["warehouse"] = Warehouse(args["spark"], args["warehouse"])
    command = args["command"]
    command(**{name: args[name] for name in _get_parameter_names(command)})


def _get_parameter_names(command: Callable) -> list[str]:
    return list(inspect.signature(command).parameters)


def _read_requests(spark: SparkSession, source: str, source_format: str) -> DataFrame:
    if source_format == "lines":
        return read_requests(spark, source)
    return ingest.read_requests(spark, source, source_format)


def _open_topic(spark: SparkSession, topic: str, kafka: str | None) -> Topic:
    return KafkaTopic(spark, kafka, topic) if kafka else FolderTopic(spark, topic)


def _create_job_ids_df(warehouse: Warehouse, job_ids: Sequence[str]) -> DataFrame:
    return warehouse.spark.range(1).select(
        F.explode(F.lit(list(job_ids))).alias("job_id")
    )


def _print_json_lines(df: DataFrame) -> None:
    """Print a page or summary DataFrame as JSON lines."""
    json_df = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    for (line,) in json_df.toLocalIterator():
        print(line)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        print(Export(df.sparkSession, output).write(df))
    else:
        df.show(truncate=False)
