"""Worker that runs a set of jobs, each of which rebuilds one bucket's bar from its raw trades.

All jobs in a run are processed together, with tables written in this order::

    taken -> ledger, builds -> staging               -> attempts -> ledger, dead letters
                            -> minutes -> facts      -> notices  -> serving table
                            -> retries -> builds ...

Each write reads the persisted output of an earlier one, so an interrupted run resumes from the same
bars. The ledger marks a job as running first, and as complete once its bar is stored.

A failed job produces a retry message. Streams process retries in the next micro-batch; batch jobs
retry immediately until none remain. Each attempt uses the trades and symbols current at that time.
"""

import re
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.functions.times import format_iso_time, time_literal
from tradebars.operators import jobs as lifecycle
from tradebars.operators.bars import BUCKET_KEY, make_bucket_prefilter
from tradebars.operators.jobs import BUILT, EMPTY
from tradebars.operators.lookup import salted_join, shuffled, disable_broadcast_if_large
from tradebars.plans import serving
from tradebars.plans.run import Run, run_concurrently
from tradebars.plans.star_load import FactMode, write_bars
from tradebars.schemas import JOB_FIELDS, STAGING_MEASURES
from tradebars.sources import files
from tradebars.sources.table import ChangeSet, DayFilter, Table
from tradebars.sources.warehouse import Warehouse

MESSAGE = [*JOB_FIELDS, "retry_count"]

# Checkpoint folder prefix. The numeric suffix acts like a consumer offset: all jobs queued up to
# that revision have finished. Without a checkpoint, the same jobs are found but more data is read.
WORKED_THROUGH = "_worked-through-"


@dataclass(frozen=True)
class Rules:
    """Options for running jobs.

    Attributes:
        mode: How existing facts are handled.
        drop_empty: Whether to delete the bar of a bucket with no trades. Use this when a trade has
            moved to another bucket, but not for old buckets whose trades are past retention.
        trades: The source trades. Defaults to the warehouse's raw table.
    """

    mode: FactMode
    drop_empty: bool = False
    trades: DataFrame | None = None


@dataclass(frozen=True)
class WorkerResult:
    """The jobs processed by a run, their buckets' days, and their results.

    ``builds`` holds each bucket's latest result, and ``facts`` holds the fact table's change sets.
    """

    warehouse: Warehouse
    jobs: DataFrame
    days: list[str]
    builds: DataFrame
    facts: list[ChangeSet]

    def per_bucket(self) -> DataFrame:
        """Return each bucket's ``action`` with its current staging bar and fact."""
        key_exprs = ["symbol", "ts AS time_bucket"]
        current_facts = self.warehouse.facts.read(self.days)
        empty_df = self.warehouse.facts.read([])
        added = reduce(
            DataFrame.union, [changes.added for changes in self.facts], empty_df
        )
        removed = reduce(
            DataFrame.union, [changes.removed for changes in self.facts], empty_df
        )
        lookups = [
            self.warehouse.staging.read(self.days),
            current_facts.selectExpr(
                *key_exprs, "trade_count AS fact_count", "avg_price AS fact_avg"
            ),
            added.selectExpr(*key_exprs, "true AS written"),
            removed.selectExpr(*key_exprs, "true AS replaced"),
        ]
        buckets = self.builds.select(*BUCKET_KEY, "result")
        for lookup in lookups:
            buckets = buckets.join(lookup, BUCKET_KEY, "left")
        action = (
            F.when(F.col("result") == EMPTY, "empty")
            .when(lifecycle.build_error_message().isNotNull(), "dead")
            .when(F.col("replaced"), "fact_updated")
            .when(F.col("written"), "fact_inserted")
            .otherwise("fact_kept")
        )
        return buckets.select(
            *BUCKET_KEY,
            action.alias("action"),
            *STAGING_MEASURES,
            "fact_count",
            "fact_avg",
        )

    def per_job(self) -> DataFrame:
        """Return each job with its ledger ``status``, ``retry_count`` and bucket result."""
        ledger = self.warehouse.ledger.read(self.days).select(
            "job_id", "status", "retry_count"
        )
        jobs = self.jobs.select("job_id", *BUCKET_KEY)
        return salted_join(jobs, self.per_bucket(), BUCKET_KEY, "job_id").join(
            ledger, "job_id"
        )


def enqueue(queue: Table, jobs: DataFrame, run: Run) -> DataFrame:
    """Append a run's jobs to ``queue`` and return them. ``retry_count`` defaults to 0."""
    retry_count = F.col("retry_count") if "retry_count" in jobs.columns else F.lit(0)
    messages = jobs.withColumn("symbol", F.upper("symbol")).select(
        F.lit(run.name).alias("run"),
        F.lit(run.batch_no).cast("int").alias("batch_no"),
        *JOB_FIELDS,
        retry_count.alias("retry_count"),
        time_literal(run.at).alias("queued_at"),
    )
    return queue.append(messages, step=run.name).added


def run_jobs_once(
    warehouse: Warehouse, jobs: DataFrame, run: Run, config: Rules
) -> WorkerResult:
    """Attempt each job once."""
    return _WorkerSession(
        warehouse, enqueue(warehouse.taken, jobs, run), run, config
    ).work(retry=False)


def run_jobs(
    warehouse: Warehouse, jobs: DataFrame, run: Run, config: Rules
) -> WorkerResult:
    """Run ``jobs``, retrying failures until every job reaches a terminal state."""
    return run_queued_jobs(warehouse, enqueue(warehouse.taken, jobs, run), run, config)


def run_queued_jobs(
    warehouse: Warehouse, jobs: DataFrame, run: Run, config: Rules
) -> WorkerResult:
    """Like :func:`run_jobs`, but for jobs already persisted by :func:`enqueue`."""
    return _WorkerSession(warehouse, jobs, run, config).work(retry=True)


def record_builds(warehouse: Warehouse, built: DataFrame, run: Run) -> DataFrame:
    """Append a run's build results to the builds table and return the stored rows."""
    build_rows = built.withColumns(
        {"run": F.lit(run.name), "built_at": time_literal(run.at)}
    )
    return warehouse.builds.append(build_rows, step=run.name).added


def get_pending_retries(warehouse: Warehouse) -> DataFrame:
    """Return the jobs that have a retry message."""
    return _deduplicate_jobs(warehouse.retries.read())


def get_pending_jobs(warehouse: Warehouse) -> DataFrame:
    """Return unfinished queued jobs and jobs awaiting a retry.

    Reads the queue from the latest checkpoint, and the ledger only for those jobs' days.
    """
    checkpoint_paths = files.glob_as_string(
        warehouse.spark, _queue_checkpoint_path(warehouse, "*")
    )
    offset = max(
        map(int, re.findall(rf"/{WORKED_THROUGH}(\d+)[,}}]", checkpoint_paths)),
        default=0,
    )
    recent_jobs = warehouse.queue.read_since(offset)
    ledger = warehouse.ledger.read(warehouse.ledger.days_of(recent_jobs))
    unfinished = recent_jobs.join(
        ledger.filter(F.col("status") != lifecycle.RUNNING), "job_id", "left_anti"
    )
    return _deduplicate_jobs(
        unfinished.select(*MESSAGE).union(warehouse.retries.read().select(*MESSAGE))
    )


def drain_queue(
    warehouse: Warehouse,
    run: Run,
    config: Rules = Rules(FactMode.REFRESH, drop_empty=True),
) -> WorkerResult:
    """Run all pending jobs. A consumer can run concurrently, as it writes to different tables."""
    # A resumed run reuses its original jobs and the queue may have grown since, so it must not
    # advance the checkpoint.
    is_resumed = warehouse.taken.revisions.made_by(run.name)
    latest_revision = warehouse.queue.revisions.latest_number()
    result = run_jobs(warehouse, get_pending_jobs(warehouse), run, config)
    if not is_resumed:
        files.make_folder(
            warehouse.spark, _queue_checkpoint_path(warehouse, latest_revision)
        )
    return result


def get_job_histories(warehouse: Warehouse) -> DataFrame:
    """Return each streaming job's first and last attempted batch, state and trade count."""
    job_batches = (
        warehouse.taken.read()
        .groupBy("job_id", *BUCKET_KEY)
        .agg(
            F.min("batch_no").alias("batch_no"),
            F.max("batch_no").alias("last_batch_no"),
            F.max_by("run", "batch_no").alias("run"),
        )
    )
    job_builds = job_batches.join(
        shuffled(warehouse.builds.read()), ["run", *BUCKET_KEY]
    )
    trade_count = F.zeroifnull("event_count").cast("bigint").alias("trades")
    states = warehouse.ledger.read().select("job_id", "status", "retry_count")
    histories = job_builds.join(shuffled(states), "job_id")
    return histories.select(
        "batch_no", *BUCKET_KEY, "status", "retry_count", "last_batch_no", trade_count
    )


def update_ledger(
    warehouse: Warehouse,
    attempts: DataFrame,
    run: Run,
    days: DayFilter = None,
    count: int | None = None,
) -> ChangeSet:
    """Merge attempts, as returned by :func:`jobs.normalize_attempts`, into the ledger."""
    entries = lifecycle.create_ledger_entries(attempts)
    update_rules = lifecycle.LEDGER_UPDATE_RULES
    return warehouse.ledger.merge(
        entries, on_update=update_rules, days=days, count=count, step=run.name
    )


def _queue_checkpoint_path(warehouse: Warehouse, number: int | str) -> str:
    return f"{warehouse.queue.revisions.folder}/{WORKED_THROUGH}{number}"


def _deduplicate_jobs(messages: DataFrame) -> DataFrame:
    return messages.groupBy(*JOB_FIELDS).agg(F.max("retry_count").alias("retry_count"))


class _WorkerSession:
    """Processes the persisted jobs of a single run."""

    def __init__(self, warehouse: Warehouse, jobs: DataFrame, run: Run, config: Rules):
        self.warehouse = warehouse
        self.jobs = jobs
        self.run = run
        self.rules = config
        self.began = monotonic()
        self.days, self.count = run_concurrently(
            warehouse.spark, lambda: warehouse.ledger.days_of(jobs), jobs.count
        )
        # Raw table revisions that the latest builds were computed from, or None if unknown.
        self.built_from = None

    def work(self, retry: bool) -> WorkerResult:
        warehouse, run = self.warehouse, self.run
        _, builds = run_concurrently(
            warehouse.spark, self._start, lambda: self._build(self.jobs, run)
        )
        fact_changes, (attempts, retry_builds) = run_concurrently(
            warehouse.spark,
            lambda: self._store(builds, run),
            lambda: self._route(builds, retry),
        )
        changes_by_run = {run: fact_changes}
        if retry_builds:
            # Successful buckets are never rebuilt, so each bucket has at most one bar to store.
            retry_run = replace(run, name=f"{run.name}-retried")
            changes_by_run[retry_run] = self._store(
                reduce(DataFrame.union, retry_builds), retry_run
            )
        run_concurrently(
            warehouse.spark,
            lambda: [
                serving.propagate_fact_changes(warehouse, changes, step)
                for step, changes in changes_by_run.items()
            ],
            lambda: self._record(attempts),
        )
        latest_builds = reduce(_upsert_builds, retry_builds, builds)
        change_sets = list(filter(None, changes_by_run.values()))
        return WorkerResult(warehouse, self.jobs, self.days, latest_builds, change_sets)

    def _start(self) -> None:
        self.warehouse.ledger.merge(
            lifecycle.create_running_entries(self.jobs, self.run.at),
            on_update=lifecycle.LEDGER_START_RULES,
            days=self.days,
            count=self.count,
            step=f"{self.run.name}-start",
        )

    def _build(
        self, jobs: DataFrame, run: Run, previous_builds: DataFrame | None = None
    ) -> DataFrame:
        """Build bars for the jobs' buckets and validate them against the current symbol dimension.

        Bars in ``previous_builds`` are reused until the raw table changes, so retries rarely
        rescan the trades.
        """
        warehouse = self.warehouse
        buckets = jobs.select(*BUCKET_KEY).distinct()
        raw_revisions = warehouse.raw.revisions.current()
        symbols = warehouse.symbols.read()
        if raw_revisions == self.built_from:
            builds = lifecycle.with_build_result(
                previous_builds.join(buckets, BUCKET_KEY, "left_semi"), symbols
            )
        else:
            trades_override = self.rules.trades
            prefilter = make_bucket_prefilter(jobs, self.count)
            trades = (
                warehouse.raw.read(self.days, prefilter)
                if trades_override is None
                else prefilter(trades_override)
            )
            builds = lifecycle.build_bucket_bars(buckets, trades, symbols, self.count)
        self.built_from = (
            None if warehouse.builds.revisions.made_by(run.name) else raw_revisions
        )
        return record_builds(warehouse, builds, run)

    def _store(self, builds: DataFrame, run: Run) -> ChangeSet | None:
        results_to_write = [BUILT, EMPTY] if self.rules.drop_empty else [BUILT]
        bars = builds.filter(F.col("result").isin(results_to_write))
        if bars.isEmpty():
            return None
        return write_bars(
            self.warehouse, bars, run, self.rules.mode, self.days, self.count
        )

    def _route(
        self, builds: DataFrame, retry: bool
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Write retry messages for failed jobs and, if ``retry`` is set, rerun those jobs.

        Returns all attempts and the builds from each retry round.
        """
        retry_table = self.warehouse.retries
        jobs = self.jobs
        run = self.run
        attempts = []
        retry_builds = []
        consumed_messages = self._of_jobs(retry_table)
        while True:
            now = self.run.at + timedelta(
                milliseconds=round(1000 * (monotonic() - self.began))
            )
            attempts.append(
                lifecycle.create_attempts(jobs, builds, run.at, now, self.count)
            )
            routed = lifecycle.route_attempts(
                lifecycle.with_placeholder_attempt_id(attempts[-1])
            )
            retry_changes = retry_table.swap(
                consumed_messages,
                lifecycle.create_retry_messages(routed),
                step=run.name,
            )
            if not (retry and retry_changes.adds_rows):
                return reduce(DataFrame.union, attempts), retry_builds
            run = replace(
                self.run, name=f"{self.run.name}-retry-{len(attempts)}", at=now
            )
            consumed_messages = retry_changes.added
            jobs = consumed_messages.withColumn("queued_at", time_literal(now))
            retry_builds.append(builds := self._build(jobs, run, builds))

    def _record(self, attempts: DataFrame) -> None:
        """Log the attempts, update the ledger, and replace these jobs' dead letters.

        Only jobs that failed permanently in this run are left with a dead letter.
        """
        warehouse, run = self.warehouse, self.run
        formatted = attempts.withColumn("time_bucket", format_iso_time("time_bucket"))
        attempt_rows = warehouse.attempts.with_ids(
            formatted, order=["job_id", "retry_count"]
        )
        logged_attempts = lifecycle.normalize_attempts(
            warehouse.attempts.append(attempt_rows, step=run.name).added
        )
        old_dead_letters = self._of_jobs(warehouse.dead_letters)
        new_dead_letters = lifecycle.dead_letters(
            lifecycle.route_attempts(logged_attempts)
        )
        run_concurrently(
            warehouse.spark,
            lambda: update_ledger(
                warehouse, logged_attempts, run, self.days, self.count
            ),
            lambda: warehouse.dead_letters.swap(
                old_dead_letters, new_dead_letters, step=run.name
            ),
        )

    def _of_jobs(self, table: Table) -> DataFrame:
        return table.read().join(
            disable_broadcast_if_large(self.jobs, self.count), "job_id", "left_semi"
        )


def _upsert_builds(builds: DataFrame, later: DataFrame) -> DataFrame:
    return builds.join(later, BUCKET_KEY, "left_anti").unionByName(later)
