"""Streaming jobs that monitor pipeline health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradebars.operators import job_reports, jobs, monitoring, validation
from tradebars.plans.run import Run
from tradebars.sources.table import Table
from tradebars.streaming.runner import cached, foreach_batch, upsert_updates


def ingest_counts(
    requests: DataFrame, counts: Table, checkpoint: str
) -> DataStreamWriter:
    """Count received, accepted and rejected requests per minute. State is one row per minute."""
    counts_df = validation.count_requests_per_minute(
        validation.validate_requests(requests)
    )
    return upsert_updates(counts_df, counts, checkpoint)


def job_states(
    attempts: DataFrame, seen: Table, states: Table, checkpoint: str
) -> DataStreamWriter:
    """Track each job's state, tolerating out-of-order and duplicate attempts.

    Any job can be replayed at any time, so state can never expire. It is therefore stored in
    tables rather than executor memory. ``seen`` stores the attempt ids processed so far.
    """

    @cached
    def process_batch(batch_df: DataFrame, run: Run) -> None:
        ids_df = batch_df.select("attempt_id").distinct()
        min_id, max_id = batch_df.agg(F.min("attempt_id"), F.max("attempt_id")).first()
        seen_ids_df = seen.read().filter(F.col("attempt_id").between(min_id, max_id))
        new_ids_df = seen.append(
            ids_df.join(seen_ids_df, "attempt_id", "left_anti"), step=run.name
        ).added
        batch_states_df = job_reports.attempts_to_job_states(batch_df)
        new_states_df = batch_states_df.join(
            new_ids_df, F.expr("last_attempt_id = attempt_id"), "left_semi"
        )
        existing_df = states.read_near(batch_df).join(
            batch_df.select("job_id").distinct(), "job_id"
        )
        merged_df = job_reports.merge_job_states(existing_df.unionByName(new_states_df))
        states.swap(existing_df, merged_df, step=run.name)

    return foreach_batch(jobs.normalize_attempts(attempts), checkpoint, process_batch)


def backlog_episodes(
    snapshots: DataFrame, episodes: Table, checkpoint: str
) -> DataStreamWriter:
    """Maintain one row per backlog episode. Snapshots must arrive in chronological order."""

    @cached
    def process_batch(batch_df: DataFrame, run: Run) -> None:
        open_episodes_df = episodes.read().filter(F.col("cleared_at").isNull())
        affected_df = open_episodes_df.join(
            batch_df.select("run_id").distinct(), "run_id", "left_semi"
        )
        episodes.swap(
            affected_df,
            monitoring.find_backlog_episodes(batch_df, affected_df),
            step=run.name,
        )

    return foreach_batch(snapshots, checkpoint, process_batch)
