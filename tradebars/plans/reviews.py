"""Jobs that export files for manual review."""

import logging

from pyspark.sql import DataFrame

from tradebars.operators import clipping, metric_files
from tradebars.sources.revisions import Export

log = logging.getLogger(__name__)


def screen_price_outliers(trades: DataFrame, review_dir: str) -> DataFrame:
    """Export trades with outlier prices (likely typos) and return a summary per symbol and day."""
    ranges = clipping.compute_clipping_ranges(trades)
    Export(trades.sparkSession, review_dir).write(
        clipping.get_clipped_trades(trades, ranges)
    )
    return clipping.summarize_clipping(ranges)


def clean_queue_files(lines: DataFrame, output_dir: str) -> tuple[DataFrame, int]:
    """Rewrite queue depth lines as typed CSV and return the records and the skipped line count."""
    export = Export(lines.sparkSession, output_dir, "csv")
    records = export.publish(metric_files.parse_queue_records(lines))
    skipped_count = (
        metric_files.filter_lines_by_file(lines, metric_files.QUEUE_FILE).count()
        - records.count()
    )
    log.info("skipped %d lines that are not records", skipped_count)
    return records, skipped_count
