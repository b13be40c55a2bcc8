"""Pagination and top-N queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebars.functions.columns import ColumnOrName
from tradebars.functions.numbers import integer_divide
from tradebars.functions.times import truncate_to_minute

DEFAULT_PAGE_SIZE = 20


@dataclass(frozen=True)
class Page:
    """A zero-based page. A negative number is treated as 0, and a size below 1 uses the default."""

    number: int = 0
    size: int = DEFAULT_PAGE_SIZE

    @property
    def length(self) -> int:
        return self.size if self.size >= 1 else DEFAULT_PAGE_SIZE

    @property
    def offset(self) -> int:
        return max(self.number, 0) * self.length


def top_n(df: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a 1-based ``position``."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn("position", position)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so even a large group shuffles few rows.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def paginate(
    df: DataFrame, time_col: str, order: Sequence[ColumnOrName], page: Page
) -> DataFrame:
    """Return the rows on ``page``, with their ``position``, ``total_rows`` and ``total_pages``.

    ``order`` must start with ``time_col`` descending. Rows are counted per minute and only the
    minutes that overlap the page are ranked, so a deep page costs no more than the first.
    The number of those minutes is bounded by the page size, so they are safe to broadcast.
    """
    end = page.offset + page.length
    minute = truncate_to_minute(time_col)
    count = F.col("count")
    rows_before = F.col("_before")
    total_rows = F.col("total_rows")
    newer_count = F.sum(count).over(Window.orderBy(F.desc("_minute"))) - count
    page_minutes = (
        df.groupBy(minute.alias("_minute"))
        .count()
        .withColumns(
            {
                "_before": newer_count,
                "total_rows": F.sum(count).over(Window.partitionBy()),
            }
        )
        .filter((rows_before < end) & (rows_before + count > page.offset))
    )
    candidates = df.withColumn("_minute", minute).join(
        F.broadcast(page_minutes), "_minute"
    )
    ranked = top_n_per_group(candidates, ["_minute"], order, end).select(
        *df.columns,
        (rows_before + F.col("position")).alias("position"),
        total_rows,
        page_count(total_rows, F.lit(page.length)).alias("total_pages"),
    )
    return ranked.filter(F.col("position").between(page.offset + 1, end))


def page_count(total_rows: Column, page_size: Column) -> Column:
    """Return the number of pages needed for ``total_rows``."""
    return integer_divide(total_rows + page_size - 1, page_size)
