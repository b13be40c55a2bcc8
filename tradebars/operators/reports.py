"""Bar report queries for a single request. ``facts`` must include the bar's minute as ``ts``."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebars.functions.times import day_in_range, time_in_range
from tradebars.functions.wire import REPORT_FIELD_MAPPING
from tradebars.operators.ordered import with_position
from tradebars.operators.paging import Page, paginate
from tradebars.operators.star import SYMBOL_DEFAULTS
from tradebars.schemas import FACT_MEASURES

REPORT_COLUMNS = ["id", "symbol", "ts", *FACT_MEASURES]

_SORT_DIRECTIONS = {"": F.asc, "asc": F.asc, "desc": F.desc}


@dataclass(frozen=True)
class BarFilter:
    """Filter criteria for the bar report. All fields are optional and all bounds are inclusive.

    Time bounds apply to a bar's start. Price bounds apply to its mean price, not its high or low.
    """

    symbol: str | None = None
    start: datetime | None = None
    end: datetime | None = None
    min_price: Decimal | None = None
    max_price: Decimal | None = None

    def condition(self) -> Column:
        predicates = [time_in_range("ts", self.start, self.end)]
        if self.symbol is not None:
            predicates.append(F.col("symbol") == F.upper(F.lit(self.symbol)))
        if self.min_price is not None:
            predicates.append(F.col("avg_price") >= self.min_price)
        if self.max_price is not None:
            predicates.append(F.col("avg_price") <= self.max_price)
        return reduce(operator.and_, predicates)

    def days(self) -> Column:
        """Return the time bounds as a predicate on ``day``, for partition pruning."""
        return day_in_range(self.start, self.end)


def build_report_order(sort: Sequence[str] = ()) -> list[Column]:
    """Build the sort order: ``ts`` descending, then the requested sort keys, then ``id``.

    Each key is ``field``, ``field,asc`` or ``field,desc``, using the column name or the JSON name.
    """
    sort_columns = []
    for key in sort:
        field, _, direction = key.partition(",")
        column = REPORT_FIELD_MAPPING.get(field, field)
        if column not in REPORT_COLUMNS or direction.lower() not in _SORT_DIRECTIONS:
            raise ValueError(
                f"cannot sort by {key!r}; the fields are {', '.join(REPORT_COLUMNS)}"
            )
        sort_columns.append(_SORT_DIRECTIONS[direction.lower()](column))
    return [F.desc("ts"), *sort_columns, F.asc("id")]


def filter_bars(facts: DataFrame, bar_filter: BarFilter) -> DataFrame:
    """Return all report rows that match the filter, unsorted."""
    return facts.filter(bar_filter.condition()).select(*REPORT_COLUMNS)


def get_bars_page(
    facts: DataFrame,
    bar_filter: BarFilter = BarFilter(),
    page: Page = Page(),
    sort: Sequence[str] = (),
) -> DataFrame:
    """Return one page of the report, with ``position``, ``total_rows`` and ``total_pages``."""
    return paginate(
        filter_bars(facts, bar_filter), "ts", build_report_order(sort), page
    )


def with_symbol_attributes(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add company name, sector and exchange."""
    return bars.join(symbols.select("symbol", *SYMBOL_DEFAULTS), "symbol")


def served_symbols(facts: DataFrame) -> DataFrame:
    """Return the distinct symbols in ``facts``, with their ``position`` in ascending order."""
    symbols = facts.select("symbol").distinct()
    return with_position(symbols, ["symbol"], block=F.substring("symbol", 1, 2))
