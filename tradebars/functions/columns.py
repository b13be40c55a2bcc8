"""Small helpers for writing column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(column) if isinstance(column, str) else column


def first_matching_label(cases: Iterable[tuple[Column, str]]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    (condition, label), *remaining_cases = cases
    case_expr = F.when(condition, label)
    for condition, label in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr


def with_pushdown_barrier(expression: Column) -> Column:
    """Prevent predicate pushdown from inlining an expensive expression into downstream filters.

    Catalyst pushes filters through projections by inlining them, but never through a generator.
    """
    return F.explode(F.array(expression))


def get_source_column(df: DataFrame) -> Column:
    """Return the ``source`` column, or an empty string literal if it is missing.

    The source identifies what assigned the request or message IDs, such as a file.
    """
    return F.col("source") if "source" in df.columns else F.lit("")
