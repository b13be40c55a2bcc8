"""Schema validation and database-style constraints: not null, unique and foreign key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.schemas import TableSpec


class SchemaMismatch(ValueError):
    """Raised when a DataFrame does not match its table's declared schema."""


class ConstraintViolation(ValueError):
    """Raised when rows violate a not-null, unique or foreign key constraint."""


def check_schema(df: DataFrame, spec: TableSpec, ignore: str | None = None) -> None:
    """Raise if any column is missing, unexpected or of the wrong type. Column order is ignored."""
    actual = {name: dtype for name, dtype in df.dtypes if name != ignore}
    expected = spec.sql_types
    mismatches = [
        f"{name} is {actual.get(name, 'absent')} but should be {expected.get(name, 'absent')}"
        for name in expected | actual
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise SchemaMismatch(f"{spec.name}: {'; '.join(mismatches)}")


def count_constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``table_name``, ``rule`` and the ``violations`` count for each constraint in ``spec``."""
    required = [name for name in spec.columns if name not in spec.optional]
    null_counts = df.agg(
        *[
            F.count_if(F.col(name).isNull()).alias(f"required {name}")
            for name in required
        ]
    )
    checks = [null_counts.unpivot([], None, "rule", "violations")]
    for key in dict.fromkeys(
        [spec.key, (spec.id_column,) if spec.id_column else spec.key]
    ):
        duplicates = df.groupBy(*key).count().filter(F.col("count") > 1)
        checks.append(_count_violations(duplicates, f"unique {', '.join(key)}"))
    return _with_table_name(reduce(DataFrame.unionByName, checks), spec)


def count_foreign_key_violations(
    df: DataFrame, spec: TableSpec, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count distinct keys missing from ``parent``, in :func:`count_constraint_violations` format."""
    orphans = df.select(*key).distinct().join(parent, list(key), "left_anti")
    return _with_table_name(_count_violations(orphans, f"known {', '.join(key)}"), spec)


def enforce_constraints(*checks: DataFrame) -> None:
    """Run the given checks in one job and raise if any constraint is violated."""
    failed_checks = (
        reduce(DataFrame.unionByName, checks).filter(F.col("violations") > 0).collect()
    )
    if failed_checks:
        messages = (
            f"{table}: {rule} ({count} violations)"
            for table, rule, count in sorted(failed_checks)
        )
        raise ConstraintViolation("; ".join(messages))


def _count_violations(df: DataFrame, rule: str) -> DataFrame:
    return df.agg(F.lit(rule).alias("rule"), F.count("*").alias("violations"))


def _with_table_name(checks: DataFrame, spec: TableSpec) -> DataFrame:
    return checks.select(F.lit(spec.name).alias("table_name"), "rule", "violations")
