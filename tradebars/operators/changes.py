"""Keyed merges, expressed as change sets of added and removed rows.

Merge rules are SQL expressions, as in ``MERGE INTO``: an unqualified column refers to the source
row, and ``stored.<column>`` refers to the target row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_COLUMN = "change"
ADDED = "added"
REMOVED = "removed"

# New ids are generated in this many independent hash buckets, so no single task numbers all rows.
ID_BUCKETS = 4096


def with_change_type(df: DataFrame, change_type: str) -> DataFrame:
    """Mark every row of ``df`` as added or removed."""
    return df.selectExpr("*", f"'{change_type}' AS {CHANGE_COLUMN}")


def find_new_rows(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str] | Mapping[str, Column] = (),
) -> DataFrame:
    """Return the rows of ``source`` whose key is not in ``target``.

    An existing key with different values in ``compare_cols`` is a conflict, not a duplicate.
    Skipping it would lose a row, so the job fails instead. If ``compare_cols`` maps target columns
    to expressions over ``source``, those are evaluated for existing keys only.
    """
    if not compare_cols:
        return source.join(target, list(key), "left_anti")
    content_hash = F.xxhash64(*compare_cols)
    target_hash = F.col("_known")
    error_message = F.concat_ws(
        " ", F.lit("other content is already stored under"), *key
    )
    source_hash = (
        F.xxhash64(*compare_cols.values())
        if isinstance(compare_cols, Mapping)
        else content_hash
    )
    is_new = F.when(target_hash != source_hash, F.raise_error(error_message)).otherwise(
        target_hash.isNull()
    )
    joined = source.join(
        target.select(*key, content_hash.alias("_known")), list(key), "left"
    )
    return joined.filter(is_new).select(*source.columns)


def diff_rows(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Diff ``source`` against ``target``, setting ``action`` to inserted, updated or deleted."""
    new = source.selectExpr(*key, "struct(*) AS new")
    old = target.selectExpr(*key, "struct(*) AS old")
    action = "if(old IS NULL, 'inserted', if(new IS NULL, 'deleted', 'updated'))"
    changed = new.join(old, list(key), "full").filter("NOT new <=> old")
    labelled = changed.selectExpr("coalesce(new, old) AS row", f"{action} AS action")
    return labelled.select("row.*", "action")


def preserve_columns(*names: str) -> dict[str, str]:
    """Build ``on_update`` rules that keep the stored values of the given columns."""
    return {name: f"stored.{name}" for name in names}


def compute_merge_changes(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    on_update: Mapping[str, str],
    update_if: str = "true",
    delete_if: str = "false",
) -> DataFrame:
    """Compute the changes that merge ``source`` into ``target``, skipping no-op updates."""
    merged_columns = ", ".join(
        (
            f"if(stored IS NULL, {name}, {on_update[name]}) AS {name}"
            if name in on_update
            else name
        )
        for name in target.columns
    )
    is_updated = f"({update_if}) AND merged != stored"
    changes = f"""explode(map(
        '{REMOVED}', if(deleted OR {is_updated}, stored, NULL),
        '{ADDED}', if(NOT deleted AND (stored IS NULL OR {is_updated}), merged, NULL)
    )) AS ({CHANGE_COLUMN}, row)"""
    target_structs = target.selectExpr(*key, "struct(*) AS stored")
    return (
        source.join(target_structs, list(key), "left")
        .selectExpr(
            "*", f"struct({merged_columns}) AS merged", f"{delete_if} AS deleted"
        )
        .selectExpr(changes)
        .filter("row IS NOT NULL")
        .selectExpr("row.*", CHANGE_COLUMN)
    )


def exclude_removed_rows(
    added: DataFrame, removed: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Return the added rows that were not removed in a later version."""
    keys_match = " AND ".join(f"added.{name} = removed.{name}" for name in key)
    removed_later = F.expr(
        f"{keys_match} AND added.{version_col} < removed.{version_col}"
    )
    return added.alias("added").join(
        removed.alias("removed"), removed_later, "left_anti"
    )


def with_merge_action(
    df: DataFrame, added: DataFrame, removed: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Label each row of a merged table as ``inserted``, ``updated`` or ``kept``."""
    action = "CASE WHEN was_removed THEN 'updated' WHEN was_added THEN 'inserted' ELSE 'kept' END"
    return (
        df.join(added.selectExpr(*key, "true AS was_added"), list(key), "left")
        .join(removed.selectExpr(*key, "true AS was_removed"), list(key), "left")
        .selectExpr(*df.columns, f"{action} AS action")
    )


def generate_surrogate_ids(
    max_id: int, bucket_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Generate unique, deterministic ids above ``max_id``, with small gaps.

    Key hashes would collide across billions of rows, and a global sequence would send every row
    through one task. Instead, rows are hashed into buckets whose row numbers are interleaved.
    """
    bucket = f"pmod(xxhash64({', '.join(bucket_by)}), {ID_BUCKETS})"
    row_index = (
        f"row_number() OVER (PARTITION BY {bucket} ORDER BY {', '.join(order_by)}) - 1L"
    )
    return F.expr(f"{max_id + 1}L + ({row_index}) * {ID_BUCKETS} + {bucket}")
