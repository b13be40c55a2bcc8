"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names the operators use internally, plus one name that requires quoting.
CONFLICTING_COLUMNS = (
    "row doc variant spans starts key id digest size found draw origin copies target salt salts "
    "node pos col shared located content shard identity original payload class_id worded a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "é 😀 \x00 a\xa0b\u2003c \ufeff",
    "\n\nx\n",
]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi né su ta vö ri en ba"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_overlapping_documents(
    seed: int, count: int = 60
) -> list[tuple[int, str | None]]:
    """Generate unordered documents with shared passages, repeated text and exact duplicates."""
    rng = random.Random(seed)
    passages = [generate_text(rng, rng.randint(5, 70)) for _ in range(6)]
    texts = [*EDGE_CASE_TEXTS, "a" * 130, "ab " * 200]
    while len(texts) < count:
        parts = [
            (
                rng.choice(passages)[rng.choice([0, 0, 9]) :]
                if rng.random() < 0.4
                else generate_text(rng, 25)
            )
            for _ in range(rng.randint(1, 6))
        ]
        new_text = rng.choice([" ", "\n", " \t "]).join(parts)
        texts.append(rng.choice(texts) if rng.random() < 0.15 else new_text)
    return list(zip(rng.sample(range(-count, 10 * count), count), texts))


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return create_df(spark, schema, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def positions_to_intervals(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open intervals."""
    starts = sorted(p for p in positions if p - 1 not in positions)
    return list(zip(starts, sorted(p + 1 for p in positions if p + 1 not in positions)))


def find_repeated_positions(sequences: list, window_size: int) -> list[set[int]]:
    """For each sequence in order, return the positions covered by a previously seen window."""
    seen, result = set(), []
    for sequence in sequences:
        result.append(set())
        for start in range(len(sequence) - window_size + 1):
            window = sequence[start : start + window_size]
            if window in seen:
                result[-1].update(range(start, start + window_size))
            seen.add(window)
    return result


def has_same_rows(actual, expected) -> bool:
    return Counter(map(tuple, actual)) == Counter(map(tuple, expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_no_python_udfs(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|InArrow", get_executed_plan(df))
