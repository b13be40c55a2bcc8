import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import create_df
from tradebars.llm import frames


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_uses_salted_join_above_broadcast_threshold(spark, monkeypatch, how):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 10)
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = create_df(
        spark, "key long, name string", [(0, "a"), (0, "b"), (4, "c"), (5, "d")]
    )
    joined_df = frames.skew_safe_join(skewed_df, lookup_df, "key", F.col("id"), how)
    assert "salt" in corpus.get_executed_plan(joined_df)
    assert corpus.has_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize("kind, shuffled", [("long", 3), ("int", 1000)])
def test_unmatched_rows_are_filtered_before_shuffle(spark, monkeypatch, kind, shuffled):
    def salted_join_spy(df, *args):
        row_counts.append(df.count())
        return original_join(df, *args)

    original_join, row_counts = frames.salted_join, []
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "salted_join", salted_join_spy)
    lookup_df = create_df(spark, f"id {kind}", [(1,), (500,), (999,), (None,)])
    actual = frames.skew_safe_join(
        spark.range(1000), lookup_df, "id", F.col("id"), "left_semi"
    ).collect()
    assert corpus.has_same_rows(actual, [(1,), (500,), (999,)]) and row_counts == [
        shuffled
    ]
