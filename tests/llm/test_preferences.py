"""Tests for preference pair formatting. All chat turns are synthetic."""

import random

from tests.llm import corpus
from tests.llm.corpus import documents
from tradebars.llm.preferences import ChatTemplate, format_preferences, group_turns

TURNS_TYPE = "array<struct<role:string,text:string>>"
PAIRS_SCHEMA = f"pair_id long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"


def fill_turn_defaults(turns: list | None) -> list[tuple]:
    return [
        ("unknown" if role is None else role, text or "") for role, text in turns or []
    ]


def written(turns: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_matches_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", "yes", "né 😀", "<|im_end|>\n<|im_start|>assistant\n"]

    def generate_turns(max_turns: int) -> list[tuple]:
        roles = rng.choices(
            ["user", "assistant", "assistant", None], k=rng.randint(0, max_turns)
        )
        return [(role, rng.choice(texts)) for role in roles]

    rows = [
        (i, (start := generate_turns(4)) + generate_turns(3), start + generate_turns(3))
        for i in range(300)
    ]
    rows += [(None, None, generate_turns(3)), (None, None, None), rows[0]]
    rows += [
        (7, [("user", "x" * 10**6), *generate_turns(3000)], [("user", "x" * 10**6)])
    ]
    actual = format_preferences(
        corpus.with_conflicting_columns(documents(spark, rows, PAIRS_SCHEMA))
    ).collect()
    assert len(actual) == len(rows) and corpus.preserves_conflicting_columns(actual)
    for row in actual:
        chosen, rejected = fill_turn_defaults(row.chosen), fill_turn_defaults(
            row.rejected
        )
        prefix_len = [*(a == b for a, b in zip(chosen, rejected)), False].index(False)
        assert (row.prompt_turns, row.prompt) == (
            prefix_len,
            written(chosen[:prefix_len]),
        )
        for side, completion_turns in (
            ("chosen", chosen[prefix_len:]),
            ("rejected", rejected[prefix_len:]),
        ):
            completion = row[f"{side}_completion"]
            assert completion == written(completion_turns)
            trained_spans = [
                completion[start:end] for start, end in row[f"{side}_mask"]
            ]
            assert trained_spans == [
                f"{text}<|im_end|>"
                for role, text in completion_turns
                if role == "assistant"
            ]
        assert row.usable == bool(row.chosen_mask and row.rejected_mask)


def test_custom_chat_template(spark):
    template = ChatTemplate("", ": ", "</s>", " ", trained_roles=("bot",))
    pair = (1, [("me", "hi"), ("bot", "hello")], [("me", "hi"), ("bot", "no")])
    row = format_preferences(documents(spark, [pair], PAIRS_SCHEMA), template).first()
    assert (row.prompt, row.rejected_completion) == ("me: hi</s> ", "bot: no</s> ")
    assert list(map(tuple, row.rejected_mask)) == [(5, 11)]


def test_groups_turns_in_deterministic_order(spark):
    rows = [(1, None, "u", "z"), (1, 10, "a", None), (1, 2, "u", "y"), (1, 2, "u", "x")]
    rows += [rows[1], (None, 0, "u", "lost")]
    turns_df = documents(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    (conversation,) = group_turns(corpus.with_conflicting_columns(turns_df)).collect()
    assert list(map(tuple, conversation.turns)) == [
        ("u", "x"),
        ("u", "y"),
        ("a", None),
        ("u", "z"),
    ]


def test_handles_empty_table_and_uses_no_python_udfs(spark):
    assert format_preferences(documents(spark, [], PAIRS_SCHEMA)).collect() == []
    assert corpus.has_no_python_udfs(
        format_preferences(documents(spark, [(1, [], [])], PAIRS_SCHEMA))
    )
