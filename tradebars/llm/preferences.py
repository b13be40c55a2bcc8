"""Formatting chosen and rejected conversations for preference training.

Uses only built-in Spark functions, and formatting pairs requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebars.functions.arrays import let, running_sum
from tradebars.llm.expressions import span
from tradebars.llm.frames import quoted_col, unpack_row, pack_row


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``after_role``, text, ``closing``, ``separator``.

    Defaults to ChatML. Loss is computed on the text and ``closing`` of turns whose role is in
    ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def written(self, turn: Column) -> Column:
        return F.concat(
            self.header(turn), turn["text"], F.lit(self.closing + self.separator)
        )


def group_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into an id and ``turns`` array per conversation.

    A conversation is one training example, so like a document it must fit in a single row.
    Duplicate rows are removed. Turns are sorted by number, nulls last, with ties broken by role and
    text. Rows with a null id are dropped. Other columns are ignored.
    """
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    sorted_turns = F.sort_array(F.collect_set(turn))
    messages = F.transform(sorted_turns, lambda t: t.dropFields("unnumbered", "turn"))
    return (
        turns.filter(quoted_col(id_col).isNotNull())
        .groupBy(quoted_col(id_col))
        .agg(messages.alias("turns"))
    )


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    chosen_col: str = "chosen",
    rejected_col: str = "rejected",
) -> DataFrame:
    """Split two arrays of turns (``role``, ``text``) into one prompt and two completions.

    Adds these columns, replacing any input columns of the same names:

    - ``prompt_turns`` and ``prompt``: the turn count and rendered text of the longest common
      prefix of the two conversations;
    - ``chosen_completion`` and ``rejected_completion``: the remaining turns of each conversation,
      so that prompt plus completion is the full conversation;
    - ``chosen_mask`` and ``rejected_mask``: the code point spans in the completion that contribute
      to the loss. Everything else is masked out;
    - ``usable``: whether both completions contain a turn with a role in ``trained_roles``.

    A null conversation or text is treated as empty, and a null role as the template's
    ``missing_role``. Identical conversations give two empty completions, and one that is a prefix
    of the other gives one; such rows are kept but are not usable. Rows are processed independently.
    """
    sides = {"chosen": quoted_col(chosen_col), "rejected": quoted_col(rejected_col)}
    rows = pack_row(
        pairs,
        **{side: _fill_turn_defaults(turns, template) for side, turns in sides.items()},
    )
    turn_matches = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    prefix_length = F.array_position(F.array_append(turn_matches, False), False) - 1
    rows = rows.withColumn("shared", prefix_length.cast("int"))

    prompt = F.slice("chosen", 1, F.col("shared"))
    output_cols = {
        "prompt_turns": F.col("shared"),
        "prompt": _render_turns(prompt, template),
    }
    usable = F.lit(True)
    for side in sides:
        completion = F.slice(side, F.col("shared") + 1, F.size(side))
        output_cols[f"{side}_completion"] = _render_turns(completion, template)
        output_cols[f"{side}_mask"] = _loss_spans(completion, template)
        usable &= F.exists(
            completion, lambda turn: turn["role"].isin(*template.trained_roles)
        )
    return unpack_row(rows, output_cols | {"usable": usable})


def _fill_turn_defaults(turns: Column, template: ChatTemplate) -> Column:
    return F.transform(
        F.coalesce(turns, F.array()),
        lambda turn: F.struct(
            F.coalesce(turn["role"], F.lit(template.missing_role)).alias("role"),
            F.coalesce(turn["text"], F.lit("")).alias("text"),
        ),
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return F.array_join(F.transform(turns, template.written), "")


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    """Compute loss spans from lengths alone, so template markers inside a text cannot shift them."""

    def build_span(turn: Column, end: Column) -> Column:
        start = end - F.length(template.written(turn)) + F.length(template.header(turn))
        is_trained_role = turn["role"].isin(*template.trained_roles)
        return F.when(is_trained_role, span(start, end - len(template.separator)))

    def build_spans(turn_array: Column) -> Column:
        ends = running_sum(
            F.transform(turn_array, lambda turn: F.length(template.written(turn)))
        )
        return F.array_compact(F.zip_with(turn_array, ends, build_span))

    return let(turns, build_spans)
