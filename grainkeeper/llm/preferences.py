"""Format preference pairs as a shared prompt and two completions with loss masks.

Preference data consists of two full conversations, one chosen and one rejected. Their longest
common prefix of turns is rendered once as the prompt. The remaining turns on each side form its
completion, in which only text from the trained roles contributes to the loss.

Each pair is one training example in a single row, so formatting needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import any_of, as_column
from grainkeeper.llm.rows import PassthroughFrame
from grainkeeper.llm.tokenizing import TokenizerSpec
from grainkeeper.llm.words import to_list_array, sizes_to_offsets
from grainkeeper.plans.shipping import ship_package

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``after_role``, text, ``closing`` and ``gap``.

    For trained roles, both the text and the closing marker contribute to the loss, so the model
    also learns when to stop.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def segments(self, turns: Column) -> Column:
        """Render turns as an array of segments, each with ``text`` and a ``trained`` flag."""

        def make_segment(text: Column, trained: Column) -> Column:
            return F.struct(text.alias("text"), trained.alias("trained"))

        def render_turn(turn: Column) -> Column:
            header = F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))
            return F.array(
                make_segment(header, F.lit(False)),
                make_segment(
                    F.concat(turn["text"], F.lit(self.closing)), self.trains_on(turn)
                ),
                make_segment(F.lit(self.gap), F.lit(False)),
            )

        return F.flatten(F.transform(turns, render_turn))

    def trains_on(self, turn: Column) -> Column:
        """Return whether the turn's role is in ``trained_roles``."""
        return turn["role"].isin(*self.trained_roles)

    def is_forged_by(self, turn: Column) -> Column:
        """Return whether the turn contains template markers that could inject extra turns."""
        content = F.concat(turn["role"], turn["text"])
        markers = [marker for marker in (self.opening, self.closing) if marker.strip()]
        return any_of([F.lit(False), *(content.contains(marker) for marker in markers)])


def collect_turns(turns: DataFrame) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into a ``turns`` array per ``conv_id``.

    Rows are deduplicated before aggregation. Turns are sorted by number with nulls last, and ties
    are broken by role and text. Rows with a null ``conv_id`` are dropped. Each conversation is one
    training example and, like a document, must fit in a single row.
    """
    distinct_turns = (
        turns.select("conv_id", "turn", "role", "text")
        .dropna(subset="conv_id")
        .distinct()
    )
    sortable_turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text"
    )
    sorted_turns = F.transform(
        F.sort_array(F.collect_list(sortable_turn)),
        lambda turn: turn.dropFields("unnumbered", "turn"),
    )
    return distinct_turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    chosen: str = "chosen",
    rejected: str = "rejected",
) -> DataFrame:
    """Split conversation pairs (arrays of ``role`` and ``text``) at the first differing turn.

    Adds ``status``, ``shared_turns``, ``prompt``, ``chosen_completion`` and
    ``rejected_completion``. Completions are arrays of ``text`` and ``trained``. Concatenating the
    prompt with a completion's texts gives that side's full rendered conversation.

    No rows are dropped; train on those with status ``ok``. The other statuses are ``identical``,
    ``no_prompt`` (no common prefix), ``no_answer`` (a completion has no turn from a trained role)
    and ``markup`` (a turn contains template markers).

    Null conversations and texts are treated as empty, null turns are skipped, and null roles become
    ``unknown``. Nothing is truncated. Duplicate rows are preserved, empty input produces empty
    output, and result columns overwrite input columns of the same name.
    """
    passthrough = PassthroughFrame(
        pairs,
        chosen=_normalize_conversation(chosen),
        rejected=_normalize_conversation(rejected),
    )
    turn_matches = F.zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    first_mismatch = F.array_position(F.array_append(turn_matches, False), False)
    with_prefix_length = passthrough.rows.withColumn(
        "shared", (first_mismatch - 1).cast("int")
    )

    prefix_length = F.col("shared")
    completions = {
        side: F.slice(side, prefix_length + 1, F.size(side)) for side in _SIDES
    }
    missing_answer = any_of(
        ~F.exists(turns, template.trains_on) for turns in completions.values()
    )
    status = (
        F.when(F.col("chosen") == F.col("rejected"), "identical")
        .when(prefix_length == 0, "no_prompt")
        .when(missing_answer, "no_answer")
        .when(
            F.exists(
                F.concat("chosen", completions["rejected"]), template.is_forged_by
            ),
            "markup",
        )
        .otherwise("ok")
    )
    return passthrough.restore(
        with_prefix_length,
        status=status,
        shared_turns=prefix_length,
        prompt=F.array_join(
            template.segments(F.slice("chosen", 1, prefix_length))["text"], ""
        ),
        **{
            f"{side}_completion": template.segments(turns)
            for side, turns in completions.items()
        },
    )


def tokenize_preferences(formatted: DataFrame, tokenizer: TokenizerSpec) -> DataFrame:
    """Add ``prompt_ids``, plus ``_ids`` and a loss ``_mask`` (true if trained) for each side.

    The prompt is encoded once, so both sides share identical prompt tokens. Segments are encoded
    separately, so no token crosses a mask boundary.

    Args:
        formatted: Output of ``format_preferences``.
        tokenizer: Must have no ``end_id``, since the template already terminates each turn.
    """
    if tokenizer.end_id is not None:
        raise ValueError(
            "The template closes the turns, so the vocabulary must have no end id"
        )

    @F.arrow_udf("struct<ids: array<int>, mask: array<boolean>>")
    def encode(segments: pa.Array) -> pa.Array:
        texts, trained = segments.flatten().flatten()
        token_lists = pa.concat_arrays([ids for _, ids in tokenizer.encode(texts)])
        lengths = token_lists.value_lengths().to_numpy()
        offsets = sizes_to_offsets(lengths)[
            sizes_to_offsets(segments.value_lengths().to_numpy())
        ]
        values = [
            token_lists.flatten(),
            np.repeat(trained.to_numpy(zero_copy_only=False), lengths),
        ]
        columns = [to_list_array(offsets, value) for value in values]
        return pa.StructArray.from_arrays(columns, ["ids", "mask"])

    ship_package(formatted.sparkSession)
    prompt = F.array(
        F.struct(F.col("prompt").alias("text"), F.lit(False).alias("trained"))
    )
    encoded_completions = {side: encode(f"{side}_completion") for side in _SIDES}
    passthrough = PassthroughFrame(
        formatted, prompt=encode(prompt), **encoded_completions
    )
    output_cols = {
        f"{side}_{field}": F.col(side)[field]
        for side in _SIDES
        for field in ("ids", "mask")
    }
    return passthrough.restore(
        passthrough.rows, prompt_ids=F.col("prompt.ids"), **output_cols
    )


def _normalize_conversation(conversation_col: str) -> Column:
    """Drop null turns, fill other nulls with defaults, and keep only ``role`` and ``text``."""

    def fill_nulls(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit("unknown"))
        text = F.coalesce(turn["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.coalesce(
        F.transform(F.array_compact(as_column(conversation_col)), fill_nulls), F.array()
    )
