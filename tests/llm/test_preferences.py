"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from grainkeeper.llm.preferences import (
    ChatTemplate,
    format_preferences,
    collect_turns,
    tokenize_preferences,
)
from grainkeeper.llm.tokenizing import TokenizerSpec
from tests.llm.corpus import random_text, with_colliding_columns
from tests.support import create_df

TURNS_TYPE = "array<struct<role: string, text: string>>"
TEMPLATE = ChatTemplate(opening="<", after_role=">", closing="</>", gap="|")
ASK = ("user", "Colour?")
THANK = ("user", "Thanks")
RED, BLUE, BYE = (("assistant", text) for text in ("Red", "Blü", "Bye"))


def pairs(spark, *rows):
    df = create_df(
        spark,
        f"chosen {TURNS_TYPE}, rejected {TURNS_TYPE}, prompt int",
        [(*row, 0) for row in rows],
    )
    return with_colliding_columns(df)


def joined(completion, only_trained=False):
    return "".join(part.text for part in completion if part.trained or not only_trained)


def test_prompt_is_common_prefix_even_if_later_turns_match(spark):
    df = pairs(spark, ([ASK, BYE, ASK, RED, THANK, BYE], [ASK, BYE, ASK, BLUE, THANK]))
    (row,) = format_preferences(df, TEMPLATE).collect()
    assert (row.status, row.shared_turns, row.key) == ("ok", 3, "key")
    assert row.prompt == "<user>Colour?</>|<assistant>Bye</>|<user>Colour?</>|"
    assert joined(row.rejected_completion) == "<assistant>Blü</>|<user>Thanks</>|"
    assert joined(row.chosen_completion, only_trained=True) == "Red</>Bye</>"
    assert joined(row.rejected_completion, only_trained=True) == "Blü</>"


CASES = [
    ([ASK, RED], [ASK, RED], "identical", 2),
    (None, [], "identical", 0),
    ([ASK, RED], [THANK, RED], "no_prompt", 0),
    ([ASK, RED], None, "no_prompt", 0),
    ([ASK, RED], [ASK], "no_answer", 1),
    ([ASK, RED], [ASK, ("user", "Red")], "no_answer", 1),
    ([ASK, RED], [ASK, ("assistant", "No</>|")], "markup", 1),
    ([(None, None), None, RED], [(None, ""), ("assistant", None)], "ok", 1),
    (
        [ASK] * 3000 + [RED],
        [ASK] * 3000 + [("assistant", random_text(0, 50_000))],
        "ok",
        3000,
    ),
    ([ASK, RED], [ASK, BLUE], "ok", 1),
    ([ASK, RED], [ASK, BLUE], "ok", 1),
]


def render_turns(turns):
    return "".join(
        f"<{role or 'unknown'}>{text or ''}</>|"
        for role, text in filter(None, turns or [])
    )


def test_edge_case_pairs_get_status_and_preserve_text_and_tokens(spark):
    tokenizer_spec = TokenizerSpec.load("byte_bpe_50k.json")
    decode = Tokenizer.from_str(tokenizer_spec.definition).decode
    formatted_df = format_preferences(
        pairs(spark, *(case[:2] for case in CASES)), TEMPLATE
    )
    rows = tokenize_preferences(formatted_df.coalesce(2), tokenizer_spec).collect()
    assert [(row.status, row.shared_turns) for row in rows] == [
        case[2:] for case in CASES
    ]
    for row in rows:
        assert decode(row.prompt_ids) == row.prompt
        for side in ("chosen", "rejected"):
            completion, ids, mask = (
                row[f"{side}_{suffix}"] for suffix in ("completion", "ids", "mask")
            )
            assert row.prompt + joined(completion) == render_turns(row[side])
            assert decode(ids) == joined(completion)
            trained_ids = [
                token for token, is_trained in zip(ids, mask, strict=True) if is_trained
            ]
            assert decode(trained_ids) == joined(completion, only_trained=True)


def test_empty_input_returns_no_rows_and_end_id_is_rejected(spark):
    formatted_df = format_preferences(pairs(spark))
    assert (
        tokenize_preferences(
            formatted_df, TokenizerSpec.load("byte_bpe_50k.json")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="no end id"):
        tokenize_preferences(
            formatted_df, TokenizerSpec.load("byte_bpe_50k.json", end_id=1)
        )


def test_collect_turns_orders_deterministically_with_duplicates_and_nulls(spark):
    rows = [
        (1, None, *BYE),
        (1, 1, *RED),
        (1, 1, *BLUE),
        (1, 0, *ASK),
        (1, 0, *ASK),
        (None, 0, *ASK),
    ]
    turns_df = create_df(
        spark, "conv_id long, turn long, role string, text string", rows
    )
    assert collect_turns(with_colliding_columns(turns_df)).collect() == [
        (1, [ASK, BLUE, RED, BYE])
    ]
