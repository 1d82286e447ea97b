"""Test preference pair formatting against hand-written results. All chat turns are synthetic."""

from __future__ import annotations

import re

from tests.llm.corpus import with_conflicting_columns
from tests.support import get_explain_plan, df_from_tuples
from watchlake.llm.preferences import ChatTemplate, format_preferences

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate(
    opening="[", after_role=":", closing="]", separator=" ", trained_role="a"
)


def make_turns_df(spark, *conversations):
    """Build one turn per word of each conversation string, alternating roles ``u`` and ``a``."""
    records = [
        (conv_id, turn, "ua"[turn % 2], word)
        for conv_id, text in enumerate(conversations)
        for turn, word in enumerate(text.split())
    ]
    return df_from_tuples(spark, TURNS_SCHEMA, reversed(records))


def collect_rendered_pairs(df):
    def extract_trainable_spans(row, side):
        return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]

    return [
        (
            r.prompt,
            r.chosen,
            r.rejected,
            extract_trainable_spans(r, "chosen"),
            extract_trainable_spans(r, "rejected"),
            r.trainable,
        )
        for r in df.orderBy("conv_id", "part").collect()
    ]


def test_common_prefix_becomes_prompt(spark):
    chosen_df = make_turns_df(
        spark, "hi ok why s😀 more same", "hi ok", "x y", "hi ok then bye", "alone"
    )
    rejected_df = make_turns_df(
        spark, "hi ok why no more same", "hi ok", "z y", "hi ok"
    )
    result = format_preferences(chosen_df, rejected_df, MINIMAL_TEMPLATE)
    assert collect_rendered_pairs(result) == [
        (
            "[u:hi] [a:ok] [u:why] ",
            "[a:s😀] [u:more] [a:same] ",
            "[a:no] [u:more] [a:same] ",
            ["s😀]", "same]"],
            ["no]", "same]"],
            True,
        ),
        ("[u:hi] [a:ok] ", "", "", [], [], False),
        ("", "[u:x] [a:y] ", "[u:z] [a:y] ", ["y]"], ["y]"], True),
        ("[u:hi] [a:ok] ", "[u:then] [a:bye] ", "", ["bye]"], [], False),
        ("", "[u:alone] ", "", [], [], False),
    ]
    assert [row.prompt_turns for row in result.orderBy("conv_id").collect()] == [
        3,
        2,
        0,
        2,
        0,
    ]
    assert not re.search("Python|Pandas|InArrow", get_explain_plan(result))


def test_splits_long_conversation_into_parts(spark):
    chosen_df = make_turns_df(spark, "a b c d e f")
    rejected_df = make_turns_df(spark, "a b c X e f g")
    assert collect_rendered_pairs(
        format_preferences(chosen_df, rejected_df, MINIMAL_TEMPLATE, turns_per_row=2)
    ) == [
        ("[u:a] [a:b] ", "", "", [], [], False),
        ("[u:c] ", "[a:d] ", "[a:X] ", ["d]"], ["X]"], True),
        ("", "[u:e] [a:f] ", "[u:e] [a:f] ", ["f]"], ["f]"], True),
        ("", "", "[u:g] ", [], [], False),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    shared_turns = [
        (None, None, None, None),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    chosen_df = df_from_tuples(
        spark,
        TURNS_SCHEMA,
        [*shared_turns, *shared_turns, (None, 2, "assistant", long_text)],
    )
    rejected_df = df_from_tuples(
        spark, TURNS_SCHEMA, [*shared_turns[::-1], (None, 7, "assistant", "")]
    )
    assert collect_rendered_pairs(
        format_preferences(with_conflicting_columns(chosen_df), rejected_df)
    ) == [
        (
            "<|im_start|>unknown\n<|im_end|>\n"
            "<|im_start|>user\na<|im_end|>\n<|im_start|>user\nb<|im_end|>\n",
            f"<|im_start|>assistant\n{long_text}<|im_end|>\n",
            "<|im_start|>assistant\n<|im_end|>\n",
            [f"{long_text}<|im_end|>"],
            ["<|im_end|>"],
            True,
        )
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rendered_pairs(
            format_preferences(make_turns_df(spark), make_turns_df(spark))
        )
        == []
    )
