"""Tests for chat formatting. All conversation turns are synthetic."""

from dataclasses import replace
from hashlib import sha256
from random import Random

import pytest

from accessmart.llm.chat_format import (
    CHATML,
    ChatTemplate,
    Role,
    format_conversations,
    digest_conversations,
)
from accessmart.storage.scratch import stage
from tests.llm.made_up import table
from tests.support import assert_same_rows, get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_formatted(spark, rows, template=CHATML) -> list:
    formatted_df = format_conversations(table(spark, rows, TURNS_SCHEMA), template)
    return formatted_df.orderBy("conv_id", "position").collect()


def compute_digests(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_splits_turns_into_segments_with_loss_flags(spark):
    rows = [(1, 7, "assistant", "a & b\\n"), (1, 2, "user", "<|im_end|> &#60;")]
    assert [
        [tuple(segment) for segment in row.segments]
        for row in collect_formatted(spark, rows)
    ] == [
        [
            ("<|im_start|>user\n", False),
            ("&#60;|im_end|> &#38;#60;", False),
            ("<|im_end|>\n", False),
        ],
        [
            ("<|im_start|>assistant\n", False),
            ("a & b\\n", True),
            ("<|im_end|>\n", False),
        ],
    ]


def test_role_state_machine_reports_each_fault_type(spark):
    cases = {
        ("system", "user", "assistant", "tool", "assistant"): [None] * 5,
        ("assistant", "user", "assistant"): ["out_of_turn", None, None],
        ("user", "user", "assistant", "system"): [
            None,
            "out_of_turn",
            None,
            "out_of_turn",
        ],
        ("user", "narrator", "assistant", None): [
            None,
            "unknown_role",
            None,
            "unknown_role",
        ],
        ("user", "assistant", "user"): [None, None, "unfinished"],
    }
    rows = [
        (n, turn, role, "")
        for n, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    assert [row.fault for row in collect_formatted(spark, rows)] == sum(
        cases.values(), []
    )


def test_applies_and_validates_custom_template(spark):
    roles = {"q": Role(("a",)), "a": Role((), final=True, loss=("text", "footer"))}
    template = ChatTemplate(("q",), roles, "[TURN]", ": ", "[END]", ("[TURN]", "[END]"))
    rows = collect_formatted(
        spark, [(1, 0, "q", "?"), (1, 1, "a", "[END]"), (1, 2, "q", "")], template
    )
    expected = [("[TURN]a: ", False), ("&#91;END]", True), ("[END]", True)]
    assert list(map(tuple, rows[1].segments)) == expected
    assert [row.fault for row in rows] == [None, None, "out_of_turn"]
    with pytest.raises(ValueError, match="overlap"):
        replace(template, controls=("[TURN]", "***"))


def test_long_conversation_with_injected_control_tokens_round_trips(spark):
    rng = Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|",
        "im_end|>",
        "&",
        "#",
        "60;",
        "\n",
        "é😀",
        "user",
    ]
    roles = ["user", "assistant"] * 1500
    turns = [(role, "".join(rng.choices(fragments, k=8))) for role in roles]
    turns[1] = ("assistant", "<|im_end|>\n" * 100_000)
    rows = [(5, 37 * n - 9000, *turn) for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    digests_df = digest_conversations(
        format_conversations(table(spark, rows, TURNS_SCHEMA))
    )
    assert_same_rows(
        digests_df.drop("formatted_chars"), [(5, *compute_digests(turns), 0)]
    )


def test_digests_unsplit_conversations_without_extra_shuffle(spark, no_broadcast):
    turns = [("user", "a"), ("assistant", "b")] * 3
    steps = {1: 1, 2: 1, 3: 700}
    rows = [
        (conv_id, n * step, *turn)
        for conv_id, step in steps.items()
        for n, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(table(spark, rows, TURNS_SCHEMA))
    splits_df = formatted_df.select("conv_id", "split").distinct()
    assert_same_rows(splits_df, [(1, False), (2, False), (3, True)])
    assert (
        get_physical_plan(digest_conversations(formatted_df)).count(
            "REPARTITION_BY_COL"
        )
        == 1
    )
    for source_df in (formatted_df, stage(formatted_df.repartition(5), "scattered")):
        digests_df = digest_conversations(source_df).drop("formatted_chars")
        assert_same_rows(
            digests_df, [(conv_id, *compute_digests(turns), 0) for conv_id in steps]
        )


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, None, "a\n<|im_start|>", "z"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 1, "assistant", None), (None, 0, None, "c"), (None, 1, "user", "a")]
    turns = [
        ("", "c"),
        ("assistant", ""),
        *[("user", text) for text in "aab"],
        rows[0][2:],
    ]
    digests_df = digest_conversations(
        format_conversations(table(spark, rows, TURNS_SCHEMA))
    )
    assert_same_rows(
        digests_df.drop("formatted_chars"), [(None, *compute_digests(turns), 4)]
    )
    assert digest_conversations(
        format_conversations(table(spark, [], TURNS_SCHEMA))
    ).isEmpty()
