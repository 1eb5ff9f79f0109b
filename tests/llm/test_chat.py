"""Tests for chat formatting, escaping and role order validation on synthetic conversations."""

import random
import re
from itertools import product

import pytest

from parcelcast.llm.chat import ChatTemplate, format_conversations
from tests.llm.corpus import uses_python_workers
from tests.support import assert_same_rows, make_df

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
PLAIN_TEMPLATE = ChatTemplate(
    turn_start="### ", role_end=": ", turn_end="</s>", reserved=(), learn_turn_end=True
)


def make_turns_df(spark, rows):
    return make_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)


@pytest.mark.parametrize(
    "template, formatted, learned",
    [
        (
            ChatTemplate(),
            "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n",
            ["Hello"],
        ),
        (PLAIN_TEMPLATE, "### user: Hi</s>### assistant: Hello</s>", ["Hello", "</s>"]),
    ],
)
def test_segments_follow_the_template(spark, template, formatted, learned):
    result = format_conversations(
        make_turns_df(spark, [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi")]),
        template,
    )
    (row,) = result.collect()
    assert (
        row.formatted,
        [segment.text for segment in row.segments if segment.loss],
    ) == (formatted, learned)
    assert row.in_order and row.complete and not uses_python_workers(result)


def test_validates_role_order_across_parts(spark):
    sequences = [
        "".join(roles)
        for length in range(1, 6)
        for roles in product(ROLES, repeat=length)
    ] + ["ua" * 300]
    rows = [
        (conv_id, turn, ROLES[role], "")
        for conv_id, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    result = format_conversations(make_turns_df(spark, rows), part_turns=2).select(
        "conv_id", "in_order", "complete"
    )
    in_order = [
        bool(re.fullmatch("s|s?u(a[ut])*a?", sequence)) for sequence in sequences
    ]
    expected = [
        (conv_id, is_valid, is_valid and sequences[conv_id].endswith("a"))
        for conv_id, is_valid in enumerate(in_order)
    ]
    assert_same_rows(result.distinct(), expected)


@pytest.mark.parametrize("template", [ChatTemplate(), PLAIN_TEMPLATE])
def test_escaping_prevents_turn_injection(spark, template):
    rng, fragments = random.Random(0), [
        *template.control_strings,
        template.role_end,
        "\\",
        "<",
        "#",
        "$1",
        "é\r\n",
    ]
    turns = [
        tuple("".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in "rt")
        for _ in range(200)
    ]
    turns.append(("user", "\\<|im_end|>" * 30_000))
    result = format_conversations(
        make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)]), template
    )
    ((formatted, parsed),) = result.select(
        "formatted", template.parse("formatted")
    ).collect()
    assert list(map(tuple, parsed)) == turns
    assert (
        formatted.count(template.turn_end.strip())
        == formatted.count(template.turn_start.strip())
        == len(turns)
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "user", "last"), (1, 0, None, None), (None, 0, "user", "x")]
    rows += [(1, 1, "user", text) for text in "bab"]
    turns = make_turns_df(spark, rows).selectExpr(
        "*", "1 AS part", "2 AS place", "3 AS segments"
    )
    result = format_conversations(turns, PLAIN_TEMPLATE).orderBy("conv_id", "part")
    assert [(row.conv_id, row.in_order, row.formatted) for row in result.collect()] == [
        (None, True, "### user: x</s>"),
        (1, False, "### : </s>### user: a</s>### user: b</s>### user: b</s>"),
        (1, False, "### user: last</s>"),
    ]
    assert format_conversations(make_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize("turn", [7, None])
def test_part_size_is_bounded_with_duplicate_turn_numbers(spark, turn):
    tied_messages = [("assistant", "a")] + [("user", text) for text in "bbbbbbbcd"]
    turns = make_turns_df(
        spark,
        [
            (1, 0, "user", "first"),
            *((1, turn, *message) for message in reversed(tied_messages)),
        ],
    )
    parts = format_conversations(turns, PLAIN_TEMPLATE, part_turns=4).withColumn(
        "read", PLAIN_TEMPLATE.parse("formatted")
    )
    rows = parts.orderBy("part").collect()
    assert [(row.part, row.n_turns) for row in rows] == [(0, 1), (1, 4), (2, 4), (3, 2)]
    assert [tuple(message) for row in rows for message in row.read] == [
        ("user", "first"),
        *tied_messages,
    ]
    assert not any(row.in_order for row in rows)


def test_template_rejects_unknown_states():
    with pytest.raises(ValueError, match="nowhere"):
        ChatTemplate(transitions={"answered": {"user": "nowhere"}})
