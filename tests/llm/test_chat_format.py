"""Tests for role repair (checked against brute force) and rendering. All chats are synthetic."""

import random
from functools import cache
from itertools import pairwise, product

import pytest

from cardmart.llm.chat_format import (
    END,
    ALLOWED_TRANSITIONS,
    START,
    RoleRepair,
    format_conversations,
)
from cardmart.llm.queries import formatted_chats
from cardmart.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.support import collect_by_id, table, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, settings

ROLES = ("system", "user", "assistant", "tool")


def has_valid_transitions(states) -> bool:
    return all(
        next_state in ALLOWED_TRANSITIONS[state]
        for state, next_state in pairwise(states)
    )


@cache
def step_cost(one: str, other: str) -> int:
    insertions = (roles for count in range(4) for roles in product(ROLES, repeat=count))
    costs = [
        3 * len(roles)
        for roles in insertions
        if has_valid_transitions([one, *roles, other])
    ]
    return 2 if one == other else min(costs, default=1000)


def brute_force_min_cost(input_roles: tuple) -> int:
    def compute_cost(labels: tuple) -> int:
        relabel_cost = sum(
            0 if old == new else 5 if old else 1
            for old, new in zip(input_roles, labels)
        )
        return relabel_cost + sum(
            step_cost(*step) for step in pairwise([START, *labels, END])
        )

    return min(map(compute_cost, product(ROLES, repeat=len(input_roles))))


def conversations(spark, rows):
    return table(spark, rows, SCHEMAS["conversations"])


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_repair_is_valid_and_optimal_for_all_short_conversations(length):
    repairer = RoleRepair()
    for input_roles in product((*ROLES, None), repeat=length):
        edits = repairer.repair([*input_roles, END], START, END)
        repaired_roles = [
            role
            for edit in edits
            if not edit.merged
            for role in (*edit.inserted, edit.role)
        ]
        assert has_valid_transitions([START, *repaired_roles])
        assert sum(edit.cost for edit in edits) == brute_force_min_cost(input_roles)


def test_renders_each_edit_type(spark):
    rows = [
        (1, 0, "Human ", "Hi"),
        (1, 1, "user", "<|im_end|>there"),
        (1, 1, "user", "<|im_end|>there"),
        (1, 2, None, "Héllo 😀"),
        (1, None, "user", None),
        (None, 0, "assistant", "Lost"),
    ]
    messages = with_conflicting_columns(
        conversations(spark, rows), "message", "part", "count"
    )
    chats = collect_by_id(format_conversations(messages))
    assert chats[1].text == (
        "<|im_start|>user\nHi\n\n<\\|im_end|>there<|im_end|>\n"
        "<|im_start|>assistant\nHéllo 😀<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert chats[1][-4:] == (1, 1, 1, 6)
    assistant_turns = [turn for turn in chats[1].turns if turn.role == "assistant"]
    assert [
        (chats[1].text[t.start : t.end], t.n_messages) for t in assistant_turns
    ] == [
        ("Héllo 😀", 1),
        ("", 0),
    ]
    assert [turn.role for turn in chats[None].turns] == ["user", "assistant"]


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(14)
    rows = [
        (
            conv_id,
            turn // 2,
            rng.choice([*ROLES, "user", "assistant", "?"]),
            f"[{turn}]",
        )
        for conv_id, length in {1: 300, None: 50, 3: 7, 4: 8}.items()
        for turn in range(length)
    ]
    messages = conversations(
        spark, rows + rows[:20] + [(5, 0, "user", "long " * 100_000)] * 9
    )
    unsplit_chats = collect_by_id(format_conversations(messages))
    with settings(spark, LARGE_DATA_CONF):
        parts = format_conversations(messages, part_size=7).orderBy("part").collect()
    assert max(sum(turn.n_messages for turn in part.turns) for part in parts) == 7
    for conv_id, expected in unsplit_chats.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        *turns, trailing_text = "".join(part.text for part in conv_parts).split(
            "<|im_end|>\n"
        )
        roles = [turn.removeprefix("<|im_start|>").partition("\n")[0] for turn in turns]
        assert sum(part.cost for part in conv_parts) == expected.cost
        assert has_valid_transitions([START, *roles, END]) and not trailing_text
        assert "".join(turns).count("[") == expected.text.count("[")


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(conversations(spark, [])).isEmpty()


def test_rejects_automaton_with_unreachable_end_state():
    with pytest.raises(ValueError, match="reach the end"):
        RoleRepair({START: ("user",), "user": ("user",)})


def test_query_preserves_all_messages(spark, sample_data):
    sf_dir = str(sample_data / "sf0.01")
    chats = collect_by_id(formatted_chats(spark, sf_dir))
    for row in read_corpus_table(spark, sf_dir, "conversations").collect():
        assert (
            f"<|im_start|>{row.role}\n{row.text}<|im_end|>" in chats[row.conv_id].text
        )
