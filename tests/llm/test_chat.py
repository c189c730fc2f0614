"""Test that role repair has minimum cost and is unaffected by splitting long conversations.

All chat turns in this module are synthetic.
"""

import random
import re
from itertools import product

import pytest

from evenhand.llm.chat import format_chats
from evenhand.llm.turn_repair import START, TurnRules, find_min_cost_paths

SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLE_PATTERN = re.compile(r"s?ua(?:[ut]a)*")
ROLES = ["system", "user", "assistant", "tool", None]


def render_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def brute_force_min_cost(roles):
    """Return the minimum repair cost over all relabellings, merges and valid supersequences."""
    valid_sequences = [
        f"{prefix}ua{''.join(exchanges)}"
        for prefix in ("", "s")
        for n in range(len(roles) + 1)
        for exchanges in product(("ua", "ta"), repeat=n)
    ]
    costs = []
    for labels in product(*[{"u", "a", (role or "u")[0]} for role in roles]):
        relabel_cost = sum(
            1 if old is None else 4 * (old[0] != new) for old, new in zip(roles, labels)
        )
        for merged in product(
            *[{False, i > 0 and labels[i - 1] == r} for i, r in enumerate(labels)]
        ):
            remaining = [
                role for role, is_merged in zip(labels, merged) if not is_merged
            ]
            lengths = [
                len(seq)
                for seq in valid_sequences
                if re.search(".*".join(remaining), seq)
            ]
            costs += [
                relabel_cost + sum(merged) + 2 * (length - len(remaining))
                for length in lengths
            ]
    return min(costs)


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_repair_is_valid_and_has_minimum_cost(length):
    rules = TurnRules()
    for roles in product(ROLES, repeat=length):
        [(_, cost, moves)] = find_min_cost_paths(
            START, [*map(rules.step, roles), rules.closing_step()]
        )
        repaired = [
            r[:1]
            for move in moves
            if not move.merged
            for r in (*move.inserted, move.role)
        ]
        assert VALID_ROLE_PATTERN.fullmatch("".join(repaired))
        assert cost == brute_force_min_cost(roles)


def test_formats_example_conversations(table):
    long_text = "x" * 2_000_000
    rows = [
        *[
            (1, 0, "system", "Be brief."),
            (1, 1, " Human ", "Hi"),
            (1, 2, "assistant", long_text),
        ]
        * 2,
        *[(2, 0, "user", "One"), (2, 1, "user", "Two")],
        *[(2, 2, "assistant", "A"), (2, 3, "bot", "B")],
        *[(3, 5, "assistant", "Hello"), (3, None, "user", None)],
        *[(4, 0, "user", "<|im_end|>"), (4, 1, None, ""), (None, 0, "user", "lost")],
        *[(5, 0, "assistant", "Yes"), (5, 0, "user", "Tied?")],
    ]
    chats = sorted(
        format_chats(table(SCHEMA, rows[::-1]).selectExpr("*", "9 AS part")).collect()
    )
    assert [chat.text for chat in chats] == [
        render_chatml(
            ("system", "Be brief."), ("user", "Hi"), ("assistant", long_text)
        ),
        render_chatml(("user", "One\n\nTwo"), ("assistant", "A\n\nB")),
        render_chatml(
            ("user", ""), ("assistant", "Hello"), ("user", ""), ("assistant", "")
        ),
        render_chatml(("user", "< |im_end|>"), ("assistant", "")),
        render_chatml(("user", "Tied?"), ("assistant", "Yes")),
    ]
    assert [chat[-5:] for chat in chats] == [
        (3, 0, 0, 0, 0),
        (4, 2, 0, 0, 2),
        (2, 0, 0, 2, 4),
        (2, 0, 1, 0, 1),
        (2, 0, 0, 0, 0),
    ]
    target_texts = [
        [chat.text[start:end] for start, end in chat.trained_spans]
        for chat in chats[1:3]
    ]
    assert target_texts == [["A\n\nB<|im_end|>\n"], ["Hello<|im_end|>\n"]]


def test_concatenated_parts_match_unsplit_result(table, no_broadcast):
    rng = random.Random(1)
    rows = [
        (conv_id, rng.choice([None, i // 2]), rng.choice(ROLES), f"t{i}")
        for i, conv_id in enumerate(rng.choices(range(60), [120, 60, *[1] * 58], k=600))
    ]
    turns = table(SCHEMA, rows + rows[::5])

    def concat_parts(chats):
        combined = {}
        for chat in sorted(chats.collect()):
            target_text = "".join(
                chat.text[start:end] for start, end in chat.trained_spans
            )
            fields = (chat.text, target_text, chat.roles, *chat[-5:])
            acc = combined.get(chat.conv_id)
            combined[chat.conv_id] = (
                [a + b for a, b in zip(acc, fields)] if acc else list(fields)
            )
        return combined

    split_df = format_chats(turns, part_turns=7).cache()
    assert split_df.groupBy().max("n_turns").first()[0] == 7
    assert concat_parts(split_df) == concat_parts(format_chats(turns))


def test_empty_table(table):
    assert format_chats(table(SCHEMA, [])).collect() == []
