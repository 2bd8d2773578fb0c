"""Test chat snapshot deduplication against a brute-force pairwise comparison. All turns are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterhouse.llm.chat import format_chats
from tests.llm.corpus import with_conflicting_columns
from tests.support import table


def turns(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_drops_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(4)
    roles = ("user", "assistant")
    chats = [
        [(roles[n % 2], rng.choice("ab")) for n in range(rng.randint(1, 8))]
        for _ in range(150)
    ]
    chats += [
        [("user", "x"), ("user", "y")],
        [("user", "y"), ("user", "x")],
        [("use", "rx")],
        [("user", "x")] * 2,
    ]
    rows = [
        (i, i % 4 + n * (1 + i % 2), *turn)
        for i, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    rng.shuffle(rows)

    rendered = defaultdict(str)
    for row in (
        format_chats(turns(spark, rows), turns_per_part=turns_per_part)
        .orderBy("part")
        .collect()
    ):
        rendered[row.conv_id] += row.text
    assert rendered == {
        i: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat)
        for i, chat in enumerate(chats)
        if not any(
            other[: len(chat)] == chat and (len(other) > len(chat) or j < i)
            for j, other in enumerate(chats)
        )
    }


def test_trained_spans_cover_only_assistant_messages(spark):
    messages = [("system", "Be brief."), ("user", "😀?"), ("assistant", "Oui, ça va.")]
    messages += [("user", "x" * 500_000), ("assistant", "")]
    (row,) = format_chats(
        turns(spark, [(1, n, *turn) for n, turn in enumerate(messages)])
    ).collect()
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "Oui, ça va.<|im_end|>\n",
        "<|im_end|>\n",
    ]


def extract_messages(chats):
    messages = defaultdict(list)
    for row in chats.orderBy(F.asc_nulls_last("part"), "slice").collect():
        messages[row.conv_id] += re.findall(r"start\|>(\w*)\n(\w*)", row.text)
    return messages


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(None, 0, "user", "nameless"), (2, 7, "user", "a"), (3, None, "user", "a")]
    expected = {
        None: [("user", "nameless")],
        1: [("user", "a"), ("unknown", ""), ("user", "last")],
    }
    assert extract_messages(format_chats(turns(spark, rows))) == expected


def test_splitting_skewed_turn_numbers_preserves_order(spark):
    rows = [(1, (0, 1, None)[n % 3], "user", str(n)) for n in range(600)]
    sliced = format_chats(turns(spark, rows[::-1]), turns_per_part=20)
    assert sliced.agg(F.max("n_turns")).first()[0] <= 40
    messages = extract_messages(sliced)
    assert messages == extract_messages(format_chats(turns(spark, rows)))
    assert [int(text) % 3 for _, text in messages[1]] == [0] * 200 + [1] * 200 + [
        2
    ] * 200


def test_empty_input_returns_no_rows(spark):
    assert format_chats(turns(spark, [])).collect() == []
