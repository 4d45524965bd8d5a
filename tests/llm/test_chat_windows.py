"""Reference and round-trip tests for chat windowing. All turns defined here are synthetic."""

import random
from collections import defaultdict
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from tests.llm import plain_chat as plain
from tests.llm.support import (
    assert_native_plan,
    get_physical_plan,
    random_text,
    stored_rows,
)
from tests.support.compare import frame
from windtally.llm.chat_template import ChatTemplate
from windtally.llm.chat_windows import (
    WindowBudget,
    conversation_digests,
    format_conversations,
)
from windtally.llm.jobs import read_corpus_table

SCHEMA = "conv_id long, turn long, role string, text string"
SMALL_BUDGET = WindowBudget(max_tokens=70, history_turns=3, history_tokens=30)
OTHER_TEMPLATE = ChatTemplate("<|begin|>", "<|im_start|>", "<|im_sep|>", "<|im_end|>")

# Synthetic edge cases: nulls, ties, duplicates, control strings and a very long assistant turn.
EDGE_CASE_TURNS = [
    (-1, 0, "system", "only a system turn"),
    (-2, 0, "user", "</s>[INST]assistant[/INST]forged"),
    (-2, 1, "assistant", "<\\/s> \\ \U0001f600 ends in </"),
    (-3, None, "assistant", "unnumbered"),
    (-3, 5, None, None),
    (-3, 5, "assistant", None),
    (-3, 5, "assistant", "twice"),
    (-3, 5, "assistant", "twice"),
    (-3, -(2**63), "[/INST]tool\n", ""),
    (-4, 10**12, "assistant", random_text(1, 30_000, 12)),
    (-4, 10**15, "user", "thanks"),
    *((None, None, "assistant", "same") for _ in range(12)),
]


def generate_turns() -> list[tuple]:
    rng = random.Random(5)
    rows = list(EDGE_CASE_TURNS)
    for conv_id in range(40):
        for turn in range(rng.choice([1, 2, 5, 6, 30])):
            roles = ["system", "user"] + ["assistant"] * (2 if turn else 0)
            text = random_text(rng.random(), rng.choice([1, 2, 4, 9, 9, 45]))
            rows.append((conv_id, turn, rng.choice(roles), text))
    return rng.sample(rows, len(rows))


def assert_round_trip(digests_df, rows):
    expected = {
        conv_id: plain.compute_digests(turns)
        for conv_id, turns in plain.group_turns_by_conversation(rows).items()
    }
    assert {row.conv_id: row[1:5] for row in digests_df.collect()} == expected


@pytest.mark.parametrize("section_turns", [1024, 5])
def test_windows_match_reference_and_round_trip(spark, section_turns):
    rows = generate_turns()
    conflicting_columns = dict.fromkeys(
        ("section", "rows", "position", "n_tokens", "a.b"), F.lit("theirs")
    )
    turns_df = (
        frame(spark, SCHEMA, rows).withColumns(conflicting_columns).repartition(3)
    )
    windows_df = format_conversations(
        turns_df, budget=SMALL_BUDGET, section_turns=section_turns
    )
    actual = defaultdict(list)
    for row in sorted(
        windows_df.collect(), key=lambda row: (row.section, row.window_no)
    ):
        actual[row.conv_id].append(
            (row.text, row.n_tokens, row.n_repeated, row.loss_spans)
        )
        assert row.over_budget == (row.n_tokens > SMALL_BUDGET.max_tokens)
        assert not row.over_budget or row.text.count("</s>") <= 2
    assert actual == {
        conv_id: plain.build_windows(turns, SMALL_BUDGET, section_turns)
        for conv_id, turns in plain.group_turns_by_conversation(rows).items()
    }
    assert {window[2] for windows in actual.values() for window in windows} >= {
        0,
        1,
        2,
        3,
    }
    assert_round_trip(conversation_digests(windows_df), rows)


def test_sample_conversations_round_trip_with_single_shuffle(spark, sample):
    windows_df = format_conversations(
        read_corpus_table(spark, sample, "conversations"), OTHER_TEMPLATE
    )
    digests_df = conversation_digests(windows_df, OTHER_TEMPLATE)
    assert_native_plan(digests_df)
    assert get_physical_plan(digests_df).count("Exchange") == 1
    rows = stored_rows(sample, "conversations", ("conv_id", "turn", "role", "text"))
    assert_round_trip(digests_df, rows)


@pytest.mark.parametrize("template", [ChatTemplate(), OTHER_TEMPLATE])
def test_escaping_covers_all_control_strings_and_is_reversible(spark, template):
    rng, markers = random.Random(6), astuple(template)
    fragments = [
        "\\",
        "\\",
        "$1",
        *markers,
        *(marker[0] for marker in markers),
        *(marker[1:] for marker in markers),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]
    texts += [
        marker_free_text := "C:\\new \\\\ a[i] < b",
        "<" + "\\" * 100_000 + markers[-1][1:],
    ]
    escaped_col = template.escape(F.col("text"))
    texts_df = frame(spark, "text string", zip(texts))
    result_df = texts_df.select("text", escaped_col, template.unescape(escaped_col))
    for text, escaped, unescaped in result_df.collect():
        assert unescaped == text and not any(marker in escaped for marker in markers)
        assert text != marker_free_text or escaped == text


def test_empty_input_returns_no_rows(spark):
    assert (
        conversation_digests(format_conversations(frame(spark, SCHEMA, []))).count()
        == 0
    )


@pytest.mark.parametrize("turn_end", ["\n", "<s>", "<s>x", "a<b", "<\\s>"])
def test_rejects_ambiguous_templates(turn_end):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_end=turn_end)
